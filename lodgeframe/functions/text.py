"""Text cleaning and matching expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, ideographic space U+3000, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return F.nullif(utrim(c), F.lit(""))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other letters keep their case."""
    return F.translate(col_of(c), _UPPER, _LOWER)


def literal_contains(c: Column | str, needle: str) -> Column:
    """Literal substring test; NULL input never matches."""
    return F.coalesce(F.instr(col_of(c), needle) > 0, F.lit(False))


def like_pattern(keyword: str) -> str:
    """``%keyword%`` for a LIKE where ``%`` and ``_`` stay wildcards and backslash is literal."""
    return "%" + keyword.replace("\\", "\\\\") + "%"


def ascii_case_like(c: Column | str, keyword: str) -> Column:
    """SQL LIKE ``%keyword%`` folding ASCII case only; NULL never matches."""
    pattern = like_pattern(keyword.translate(str.maketrans(_UPPER, _LOWER)))
    return F.coalesce(ascii_lower(c).like(pattern), F.lit(False))


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(col_of(c).cast("binary"), 256)
