"""Reusable Column expressions; all are built-in Spark functions, so they stay in whole-stage codegen."""

from lodgeframe.functions.dates import as_date, as_timestamp, date_lit, day_of, ntz_lit, parse_text_date, parse_text_timestamp
from lodgeframe.functions.ids import format_serial_id, serial_of
from lodgeframe.functions.numbers import MONEY, MONEY_SUM, cents_ratio, money_ratio, money_sum, percent
from lodgeframe.functions.text import (
    ascii_case_like,
    ascii_lower,
    clean_text,
    like_pattern,
    literal_contains,
    sha256_hex,
    utrim,
)

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "as_date",
    "as_timestamp",
    "ascii_case_like",
    "ascii_lower",
    "clean_text",
    "date_lit",
    "day_of",
    "format_serial_id",
    "like_pattern",
    "literal_contains",
    "cents_ratio",
    "money_ratio",
    "money_sum",
    "ntz_lit",
    "parse_text_date",
    "parse_text_timestamp",
    "percent",
    "serial_of",
    "sha256_hex",
    "utrim",
]
