"""Serial identifiers: a fixed-width prefix followed by a growing serial.

Booking ids are ``yyMMdd`` plus a serial; employee ids are the hire year plus
a serial. Serials are written with at least three digits and grow wider
rather than being truncated, and the highest existing serial is found
numerically so ``1000`` follows ``999``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeframe.functions.text import col_of


def serial_of(id_col: Column | str, prefix_len: int) -> Column:
    """Numeric value of the id after its prefix; a non-numeric suffix counts as 0."""
    suffix = F.substring(col_of(id_col), prefix_len + 1, 1 << 20)
    return F.coalesce(F.when(suffix.rlike("^[0-9]+$"), suffix.try_cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))


def format_serial_id(prefix: Column, serial: Column) -> Column:
    """``prefix`` followed by the serial written with at least three digits."""
    s = serial.cast("decimal(38,0)").cast("string")
    return F.concat(prefix, F.when(F.length(s) < 3, F.lpad(s, 3, "0")).otherwise(s))
