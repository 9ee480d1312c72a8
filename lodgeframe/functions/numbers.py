"""Money and rate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as ``decimal(20,2)``, 0 over no rows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half-even to 2 places, 0 when ``whole`` is 0 or NULL, as double."""
    quotient, rest, divisor, sign = _divided(_cents(part) * F.lit(10_000), _cents(whole))
    up = F.when(rest * 2 > divisor, 1).when(rest * 2 < divisor, 0).otherwise((quotient % 2).cast("int"))
    return F.coalesce((sign * (quotient + up)).cast("double") / 100, F.lit(0.0))


def money_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents, 0 when ``count`` is 0."""
    return F.coalesce(cents_ratio(total, count), F.lit(0)).cast(MONEY_SUM)


def cents_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents, NULL when ``count`` is 0."""
    quotient, rest, divisor, sign = _divided(_cents(total), count.cast("decimal(20,0)"))
    return (sign * (quotient + F.when(rest * 2 >= divisor, 1).otherwise(0)) * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY_SUM)


def _cents(c: Column) -> Column:
    return (c.cast("decimal(22,2)") * 100).cast("decimal(24,0)")


def _divided(part: Column, whole: Column) -> tuple[Column, Column, Column, Column]:
    """Whole quotient, remainder and divisor of the absolute values, and the result's sign.

    Decimal division rounds to a few places; rounding its result again could
    cross a tie. All are NULL when ``whole`` is 0.
    """
    divisor = F.abs(F.nullif(whole, F.lit(0).cast("decimal(1,0)")))
    rest = F.abs(part) % divisor
    quotient = ((F.abs(part) - rest) / divisor).cast("decimal(28,0)")
    return quotient, rest, divisor, (F.signum(part) * F.signum(whole)).cast("int")
