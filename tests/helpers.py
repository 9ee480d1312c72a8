"""Comparison helpers for the tests."""

from __future__ import annotations

import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-insensitive comparison."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
