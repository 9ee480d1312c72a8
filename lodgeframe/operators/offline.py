"""Merging full booking records that arrive late and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.operators.changes import first_failure
from lodgeframe.sources.monthly import creation_month
from lodgeframe.sources.schemas import BOOKING_COLUMNS
from lodgeframe.vocab import ORDER_STATES, PAYMENT_STATES

_REQUIRED = ("customer_id", "room_number", "check_in_date", "check_out_date", "days", "total_amount")


def checked_records(records: DataFrame) -> DataFrame:
    """``records`` with the ``reason`` for which one is set aside, NULL for valid ones."""
    put = F.col("op") == "put"
    missing = F.greatest(*[F.col(c).isNull() for c in _REQUIRED])
    return records.withColumn("reason", first_failure(
        (~F.col("op").isin("put", "delete"), "unknown_op"),
        (put & missing, "missing_value"),
        (put & ~F.col("payment_status").isin(*PAYMENT_STATES), "invalid_payment_status"),
        (put & ~F.col("order_status").isin(*ORDER_STATES), "invalid_order_status"),
    ))


def decided_records(valid: DataFrame, bookings: DataFrame) -> DataFrame:
    """The record that decides about each booking, with its ``effect``: added, replaced, removed or ignored.

    The latest record counts, unless the stored booking is as late. ``old_month``
    and ``new_month`` are the creation months that it changes. Records of one
    booking are reduced where they are read, however often it was sent.
    """
    whole = F.struct("record_id", "op", *BOOKING_COLUMNS)
    latest = valid.groupBy(F.col("order_id").alias("_o")).agg(F.max_by(whole, F.struct("updated_at", "record_id")).alias("_r")).select("_r.*")
    stored = bookings.select(F.col("order_id").alias("_o"), F.col("updated_at").alias("_u"), creation_month().alias("_m"))
    j = latest.join(stored, F.col("order_id") == F.col("_o"), "left")
    known, put = F.col("_o").isNotNull(), F.col("op") == "put"
    stale = known & F.coalesce(F.col("_u") >= F.col("updated_at"), F.lit(False))
    effect = F.when(stale | (~known & ~put), "ignored").when(~put, "removed").when(known, "replaced").otherwise("added")
    return j.select(
        "record_id", *BOOKING_COLUMNS, effect.alias("effect"), F.col("_m").alias("old_month"), F.when(put, creation_month()).alias("new_month")
    )


def months_after(stored: DataFrame, decided: DataFrame) -> DataFrame:
    """All bookings of the changed months: the ``stored`` ones that no record replaces or removes, and the new ones."""
    effective = decided.where("effect <> 'ignored'")
    kept = stored.join(effective.select("order_id"), "order_id", "left_anti").select(*BOOKING_COLUMNS)
    return kept.unionByName(effective.where("effect <> 'removed'").select(*BOOKING_COLUMNS))
