"""Approximate distinct counts for dashboards over large histories.

HyperLogLog++ sketches (``approx_count_distinct``) are merged per group
without shuffling the distinct values themselves; the relative standard
deviation is set well inside the allowed 5% error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import day_of
from lodgeframe.operators.reports import night_calendar, nights_in_range, stay_dates
from lodgeframe.vocab import ACTIVE_STATES

RSD = 0.01


def approx_occupied_rooms_by_night(bookings: DataFrame, start, end, active: Sequence[str] = ACTIVE_STATES, rsd: float = RSD) -> DataFrame:
    stays = stay_dates(bookings.where(F.col("order_status").isin(list(active)))).select("room_number", "check_in", "check_out")
    per_night = nights_in_range(stays, start, end).groupBy("night").agg(
        F.approx_count_distinct("room_number", rsd).alias("_n")
    )
    calendar = night_calendar(bookings.sparkSession, start, end)
    return calendar.join(per_night, "night", "left").select(
        "night", F.coalesce("_n", F.lit(0)).cast("bigint").alias("occupied_rooms")
    )


def approx_distinct_guests_by_day(bookings: DataFrame, rsd: float = RSD) -> DataFrame:
    return (
        bookings.where(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("guests"))
    )
