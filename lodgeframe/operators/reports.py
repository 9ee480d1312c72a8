"""Dashboard and analytics reports over the core tables.

Every report is a declarative aggregate. Date windows on ``created_at`` are
written as range predicates on the raw timestamp so that Parquet row groups
outside the window are skipped; the calendar day is derived only for grouping.
Joins happen after aggregation wherever the grouping key allows it, so the
large bookings table is reduced map-side before anything is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, cents_ratio, day_of, money_ratio, money_sum, ntz_lit, parse_text_date, parse_text_timestamp, percent
from lodgeframe.vocab import (
    ACTIVE_STATES,
    CHECKED_IN,
    COMPLETED,
    EMPLOYED,
    PRICE_BAND_COMFORT,
    PRICE_BAND_ECONOMY,
    PRICE_BAND_LUXURY,
    RESERVED,
    TERMINATED,
)


def created_between(start, end) -> Column:
    """``created_at`` falls on a calendar day in ``[start, end]``; a pushed-down range predicate."""
    lo = _dt.datetime.combine(as_date(start), _dt.time())
    hi = _dt.datetime.combine(as_date(end) + _dt.timedelta(days=1), _dt.time())
    return (F.col("created_at") >= ntz_lit(lo)) & (F.col("created_at") < ntz_lit(hi))


def created_since(start) -> Column:
    return F.col("created_at") >= ntz_lit(as_date(start))


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """1-based position over an already aggregated, small result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# --- staff -------------------------------------------------------------------

def headcount_summary(employees: DataFrame) -> DataFrame:
    s = F.col("status")
    return employees.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == EMPLOYED).alias("active"),
        F.count_if(s == TERMINATED).alias("terminated"),
    ).withColumn("active_rate", percent(F.col("active"), F.col("total")))


def headcount_by_department(departments: DataFrame, employees: DataFrame) -> DataFrame:
    staff = employees.where(F.col("status") == EMPLOYED).groupBy("department_id").agg(F.count(F.lit(1)).alias("n"))
    rows = departments.select("department_id", "department_name").join(staff, "department_id", "left")
    rows = rows.select("department_id", "department_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))
    return with_position(rows, F.desc("count"), F.asc("department_id")).select(
        "position", "department_id", "department_name", "count"
    )


# --- bookings ----------------------------------------------------------------

def booking_status_counts(bookings: DataFrame) -> DataFrame:
    groups = bookings.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    return groups.withColumn("total", F.sum("count").over(Window.partitionBy()).cast("bigint"))


def payment_status_counts(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("payment_status").agg(F.count(F.lit(1)).alias("count"))


def _day_aggregate(bookings: DataFrame, day, prefix: str) -> DataFrame:
    s = F.col("order_status")
    return bookings.where(created_between(day, day)).agg(
        F.count(F.lit(1)).alias(f"{prefix}total" if prefix else "total_orders"),
        F.count_if(s == RESERVED).alias(f"{prefix}reserved"),
        F.count_if(s == CHECKED_IN).alias(f"{prefix}checked_in"),
        F.count_if(s == COMPLETED).alias(f"{prefix}completed"),
        money_sum("total_amount").alias(f"{prefix}total_amount"),
        money_sum(F.coalesce("paid_amount", F.lit(0))).alias(f"{prefix}paid_amount"),
    )


def today_booking_stats(bookings: DataFrame, as_of) -> DataFrame:
    day = _day_aggregate(bookings, as_of, "today_")
    return day.withColumn("payment_rate", percent(F.col("today_paid_amount"), F.col("today_total_amount")))


def day_revenue(bookings: DataFrame, stat_date) -> DataFrame:
    return _day_aggregate(bookings, stat_date, "").select(
        "total_orders",
        "reserved",
        "checked_in",
        "completed",
        "total_amount",
        "paid_amount",
    )


def bookings_per_day(bookings: DataFrame, since) -> DataFrame:
    """Bookings and booked value per creation day from ``since`` on, with no upper bound."""
    return (
        bookings.where(created_since(since))
        .groupBy(day_of("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"), money_sum("total_amount").alias("total_amount"))
    )


def booking_trend(bookings: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    return bookings_per_day(bookings, as_date(as_of) - _dt.timedelta(days=days_back))


def week_trend(bookings: DataFrame, as_of, days_back: int = 6) -> DataFrame:
    daily = bookings_per_day(bookings, as_date(as_of) - _dt.timedelta(days=days_back))
    return daily.select("date", F.col("count").alias("orders"), F.col("total_amount").alias("revenue"))


# --- guests ------------------------------------------------------------------

def customer_summary(customers: DataFrame, as_of) -> DataFrame:
    created = F.to_date(parse_text_timestamp("created_at"))
    return customers.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(created == F.lit(as_date(as_of))).alias("today_new"),
    )


def customer_trend(customers: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    since = as_date(as_of) - _dt.timedelta(days=days_back)
    created = customers.select(F.to_date(parse_text_timestamp("created_at")).alias("date"))
    return created.where(F.col("date") >= F.lit(since)).groupBy("date").agg(F.count(F.lit(1)).alias("count"))


def top_customers(bookings: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` guests by all-time booked value.

    Bookings are reduced to one row per guest before the join, so the walk-in
    account's many bookings are combined map-side instead of being shuffled.
    """
    spend = bookings.groupBy(F.col("customer_id").alias("id")).agg(
        money_sum("total_amount").alias("total_spent"), F.count(F.lit(1)).alias("order_count")
    )
    ranked = spend.join(customers.select("id", "name"), "id", "inner")
    top = ranked.orderBy(F.desc("total_spent"), F.asc("id")).limit(k)
    return with_position(top, F.desc("total_spent"), F.asc("id"), name="rank").select(
        "rank", "id", "name", "total_spent", "order_count"
    )


# --- rooms -------------------------------------------------------------------

def _avg_cents(c: str) -> Column:
    return cents_ratio(F.sum(F.col(c).cast("decimal(12,2)")), F.count(c)).cast("decimal(14,2)")


def room_status_stats(rooms: DataFrame) -> DataFrame:
    return rooms.groupBy("status").agg(F.count(F.lit(1)).alias("count"), _avg_cents("price").alias("avg_price"))


def room_type_stats(rooms: DataFrame) -> DataFrame:
    stats = rooms.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("count"), _avg_cents("price").alias("avg_price"), _avg_cents("area").alias("avg_area")
    )
    return with_position(stats, F.desc("count"), F.asc("room_type")).select(
        "position", "room_type", "count", "avg_price", "avg_area"
    )


def price_band(price: Column) -> Column:
    return (
        F.when(price < 200, F.lit(PRICE_BAND_ECONOMY))
        .when(price <= 400, F.lit(PRICE_BAND_COMFORT))
        .when(price > 400, F.lit(PRICE_BAND_LUXURY))
    )


def room_price_bands(rooms: DataFrame) -> DataFrame:
    return rooms.groupBy(price_band(F.col("price")).alias("price_range")).agg(F.count(F.lit(1)).alias("count"))


def average_room_price(rooms: DataFrame) -> DataFrame:
    """Σ(type average price × type count) / rooms, as the dashboard weights it."""
    per_type = rooms.groupBy("room_type").agg(F.count(F.lit(1)).alias("n"), _avg_cents("price").alias("avg_price"))
    weighted = per_type.agg(
        F.sum(F.coalesce("avg_price", F.lit(0)) * F.col("n")).alias("w"), F.sum("n").alias("rooms")
    )
    return weighted.select(money_ratio(F.col("w"), F.coalesce("rooms", F.lit(0))).alias("avg_room_price"))


# --- occupancy ---------------------------------------------------------------

def stay_dates(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("check_in", parse_text_date("check_in_date")).withColumn(
        "check_out", parse_text_date("check_out_date")
    )


def occupied_rooms_on(bookings: DataFrame, stat_date, active: Sequence[str] = ACTIVE_STATES) -> DataFrame:
    d = F.lit(as_date(stat_date))
    stays = stay_dates(bookings.where(F.col("order_status").isin(list(active))))
    return stays.where((F.col("check_in") <= d) & (d < F.col("check_out"))).agg(
        F.count_distinct("room_number").alias("occupied")
    )


def occupancy(bookings: DataFrame, rooms: DataFrame, stat_date, active: Sequence[str] = ACTIVE_STATES) -> DataFrame:
    occupied = occupied_rooms_on(bookings, stat_date, active)
    total = rooms.agg(F.count(F.lit(1)).alias("total"))
    return occupied.crossJoin(total).select(
        "occupied", "total", percent(F.col("occupied"), F.col("total")).alias("occupancy_rate")
    )


def arrivals(bookings: DataFrame, stat_date, active: Sequence[str] = ACTIVE_STATES) -> DataFrame:
    stays = stay_dates(bookings.where(F.col("order_status").isin(list(active))))
    return stays.where(F.col("check_in") == F.lit(as_date(stat_date))).agg(
        F.count_distinct("room_number").alias("arriving_rooms")
    )


def nights_in_range(stays: DataFrame, start, end) -> DataFrame:
    """One row per (stay, night) for the nights of each stay that fall in ``[start, end]``.

    Stays are clipped to the range before they are exploded, so the rows
    produced are bounded by the range length per booking, and reversed or
    unparseable stays produce none.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    first = F.greatest(F.col("check_in"), lo)
    last = F.least(F.date_sub(F.col("check_out"), 1), hi)
    clipped = stays.where(F.col("check_in") < F.col("check_out")).select("*", first.alias("_first"), last.alias("_last"))
    clipped = clipped.where(F.col("_first") <= F.col("_last"))
    return clipped.withColumn("night", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")


def night_calendar(spark, start, end) -> DataFrame:
    lo, hi = as_date(start), as_date(end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("night"))


def occupancy_by_night(
    bookings: DataFrame, rooms: DataFrame, start, end, active: Sequence[str] = ACTIVE_STATES
) -> DataFrame:
    """Exact distinct occupied rooms per night.

    ``(night, room)`` pairs are de-duplicated with a shuffle on both columns
    (map-side combined), then counted per night, which avoids collecting one
    night's rooms into a single task.
    """
    stays = stay_dates(bookings.where(F.col("order_status").isin(list(active)))).select(
        "room_number", "check_in", "check_out"
    )
    pairs = nights_in_range(stays, start, end).select("night", "room_number").distinct()
    per_night = pairs.groupBy("night").agg(F.count(F.lit(1)).alias("occupied"))
    calendar = night_calendar(bookings.sparkSession, start, end)
    total = rooms.agg(F.count(F.lit(1)).alias("total_rooms"))
    out = calendar.join(per_night, "night", "left").crossJoin(total)
    return out.select(
        "night",
        F.coalesce("occupied", F.lit(0)).cast("bigint").alias("occupied"),
        "total_rooms",
        percent(F.coalesce("occupied", F.lit(0)), F.col("total_rooms")).alias("occupancy_rate"),
    )


def stay_flags(bookings: DataFrame, stat_date, active: Sequence[str] = ACTIVE_STATES) -> DataFrame:
    d = F.lit(as_date(stat_date))
    stays = stay_dates(bookings.where(F.col("order_status").isin(list(active))))
    covered = F.coalesce((F.col("check_in") <= d) & (d < F.col("check_out")), F.lit(False))
    return stays.select(
        "order_id", "room_number", "check_in", "check_out", "order_status", covered.cast("int").alias("is_occupied")
    )


def stays_touching(bookings: DataFrame, stat_date, active: Sequence[str] = ACTIVE_STATES) -> DataFrame:
    d = F.lit(as_date(stat_date))
    stays = stay_dates(bookings.where(F.col("order_status").isin(list(active))))
    return stays.where((F.col("check_in") <= d) & (d <= F.col("check_out"))).select(
        "order_id", "room_number", "check_in", "check_out", "order_status"
    )


# --- revenue -----------------------------------------------------------------

def revenue_window(as_of, start=None, end=None, days_back: int = 30) -> tuple[_dt.date, _dt.date]:
    end_d = as_date(end) if end is not None else as_date(as_of)
    start_d = as_date(start) if start is not None else as_date(as_of) - _dt.timedelta(days=days_back)
    return start_d, end_d


def revenue_totals(bookings: DataFrame, start, end) -> DataFrame:
    agg = bookings.where(created_between(start, end)).agg(
        money_sum("total_amount").alias("total_revenue"),
        money_sum(F.coalesce("paid_amount", F.lit(0))).alias("total_paid"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return agg.select(
        "total_revenue",
        "total_paid",
        "order_count",
        (F.col("total_revenue") - F.col("total_paid")).cast("decimal(20,2)").alias("unpaid"),
        money_ratio(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
    )


def revenue_daily(bookings: DataFrame, start, end) -> DataFrame:
    return (
        bookings.where(created_between(start, end))
        .groupBy(day_of("created_at").alias("date"))
        .agg(
            money_sum("total_amount").alias("daily_revenue"),
            money_sum(F.coalesce("paid_amount", F.lit(0))).alias("daily_paid"),
            F.count(F.lit(1)).alias("daily_orders"),
        )
    )


def revenue_by_room_type(bookings: DataFrame, rooms: DataFrame, start, end) -> DataFrame:
    """Booked revenue per room type; bookings are pre-aggregated per room before joining rooms."""
    per_room = (
        bookings.where(created_between(start, end))
        .groupBy("room_number")
        .agg(F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("n"))
    )
    typed = per_room.join(rooms.select("room_number", "room_type"), "room_number", "inner")
    per_type = typed.groupBy("room_type").agg(
        money_sum("rev").alias("revenue"), F.sum("n").cast("bigint").alias("order_count")
    )
    per_type = per_type.withColumn("avg_order_value", money_ratio(F.col("revenue"), F.col("order_count")))
    return with_position(per_type, F.desc("revenue"), F.asc("room_type")).select(
        "position", "room_type", "revenue", "order_count", "avg_order_value"
    )


def revenue_by_payment_status(bookings: DataFrame, start, end) -> DataFrame:
    return (
        bookings.where(created_between(start, end))
        .groupBy("payment_status")
        .agg(money_sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("count"))
    )
