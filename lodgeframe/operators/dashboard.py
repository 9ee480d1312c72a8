"""The operations dashboard, its chart series and the nested report.

The dashboard reads each table once: staff, guests and rooms are counted
with one aggregate each, and every bookings figure (all-time total, the
day's counts and money, and the distinct occupied rooms) comes from one
conditional aggregate over a single bookings scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import as_date, day_of, money_ratio, money_sum, ntz_lit, parse_text_date, percent
from lodgeframe.operators import reports
from lodgeframe.vocab import ACTIVE_STATES, CHECKED_IN, COMPLETED, EMPLOYED, RESERVED

DASHBOARD_COLUMNS = [
    "stat_date",
    "employees",
    "active_employees",
    "customers",
    "rooms",
    "occupied_rooms",
    "occupancy_rate",
    "total_orders",
    "day_orders",
    "day_reserved",
    "day_checked_in",
    "day_completed",
    "day_total_amount",
    "day_paid_amount",
]


def dashboard_summary(
    employees: DataFrame,
    customers: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    stat_date,
    active: Sequence[str] = ACTIVE_STATES,
) -> DataFrame:
    d = as_date(stat_date)
    lo = _dt.datetime.combine(d, _dt.time())
    hi = lo + _dt.timedelta(days=1)
    day = F.lit(d)
    staff = employees.agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("status") == EMPLOYED).alias("active_employees")
    )
    guests = customers.agg(F.count(F.lit(1)).alias("customers"))
    room_count = rooms.agg(F.count(F.lit(1)).alias("rooms"))
    s = F.col("order_status")
    on_day = F.coalesce((F.col("created_at") >= ntz_lit(lo)) & (F.col("created_at") < ntz_lit(hi)), F.lit(False))
    covers = (
        F.coalesce(s.isin(list(active)), F.lit(False))
        & (parse_text_date("check_in_date") <= day)
        & (day < parse_text_date("check_out_date"))
    )
    book = bookings.agg(
        F.count_distinct(F.when(covers, F.col("room_number"))).alias("occupied_rooms"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(on_day).alias("day_orders"),
        F.count_if(on_day & (s == RESERVED)).alias("day_reserved"),
        F.count_if(on_day & (s == CHECKED_IN)).alias("day_checked_in"),
        F.count_if(on_day & (s == COMPLETED)).alias("day_completed"),
        money_sum(F.when(on_day, F.col("total_amount"))).alias("day_total_amount"),
        money_sum(F.when(on_day, F.coalesce(F.col("paid_amount"), F.lit(0)))).alias("day_paid_amount"),
    )
    out = staff.crossJoin(guests).crossJoin(room_count).crossJoin(book)
    out = out.withColumn("stat_date", day).withColumn(
        "occupancy_rate", percent(F.col("occupied_rooms"), F.col("rooms"))
    )
    return out.select(*DASHBOARD_COLUMNS)


CHARTS = ("employee_dept", "order_status", "room_type", "revenue_trend", "customer_trend")


def _series(chart: str, df: DataFrame, label: Column, value: Column, order: Sequence[Column]) -> DataFrame:
    rows = df.select(label.cast("string").alias("label"), value.cast("decimal(20,2)").alias("value"))
    ranked = reports.with_position(rows, *order, F.col("label").asc_nulls_first())
    return ranked.select(F.lit(chart).alias("chart"), "position", "label", "value")


def chart_series(
    employees: DataFrame,
    departments: DataFrame,
    bookings: DataFrame,
    rooms: DataFrame,
    customers: DataFrame,
    as_of,
    charts: Sequence[str] = CHARTS,
    start=None,
    end=None,
) -> DataFrame:
    """Long table ``(chart, position, label, value)`` for the requested dashboard charts.

    The revenue trend covers the days from ``start`` to ``end``, all days where
    these aren't given; the guest trend begins 7 days before ``as_of``.
    """
    unknown = [c for c in charts if c not in CHARTS]
    if unknown:
        raise ValueError(f"unknown chart: {', '.join(unknown)}")
    parts = []
    for chart in charts:
        if chart == "employee_dept":
            df = reports.headcount_by_department(departments, employees)
            parts.append(_series(chart, df, F.col("department_name"), F.col("count"), [F.desc("value")]))
        elif chart == "order_status":
            df = reports.booking_status_counts(bookings)
            parts.append(_series(chart, df, F.col("order_status"), F.col("count"), []))
        elif chart == "room_type":
            df = reports.room_type_stats(rooms)
            parts.append(_series(chart, df, F.col("room_type"), F.col("count"), [F.desc("value")]))
        elif chart == "revenue_trend":
            day = day_of("created_at")
            within = bookings
            if start is not None:
                within = within.where(day >= F.lit(as_date(start)))
            if end is not None:
                within = within.where(day <= F.lit(as_date(end)))
            df = within.groupBy(day.alias("date")).agg(F.sum("total_amount").alias("revenue"))
            parts.append(_series(chart, df, F.date_format("date", "yyyy-MM-dd"), F.col("revenue"), []))
        else:
            df = reports.customer_trend(customers, as_of)
            parts.append(_series(chart, df, F.date_format("date", "yyyy-MM-dd"), F.col("count"), []))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_struct(df: DataFrame, name: str) -> DataFrame:
    """One-row DataFrame as a single struct column."""
    return df.select(F.struct(*df.columns).alias(name))


def as_array(df: DataFrame, name: str, order_by: str | None = None) -> DataFrame:
    """Small aggregated DataFrame as one row holding a sorted array of its rows."""
    cols = ([order_by] if order_by else []) + [c for c in df.columns if c != order_by]
    return df.agg(F.coalesce(F.sort_array(F.collect_list(F.struct(*cols))), F.array()).alias(name))


def booking_cube(bookings: DataFrame) -> DataFrame:
    """Bookings per (creation day, order status, payment status): ``n``, booked ``total`` and ``paid`` (NULL as 0).

    One partially aggregated pass over bookings; the result has at most
    days × order states × payment states rows, and every date-window booking
    figure of the report can be summed from it.
    """
    return bookings.groupBy(day_of("created_at").alias("day"), "order_status", "payment_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("total"),
        F.sum(F.coalesce("paid_amount", F.lit(0))).alias("paid"),
    )


def _cube_day_stats(cube: DataFrame, lo, hi, prefix: str) -> DataFrame:
    s = F.col("order_status")
    return cube.where((F.col("day") >= F.lit(as_date(lo))) & (F.col("day") <= F.lit(as_date(hi)))).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(f"{prefix}total"),
        F.coalesce(F.sum(F.when(s == RESERVED, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{prefix}reserved"),
        F.coalesce(F.sum(F.when(s == CHECKED_IN, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{prefix}checked_in"),
        F.coalesce(F.sum(F.when(s == COMPLETED, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{prefix}completed"),
        money_sum("total").alias(f"{prefix}total_amount"),
        money_sum("paid").alias(f"{prefix}paid_amount"),
    )


def _cube_sections(cube: DataFrame, as_of, stat_date, trend_days: int = 7):
    """Booking and revenue sections read from the booking cube, named as the standalone reports name them."""
    lo, hi = reports.revenue_window(as_of)
    total = cube.agg(F.sum("n").cast("bigint").alias("_all"))
    by_status = cube.groupBy("order_status").agg(F.sum("n").cast("bigint").alias("count")).crossJoin(total)
    by_status = by_status.withColumnRenamed("_all", "total")
    by_payment = cube.groupBy("payment_status").agg(F.sum("n").cast("bigint").alias("count"))
    today = _cube_day_stats(cube, as_of, as_of, "today_")
    today = today.withColumn("payment_rate", percent(F.col("today_paid_amount"), F.col("today_total_amount")))
    since = as_date(as_of) - _dt.timedelta(days=trend_days)
    trend = cube.where(F.col("day") >= F.lit(since)).groupBy(F.col("day").alias("date")).agg(
        F.sum("n").cast("bigint").alias("count"), money_sum("total").alias("total_amount")
    )
    in_range = cube.where((F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(hi)))
    totals = in_range.agg(
        money_sum("total").alias("total_revenue"), money_sum("paid").alias("total_paid"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_count")
    ).select(
        "total_revenue",
        "total_paid",
        "order_count",
        (F.col("total_revenue") - F.col("total_paid")).cast("decimal(20,2)").alias("unpaid"),
        money_ratio(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
    )
    daily = in_range.groupBy(F.col("day").alias("date")).agg(
        money_sum("total").alias("daily_revenue"), money_sum("paid").alias("daily_paid"), F.sum("n").cast("bigint").alias("daily_orders")
    )
    day = _cube_day_stats(cube, stat_date, stat_date, "day_").withColumnRenamed("day_total", "day_orders")
    return {
        "by_status": by_status,
        "by_payment": by_payment,
        "today": today,
        "trend": trend,
        "totals": totals,
        "daily": daily,
        "day": day,
        "all": total,
    }


def full_report(
    employees: DataFrame,
    departments: DataFrame,
    customers: DataFrame,
    rooms: DataFrame,
    bookings: DataFrame,
    as_of,
    stat_date=None,
) -> DataFrame:
    """One nested row: dashboard, staff, booking, guest, room and revenue sections and four chart series.

    Booking figures come from one checkpointed booking cube
    (:func:`booking_cube`); only occupancy and the top guests scan bookings
    again, so the report reads the largest table three times however many
    sections it has.
    """
    stat_date = stat_date or as_of
    cube = booking_cube(bookings).checkpoint(eager=True)
    sec = _cube_sections(cube, as_of, stat_date)
    occ = reports.occupancy(bookings, rooms, stat_date)
    staff_summary = reports.headcount_summary(employees)
    guests_summary = reports.customer_summary(customers, stat_date)
    dash = (
        staff_summary.select(F.col("total").alias("employees"), F.col("active").alias("active_employees"))
        .crossJoin(guests_summary.select(F.col("total").alias("customers")))
        .crossJoin(occ.select(F.col("total").alias("rooms"), F.col("occupied").alias("occupied_rooms"), "occupancy_rate"))
        .crossJoin(sec["all"].select(F.coalesce("_all", F.lit(0)).cast("bigint").alias("total_orders")))
        .crossJoin(sec["day"])
        .withColumn("stat_date", F.lit(as_date(stat_date)))
        .select(*DASHBOARD_COLUMNS)
    )
    by_dept = reports.headcount_by_department(departments, employees)
    staff = as_struct(staff_summary, "summary").crossJoin(as_array(by_dept, "by_department", "position"))
    book = (
        as_array(sec["by_status"], "by_status", "order_status")
        .crossJoin(as_array(sec["by_payment"], "by_payment", "payment_status"))
        .crossJoin(as_struct(sec["today"], "today"))
        .crossJoin(as_array(sec["trend"], "trend", "date"))
    )
    guests = (
        as_struct(reports.customer_summary(customers, as_of), "summary")
        .crossJoin(as_array(reports.customer_trend(customers, as_of), "trend", "date"))
        .crossJoin(as_array(reports.top_customers(bookings, customers), "top_customers", "rank"))
    )
    room_types = reports.room_type_stats(rooms)
    room = (
        as_array(reports.room_status_stats(rooms), "by_status", "status")
        .crossJoin(as_array(room_types, "by_type", "position"))
        .crossJoin(as_array(reports.room_price_bands(rooms), "price_bands", "price_range"))
        .crossJoin(as_struct(occ, "occupancy"))
    )
    every_day = cube.groupBy("day").agg(F.sum("total").alias("revenue"))
    revenue = as_struct(sec["totals"], "totals").crossJoin(as_array(sec["daily"], "daily", "date"))
    charts = (
        _series("employee_dept", by_dept, F.col("department_name"), F.col("count"), [F.desc("value")])
        .unionByName(_series("order_status", sec["by_status"], F.col("order_status"), F.col("count"), []))
        .unionByName(_series("room_type", room_types, F.col("room_type"), F.col("count"), [F.desc("value")]))
        .unionByName(_series("revenue_trend", every_day, F.date_format("day", "yyyy-MM-dd"), F.col("revenue"), []))
    )
    return (
        as_struct(dash, "dashboard")
        .crossJoin(as_struct(staff, "staff"))
        .crossJoin(as_struct(book, "bookings"))
        .crossJoin(as_struct(guests, "guests"))
        .crossJoin(as_struct(room, "rooms"))
        .crossJoin(as_struct(revenue, "revenue"))
        .crossJoin(as_array(charts, "charts"))
    )


EXPORT_TYPES = ("json", "summary")


def report_json(dashboard: DataFrame, export_time) -> DataFrame:
    """``(export_time, report)``: the dashboard row as one JSON object, NULL values kept as null."""
    ts = ntz_lit(export_time)
    body = F.struct(*[F.col(c) for c in dashboard.columns], ts.alias("export_time"))
    return dashboard.select(ts.alias("export_time"), F.to_json(body, {"ignoreNullFields": "false"}).alias("report"))


def _two_places(c: str) -> Column:
    """Number as text with two decimals and no thousands separators."""
    return F.col(c).cast("decimal(20,2)").cast("string")


def report_text(dashboard: DataFrame, guests: DataFrame, export_time) -> DataFrame:
    """``(export_time, report)``: a four-part plain-text digest of staff, guests, rooms and bookings."""
    ts = ntz_lit(export_time)
    j = dashboard.crossJoin(guests.select("today_new"))
    lines = [
        F.format_string("Hotel operations digest for %s, exported %s", F.col("stat_date").cast("string"), ts.cast("string")),
        F.format_string("1. Staff: %d in total, %d employed", F.col("employees"), F.col("active_employees")),
        F.format_string("2. Guests: %d in total, %d new on the day", F.col("customers"), F.col("today_new")),
        F.format_string(
            "3. Rooms: %d in total, %d occupied, occupancy %s%%",
            F.col("rooms"),
            F.col("occupied_rooms"),
            _two_places("occupancy_rate"),
        ),
        F.format_string(
            "4. Bookings: %d in total, %d created on the day, booked %s, paid %s",
            F.col("total_orders"),
            F.col("day_orders"),
            _two_places("day_total_amount"),
            _two_places("day_paid_amount"),
        ),
    ]
    return j.select(ts.alias("export_time"), F.concat_ws("\n", *lines).alias("report"))
