"""Deliberate behaviour choices, one test each, and results on a deliberately skewed copy of the tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeframe.plans import changes, dashboard, lookups, reports
from tests.conftest import duck_over
from tests.helpers import bag
from tests.test_sql_equivalence import PAIRS


def test_empty_day_statistics_are_zero(spark, data_root):
    quiet = dt.date(2030, 1, 1)
    row = reports.today_booking_stats(spark, f"{data_root}/sf0.001", as_of=quiet).collect()[0]
    assert tuple(row) == (0, 0, 0, 0, Decimal("0.00"), Decimal("0.00"), 0.0)
    day = reports.day_revenue(spark, f"{data_root}/sf0.001", stat_date=quiet).collect()[0]
    assert tuple(day) == (0, 0, 0, 0, Decimal("0.00"), Decimal("0.00"))
    totals = reports.revenue_totals(spark, f"{data_root}/sf0.001", as_of=quiet).collect()[0]
    assert tuple(totals) == (Decimal("0.00"), Decimal("0.00"), 0, Decimal("0.00"), Decimal("0.00"))


def test_occupancy_status_set_is_a_parameter(spark, data_root):
    d = f"{data_root}/sf0.01"
    day = dt.date(2024, 6, 15)
    default = reports.occupancy(spark, d, stat_date=day).collect()[0].occupied
    widened = reports.occupancy(spark, d, stat_date=day, active=("预定中", "已入住", "已完成")).collect()[0].occupied
    assert widened >= default


def test_trend_lengths_are_parameters(spark, data_root):
    d = f"{data_root}/sf0.01"
    eight = {r.date for r in reports.booking_trend(spark, d).collect()}
    seven = {r.date for r in reports.week_trend(spark, d).collect()}
    assert min(eight) == dt.date(2024, 12, 13) and min(seven) == dt.date(2024, 12, 14)
    wider = {r.date for r in reports.booking_trend(spark, d, days_back=30).collect()}
    assert eight < wider


def test_listings_never_show_password_hashes(spark, data_root):
    for df in (lookups.employees_enriched(spark, f"{data_root}/sf0.001"), lookups.search_employees(spark, f"{data_root}/sf0.001")):
        assert "password_hash" not in df.columns


def test_text_digest_counts_new_guests(spark, data_root):
    d = f"{data_root}/sf0.01"
    new = reports.customer_summary(spark, d).collect()[0].today_new
    text = dashboard.export_report_text(spark, d).collect()[0].report
    assert f"{new} new on the day" in text


def test_page_below_one_is_an_error(spark, data_root):
    with pytest.raises(ValueError):
        lookups.page_bookings(spark, f"{data_root}/sf0.001", page=0)


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    """A copy of the small tables where one guest, room, employee and creation minute hold large shares of bookings."""
    src = f"{data_root}/sf0.01"
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in ("departments", "employees", "customers", "rooms", "booking_requests", "payments", "room_actions",
                 "booking_changes", "guest_signups", "access_log", "forecasts", "documents"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    b = spark.read.parquet(f"{src}/bookings.parquet")
    h = F.abs(F.hash("order_id")) % 100
    hot_minute = dt.datetime(2024, 12, 20, 10, 30)
    skewed = (
        b.withColumn("customer_id", F.when(h < 35, F.lit(1)).otherwise(F.col("customer_id")))
        .withColumn("room_number", F.when((h >= 35) & (h < 60), F.lit("101")).otherwise(F.col("room_number")))
        .withColumn("employee_id", F.when(h >= 60, F.lit("2019001")).otherwise(F.col("employee_id")))
        .withColumn("created_at", F.when(h % 3 == 0, F.lit(hot_minute)).otherwise(F.col("created_at")))
    )
    skewed.repartition(6).write.parquet(f"{out}/bookings.parquet")
    return out


SKEW_JOBS = {
    "bookings_enriched", "bookings_on_date", "bookings_for_customer", "bookings_for_room", "room_availability",
    "admit_bookings", "revenue_by_room_type", "top_customers", "occupancy_by_night", "apply_payments",
    "check_constraints", "dashboard_summary", "page_bookings", "compact_customer_ids",
}


@pytest.mark.parametrize("job,sql", [(j, s) for j, s in PAIRS if j.__name__ in SKEW_JOBS], ids=lambda x: getattr(x, "__name__", "sql"))
def test_skewed_tables_match_statements(spark, skewed_dir, job, sql):
    df = job(spark, skewed_dir)
    rel = duck_over(skewed_dir).sql(sql)
    assert bag(df.collect()) == bag(rel.fetchall())


def test_room_replay_on_skewed_copy(spark, skewed_dir):
    assert changes.replay_room_actions(spark, skewed_dir).count() > 0


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    d = f"{data_root}/sf0.01"
    jobs = (reports.today_booking_stats, reports.revenue_daily, reports.booking_trend, lookups.bookings_on_date, dashboard.dashboard_summary)
    before = [bag(job(spark, d).collect()) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [bag(job(spark, d).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before
