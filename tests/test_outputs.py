"""Exports, typed loads, approximate counts and plan shapes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeframe.plans import dashboard, features, loads, lookups, reports
from lodgeframe.sources.tables import read_rooms
from tests.helpers import bag


def test_json_report_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    row = dashboard.export_report_json(spark, data_dir).collect()[0]
    doc = json.loads(row.report, parse_float=Decimal)
    dash = dashboard.dashboard_summary(spark, data_dir).collect()[0].asDict()
    assert set(doc) == set(dash) | {"export_time"}
    assert doc["stat_date"] == dash["stat_date"].isoformat()
    for key in ("employees", "rooms", "occupied_rooms", "total_orders", "day_orders"):
        assert doc[key] == dash[key]
    assert doc["day_total_amount"] == dash["day_total_amount"]
    assert doc["day_paid_amount"] == dash["day_paid_amount"]
    assert row.export_time == dt.datetime.fromisoformat(doc["export_time"])


def test_unknown_export_type_fails(spark, data_root):
    with pytest.raises(ValueError):
        dashboard.export_report(spark, f"{data_root}/sf0.001", "xml")
    with pytest.raises(ValueError):
        dashboard.chart_series(spark, f"{data_root}/sf0.001", charts=("pie",))


def test_text_digest_has_four_parts(spark, data_root):
    text = dashboard.export_report_text(spark, f"{data_root}/sf0.001").collect()[0].report
    lines = text.split("\n")
    assert [ln[:2] for ln in lines[1:]] == ["1.", "2.", "3.", "4."]


def test_export_bookings_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert bag(lookups.export_bookings(spark, data_dir).collect()) == bag(lookups.filter_bookings(spark, data_dir).collect())


def test_load_bookings_splits_every_row(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    typed = loads.load_bookings(spark, data_dir, out_dir=scratch_dir)
    folder = typed.inputFiles()[0].split("/part=typed")[0].replace("file:", "")
    quarantined = loads.read_quarantine(spark, folder)
    raw = spark.read.parquet(f"{data_dir}/bookings.parquet")
    assert typed.count() + quarantined.count() == raw.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_rooms_without_migrated_columns_get_defaults(spark, scratch_dir):
    rows = [("101", "单人房", 1, 1, None, "空闲", None)]
    old = spark.createDataFrame(rows, "room_number string, room_type string, has_window int, has_breakfast int, price decimal(10,2), status string, description string")
    old.write.parquet(f"{scratch_dir}/rooms.parquet")
    r = read_rooms(spark, f"{scratch_dir}/rooms.parquet").collect()[0]
    assert (r.area, r.capacity) == (23, 2)
    kept = spark.createDataFrame([("102", "双人房", None, None, None, None, None, None, None)], "room_number string, room_type string, has_window int, has_breakfast int, price decimal(10,2), status string, description string, area int, capacity int")
    kept.write.parquet(f"{scratch_dir}/rooms2.parquet")
    r2 = read_rooms(spark, f"{scratch_dir}/rooms2.parquet").collect()[0]
    assert (r2.area, r2.capacity) == (None, None)


def test_approximate_counts_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r.night: r.occupied_rooms for r in features.approx_occupied_rooms_by_night(spark, data_dir).collect()}
    exact = {r.night: r.occupied for r in reports.occupancy_by_night(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for night, n in exact.items():
        assert (approx[night] == 0) if n == 0 else abs(approx[night] - n) <= 0.05 * n
    guests = {r.day: r.guests for r in features.approx_distinct_guests_by_day(spark, data_dir).collect()}
    b = spark.read.parquet(f"{data_dir}/bookings.parquet").where("created_at IS NOT NULL")
    truth = {r.d: r.n for r in b.groupBy(F.to_date("created_at").alias("d")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(guests) == set(truth)
    assert all(abs(guests[d] - n) <= 0.05 * n for d, n in truth.items())


def test_manifest_verification_flags_missing_and_changed(spark, scratch_dir):
    from lodgeframe.operators import manifest

    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "doc_id bigint, text string")
    entries = manifest.object_hashes(manifest.documents_as_objects(docs))
    manifest.write_manifest(entries, scratch_dir, dt.datetime(2024, 1, 1))
    current = spark.createDataFrame([(1, "a"), (2, "b "), (3, ""), (5, "new")], "doc_id bigint, text string")
    got = manifest.verify_manifest(manifest.read_manifest(spark, scratch_dir), manifest.object_hashes(manifest.documents_as_objects(current)))
    assert sorted((r.path, r.problem) for r in got.collect()) == [("2", "changed"), ("4", "missing")]
    with pytest.raises(Exception):
        manifest.read_manifest(spark, f"{scratch_dir}/nowhere")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for job in (lookups.room_availability, lookups.existing_customers, reports.revenue_by_room_type, lookups.bookings_for_customer):
        plan = _plan(job(spark, data_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    rev = reports.revenue_daily(spark, data_dir)
    rev.collect()
    plan = _plan(rev)
    assert "PushedFilters" in plan and "created_at" in plan.split("PushedFilters")[1][:300]


def test_full_report_sections_equal_the_standalone_reports(spark, data_root):
    data_dir = f"{data_root}/odd"
    report = dashboard.full_report(spark, data_dir).collect()[0]

    def rows(arr):
        return bag([tuple(r) for r in arr])

    def one(df):
        return tuple(df.collect()[0])

    assert tuple(report.dashboard) == one(dashboard.dashboard_summary(spark, data_dir))
    assert rows(report.bookings.by_status) == bag([(r.order_status, r["count"], r.total) for r in reports.booking_status_counts(spark, data_dir).collect()])
    assert rows(report.bookings.by_payment) == bag([tuple(r) for r in reports.payment_status_counts(spark, data_dir).collect()])
    assert tuple(report.bookings.today) == one(reports.today_booking_stats(spark, data_dir))
    assert rows(report.bookings.trend) == bag([tuple(r) for r in reports.booking_trend(spark, data_dir).collect()])
    assert tuple(report.revenue.totals) == one(reports.revenue_totals(spark, data_dir))
    assert rows(report.revenue.daily) == bag([tuple(r) for r in reports.revenue_daily(spark, data_dir).collect()])
    assert tuple(report.rooms.occupancy) == one(reports.occupancy(spark, data_dir))
    charts = dashboard.chart_series(spark, data_dir, charts=("employee_dept", "order_status", "room_type", "revenue_trend"))
    assert rows(report.charts) == bag([tuple(r) for r in charts.collect()])


def test_forecast_payload_edge_cases(spark):
    from lodgeframe.operators.weather import classify_forecasts, flatten_forecasts

    payloads = [
        (1, "A", '{"code": "200", "daily": [{"fxDate": "2024-03-10", "textDay": "雷阵雨", "tempMin": 3, "tempMax": "9.5", "humidity": 40}, {"fxDate": "2024-03-11"}]}'),
        (2, "B", '{"code": 200, "daily": [{"fxDate": "2024-03-10"}]}'),
        (3, "C", '{"code": "200", "daily": [{"fxDate": "2024-03-10", "textDay": "晴'),
        (4, "D", '{"code": "404", "daily": [{"fxDate": "2024-03-10"}]}'),
        (5, "E", '{"code": "200", "daily": [{"fxDate": "bad", "textDay": "雨夹雪"}]}'),
    ]
    df = spark.createDataFrame(payloads, "forecast_id long, city string, payload string")
    days = flatten_forecasts(df)
    got = {(r.forecast_id, r.position): (r.fx_date, r.text_day, r.temp_min, r.temp_max, r.humidity) for r in days.collect()}
    assert got == {
        (1, 0): ("2024-03-10", "雷阵雨", 3, None, "40"),
        (1, 1): ("2024-03-11", None, None, None, None),
        (5, 0): ("bad", "雨夹雪", None, None, None),
    }
    labels = {(r.forecast_id, r.position): (r.icon, r.label) for r in classify_forecasts(days).collect()}
    assert labels == {(1, 0): ("rain", "3月10日 周日"), (1, 1): ("cloud", "3月11日 周一"), (5, 0): ("rain", None)}


def test_command_line_parameters():
    from lodgeframe.__main__ import _value

    assert _value("none") is None
    assert _value("12") == 12 and _value("007") == "007"
    assert _value("预定中,已入住") == ("预定中", "已入住")
    assert _value("2024-12-20") == "2024-12-20"


def test_every_job_is_documented_and_takes_a_data_folder():
    import inspect

    from lodgeframe.plans import catalogue

    jobs = catalogue()
    assert len(jobs) >= 70
    for name, fn in jobs.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name
        assert (fn.__doc__ or "").strip(), name
        assert all(p.default is not inspect.Parameter.empty or p.kind is p.VAR_KEYWORD for p in list(inspect.signature(fn).parameters.values())[2:]), name
