"""Invariants: one outcome per request, parts sum to totals, results independent of input partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeframe.operators import quality
from lodgeframe.operators.lookups import overlapping_pairs
from lodgeframe.operators.ordering import accept_in_order
from lodgeframe.plans import changes, lookups, reports
from tests.helpers import bag
from tests.test_ordering import one_at_a_time


def test_every_request_gets_one_outcome(spark, data_root):
    d = f"{data_root}/odd"
    raw = {name: spark.read.parquet(f"{d}/{name}.parquet") for name in ("booking_requests", "payments", "room_actions", "guest_signups", "booking_changes")}
    cases = [
        (changes.admit_bookings(spark, d), "request_id", raw["booking_requests"].select("request_id").distinct().count()),
        (changes.apply_payments(spark, d), "payment_id", raw["payments"].select("payment_id").distinct().count()),
        (changes.replay_room_actions(spark, d), "action_id", raw["room_actions"].select("action_id").distinct().count()),
        (changes.register_guests(spark, d), "signup_id", raw["guest_signups"].select("signup_id").distinct().count()),
        (changes.delete_bookings(spark, d), "change_id", raw["booking_changes"].where("op = 'delete'").count()),
    ]
    for outcomes, key, expected in cases:
        assert outcomes.count() == expected
        assert outcomes.select(key).distinct().count() == expected
        assert outcomes.where(F.col("accepted").isNull()).count() == 0


def test_daily_revenue_sums_to_totals(spark, data_root):
    d = f"{data_root}/sf0.01"
    totals = reports.revenue_totals(spark, d).collect()[0]
    daily = reports.revenue_daily(spark, d).agg(F.sum("daily_revenue"), F.sum("daily_paid"), F.sum("daily_orders")).collect()[0]
    assert (daily[0], daily[1], daily[2]) == (totals.total_revenue, totals.total_paid, totals.order_count)
    by_type = reports.revenue_by_room_type(spark, d).agg(F.sum("revenue")).collect()[0][0]
    assert by_type <= totals.total_revenue


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory):
    """The small tables rewritten as many small, shuffled files."""
    out = str(tmp_path_factory.mktemp("many"))
    for name in ("departments", "employees", "customers", "rooms", "bookings", "booking_requests", "payments",
                 "room_actions", "booking_changes", "guest_signups"):
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").repartition(11).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(
    "job",
    [changes.replay_room_actions, changes.register_guests, changes.apply_payments, changes.admit_bookings,
     lookups.bookings_on_date, lookups.list_rooms, reports.occupancy_by_night, changes.compact_customer_ids],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_file_layout(spark, data_root, many_files, job):
    assert bag(job(spark, many_files).collect()) == bag(job(spark, f"{data_root}/sf0.01").collect())


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, keys), min_size=1, max_size=25))
def test_two_key_acceptance_property(spark, pairs):
    rows = [(i + 1, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "seq long, a string, b string")
    got = {r.seq: r.accepted for r in accept_in_order(df, "seq", ["a", "b"], ["x", "y"]).collect()}
    assert got == one_at_a_time(rows)


days = st.integers(min_value=0, max_value=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["r1", "r2"]), days, days), min_size=1, max_size=15),
    st.lists(st.tuples(st.sampled_from(["r1", "r2"]), days, days), min_size=0, max_size=15),
)
def test_overlap_property(spark, probes, stays):
    base = dt.date(2025, 3, 1)
    p = [(i, r, base + dt.timedelta(a), base + dt.timedelta(b)) for i, (r, a, b) in enumerate(probes)]
    s = [(f"o{i}", r, base + dt.timedelta(a), base + dt.timedelta(b)) for i, (r, a, b) in enumerate(stays)]
    pdf = spark.createDataFrame(p, "request_id long, room_number string, p_in date, p_out date")
    sdf = spark.createDataFrame(s, "order_id string, room_number string, s_in date, s_out date")
    got = sorted((r.request_id, r.order_id) for r in overlapping_pairs(pdf, sdf).collect())
    want = sorted((i, o) for i, pr, pi, po in p for o, sr, si, so in s if pr == sr and so > pi and si < po)
    assert got == want


def test_repeated_keys_are_grouped_by_few_rows_a_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_AT_ONCE", 100)
    rows = spark.range(1000).select(F.when(F.col("id") > 1, F.col("id") % 998).alias("k"))
    dealt = rows.transform(quality.repeated_keys, "k")
    assert sorted(map(tuple, dealt.collect()), key=str) == [(None, 2)]
    assert rows.union(rows.where("k = 7")).transform(quality.repeated_keys, "k").where("k = 7").collect()[0]["_n"] == 2
    assert dealt.rdd.getNumPartitions() == 11
