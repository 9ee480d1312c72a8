"""Interval overlap, availability probes and searches."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lodgeframe.operators.lookups import filter_bookings, overlapping_pairs, page_bookings, search_customers


def test_overlap_pairs_match_brute_force_with_reversed_ranges(spark):
    rnd = random.Random(8)
    base = dt.date(2025, 1, 1)

    def day():
        return base + dt.timedelta(days=rnd.randint(0, 60))

    probes = [(i, rnd.choice(["101", "102"]), day(), day()) for i in range(1, 120)]
    stays = [(f"o{i}", rnd.choice(["101", "102", "103"]), day(), day()) for i in range(1, 150)]
    probes.append((999, "101", None, day()))
    p = spark.createDataFrame(probes, "request_id long, room_number string, p_in date, p_out date")
    s = spark.createDataFrame(stays, "order_id string, room_number string, s_in date, s_out date")
    got = sorted((r.request_id, r.order_id) for r in overlapping_pairs(p, s).collect())
    want = sorted(
        (rid, oid)
        for rid, pr, pi, po in probes
        for oid, sr, si, so in stays
        if pr == sr and pi is not None and po is not None and so > pi and si < po
    )
    assert got == want


def test_search_customers_digits_match_id(spark):
    # Guest rows below are made up for the test.
    df = spark.createDataFrame(
        [(12, "A", "139", "X"), (3, "B", "1123", "Y"), (4, "b_c", "000", "Z"), (5, "C", None, "12")],
        "id bigint, name string, phone string, id_card string",
    )
    assert [r.id for r in search_customers(df, "12").collect()] == [3, 5, 12]
    assert [r.id for r in search_customers(df, "B_").collect()] == [4]
    assert [r.id for r in search_customers(df, "").collect()] == [3, 4, 5, 12]


def test_keyword_is_literal_and_pages_are_stable(spark):
    t = dt.datetime(2024, 5, 1)
    bookings = spark.createDataFrame(
        [(f"24050100{i}", i, "101" if i % 2 else "1%1", None, "2024-06-01", "2024-06-02", 1, None, None, "未支付", "预定中", None,
          t + dt.timedelta(minutes=i // 3), t) for i in range(1, 30)],
        "order_id string, customer_id bigint, room_number string, employee_id string, check_in_date string, check_out_date string, "
        "days int, total_amount decimal(10,2), paid_amount decimal(10,2), payment_status string, order_status string, "
        "special_requests string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    customers = spark.createDataFrame([(1, "Amy", "555")], "id bigint, name string, phone string")
    rooms = spark.createDataFrame([("101", "单人房")], "room_number string, room_type string")
    employees = spark.createDataFrame([("E1", "x")], "employee_id string, employee_name string")
    hits = filter_bookings(bookings, customers, rooms, employees, keyword="1%1")
    assert sorted(r.room_number for r in hits.collect()) == ["1%1"] * 14
    everything = filter_bookings(bookings, customers, rooms, employees)
    pages = [page_bookings(everything, p).collect() for p in (1, 2, 3)]
    order = sorted(everything.collect(), key=lambda r: (-r.created_at.timestamp(), r.order_id))
    flat = [r.order_id for page in pages for r in page]
    assert flat == [r.order_id for r in order]
    assert [r.position for r in pages[1]] == list(range(11, 21))
    assert {r.total for page in pages for r in page} == {29}
    assert page_bookings(everything.where(F.lit(False)), 1).count() == 0


def test_match_count_equals_search_rows(spark, data_root):
    from lodgeframe.operators.lookups import count_matches
    from lodgeframe.sources.tables import Catalog

    c = Catalog(spark, f"{data_root}/odd")
    cases = [
        {},
        {"keyword": "10"},
        {"keyword": "Zh", "payment_status": "已支付"},
        {"order_status": "已完成", "start": dt.date(2024, 3, 1), "end": dt.date(2024, 9, 30)},
    ]
    for filters in cases:
        rows = filter_bookings(c.bookings, c.customers, c.rooms, c.employees, **filters).count()
        assert count_matches(c.bookings, c.customers, **filters).collect()[0].total == rows


def test_stays_without_a_status_do_not_block(spark):
    from lodgeframe.operators.lookups import room_availability

    states = {"1": None, "2": "异常", "3": "已取消", "4": "已完成", "5": "预定中"}
    rooms = spark.createDataFrame([(r, "空闲") for r in states], "room_number string, status string")
    stays = [(f"B{r}", r, "2024-12-20", "2024-12-22", s) for r, s in states.items()]
    bookings = spark.createDataFrame(stays, "order_id string, room_number string, check_in_date string, check_out_date string, order_status string")
    asked = [(int(r), r, dt.date(2024, 12, 21), dt.date(2024, 12, 23)) for r in states]
    probes = spark.createDataFrame(asked, "request_id bigint, room_number string, p_in date, p_out date")
    free = {r.request_id: r.available for r in room_availability(probes, rooms, bookings).collect()}
    assert free == {1: True, 2: False, 3: True, 4: True, 5: False}
