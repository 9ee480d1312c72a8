"""Batch change operators against hand-worked cases and one-at-a-time models."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lodgeframe.operators import changes as ops

FREE, BOOKED = "空闲", "已预订"
ROOMS = "room_number string, room_type string, has_window int, has_breakfast int, price decimal(10,2), status string, description string, area int, capacity int"
BOOKINGS = (
    "order_id string, customer_id bigint, room_number string, employee_id string, check_in_date string, check_out_date string, "
    "days int, total_amount decimal(10,2), paid_amount decimal(10,2), payment_status string, order_status string, "
    "special_requests string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
REQUESTS = (
    "request_id bigint, customer_id bigint, room_number string, check_in_date string, check_out_date string, employee_id string, "
    "order_status string, payment_status string, total_amount decimal(10,2), paid_amount decimal(10,2), special_requests string, "
    "submitted_at timestamp_ntz"
)
T = dt.datetime(2024, 12, 20, 9, 0)


def room(n, status=FREE, price="100.00"):
    return (n, "单人房", 1, 1, Decimal(price) if price else None, status, None, 23, 1)


def booking(oid, rn, ci, co, status="预定中"):
    return (oid, 5, rn, None, ci, co, 1, Decimal("100.00"), None, "未支付", status, None, T, T)


def request(rid, rn, ci="2025-01-10", co="2025-01-12", cust=7, total=None, order_status=None, payment_status=None):
    return (rid, cust, rn, ci, co, None, order_status, payment_status, Decimal(total) if total else None, None, None, T)


def test_admission_checks_in_order(spark):
    rooms = spark.createDataFrame(
        [room("101"), room("102", BOOKED), room("103"), room("104"), room("105", price=None), room("106")], ROOMS
    )
    bookings = spark.createDataFrame(
        [
            booking("241220001", "103", "2025-01-11", "2025-01-13"),
            booking("241220002", "104", "2025-01-12", "2025-01-14"),
            booking("241220abc", "106", "2025-01-01", "2025-03-01", status="已取消"),
        ],
        BOOKINGS,
    )
    reqs = spark.createDataFrame(
        [
            request(1, None),
            request(2, "101", ci="2025-02-30"),
            request(3, "X00"),
            request(4, "102"),
            request(5, "103"),
            request(6, "104"),
            request(7, "101", order_status="bogus"),
            request(8, "101", total="0"),
            request(9, "101"),
            request(10, "105", total="-1"),
            request(11, "106", ci="2025/01/12", co="2025/01/10", total="50.00"),
        ],
        REQUESTS,
    )
    got = {r.request_id: r for r in ops.admit_bookings(reqs, bookings, rooms, dt.date(2024, 12, 20)).collect()}
    reasons = {k: v.reason for k, v in got.items()}
    assert reasons == {
        1: "missing_field",
        2: "invalid_date",
        3: "no_room",
        4: "not_free",
        5: "conflict",
        6: None,
        7: "invalid_status",
        8: None,
        9: "not_free",
        10: None,
        11: None,
    }
    # Back-to-back stays do not conflict; the lowest valid request per room
    # wins; serials continue after the day's highest numeric serial (2).
    assert (got[6].order_id, got[6].days, got[6].total_amount) == ("241220003", 2, Decimal("200.00"))
    assert (got[8].order_id, got[8].days, got[8].total_amount) == ("241220004", 2, Decimal("200.00"))
    assert (got[10].order_id, got[10].total_amount) == ("241220005", Decimal("-1.00"))
    assert (got[11].order_id, got[11].days, got[11].total_amount) == ("241220006", 1, Decimal("50.00"))
    assert got[9].order_id is None and got[9].days is None


def test_reversed_probe_conflicts_with_containing_stay(spark):
    rooms = spark.createDataFrame([room("101")], ROOMS)
    bookings = spark.createDataFrame([booking("1", "101", "2025-01-01", "2025-01-31")], BOOKINGS)
    reqs = spark.createDataFrame([request(1, "101", ci="2025-01-12", co="2025-01-10")], REQUESTS)
    got = ops.admit_bookings(reqs, bookings, rooms, dt.date(2024, 12, 20)).collect()
    assert got[0].reason == "conflict"


def test_payments_follow_arrival_order(spark):
    rnd = random.Random(4)
    books = [("o1", Decimal("100.00"), None), ("o2", Decimal("50.00"), Decimal("10.00")), ("o3", Decimal("0.00"), None)]
    bookings = spark.createDataFrame(
        [(o, 1, "101", None, "2025-01-01", "2025-01-02", 1, t, p, "已退款", "预定中", None, T, T) for o, t, p in books], BOOKINGS
    )
    pays = []
    for pid in range(1, 80):
        amount = rnd.choice([Decimal("10.00"), Decimal("25.50"), Decimal("0.00"), Decimal("-3.00"), None])
        pays.append((pid, rnd.choice(["o1", "o2", "o3", "o1 ", "zz"]), amount, "cash", T, T))
    payments = spark.createDataFrame(pays, "payment_id bigint, order_id string, payment_amount decimal(10,2), channel string, paid_at timestamp_ntz, recorded_at timestamp_ntz")
    got = {r.payment_id: (r.accepted, r.reason, r.paid_after, r.status_after) for r in ops.apply_payments(payments, bookings).collect()}
    paid = {o: p or Decimal(0) for o, _, p in books}
    total = {o: t for o, t, _ in books}
    want = {}
    for pid, oid, amount, *_ in pays:
        if amount is None or amount <= 0:
            want[pid] = (False, "invalid_amount", None, None)
        elif oid not in paid:
            want[pid] = (False, "unknown_order", None, None)
        else:
            paid[oid] += amount
            p = paid[oid]
            status = "未支付" if p <= 0 else "已支付" if p >= total[oid] else "部分支付"
            want[pid] = (True, None, p, status)
    assert got == want


CHANGES = (
    "change_id bigint, order_id string, op string, room_number string, check_in_date string, check_out_date string, days int, "
    "total_amount decimal(10,2), paid_amount decimal(10,2), payment_status string, order_status string, special_requests string, "
    "employee_id string, changed_at timestamp_ntz"
)


def change(cid, oid, op, status=None, room_number=None, at=T):
    return (cid, oid, op, room_number, None, None, None, None, None, None, status, None, None, at)


def test_change_feed_in_change_id_order(spark):
    bookings = spark.createDataFrame(
        [booking("a", "101", "2025-01-01", "2025-01-02"), booking("b", "102", "2025-01-01", "2025-01-02"), booking("c", "103", "2025-01-01", "2025-01-02")],
        BOOKINGS,
    )
    later = T + dt.timedelta(hours=1)
    feed = spark.createDataFrame(
        [
            change(1, "a", "update", status="已入住", at=later),
            change(2, "a", "update", room_number="201"),
            change(3, "a", "update", status="bogus"),
            change(4, "b", "delete"),
            change(5, "b", "update", status="已完成"),
            change(6, "b", "delete"),
            change(7, "c", "UPDATE", status="已完成"),
            change(8, "c", "update"),
            change(9, "zz", "update", status="已完成"),
            change(10, "c", "upsert", status="已完成"),
        ],
        CHANGES,
    )
    outcomes = ops.change_outcomes(feed, bookings)
    got = {r.change_id: r.reason for r in outcomes.collect()}
    assert got == {
        1: None,
        2: None,
        3: "invalid_status",
        4: None,
        5: "unknown_order",
        6: "unknown_order",
        7: "unknown_op",
        8: "empty_patch",
        9: "unknown_order",
        10: "unknown_op",
    }
    after = {r.order_id: r for r in ops.bookings_after_changes(bookings, feed, outcomes).collect()}
    assert set(after) == {"a", "c"}
    assert after["a"].order_status == "已入住" and after["a"].room_number == "201" and after["a"].updated_at == T
    assert after["c"].order_status == "预定中"


def test_guest_registration_one_at_a_time(spark):
    rnd = random.Random(9)
    # Names, phones and ID cards below are made up for the test.
    existing = spark.createDataFrame(
        [(1, "散客", "13000000000", "ID-0", "2024-01-01"), (2, "王", " 13000000001　", "ID-1", None)],
        "id bigint, name string, phone string, id_card string, created_at string",
    )
    signups = []
    for sid in range(1, 120):
        phone = rnd.choice(["13000000000", "13000000001", "13000000002", " 13000000003", "13000000004", "", None])
        card = rnd.choice(["ID-1", "ID-2", "ID-3 ", "ID-4", "ID-5", None])
        name = rnd.choice(["李", "  ", "赵"])
        signups.append((sid, name, phone, card, T))
    df = spark.createDataFrame(signups, "signup_id bigint, name string, phone string, id_card string, submitted_at timestamp_ntz")
    got = {r.signup_id: (r.accepted, r.reason, r.customer_id) for r in ops.register_guests(df, existing).collect()}
    phones, cards = {"13000000000", "13000000001"}, {"ID-0", "ID-1"}
    next_id, want = 3, {}
    for sid, name, phone, card, _ in signups:
        n, p, c = (v.strip() if v is not None else None for v in (name, phone, card))
        if not n or not p or not c:
            want[sid] = (False, "missing_field", None)
        elif p in phones or c in cards:
            want[sid] = (False, "duplicate", None)
        else:
            want[sid] = (True, None, next_id)
            next_id += 1
            phones.add(p)
            cards.add(c)
    assert got == want
