"""New table snapshots of the change jobs, every column, against hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

from lodgeframe.operators import changes as ops
from tests.helpers import bag
from tests.test_changes import BOOKED, BOOKINGS, REQUESTS, ROOMS, T, booking, room

GUESTS = "id bigint, name string, phone string, id_card string, created_at string"


def test_admission_adds_bookings_and_marks_rooms(spark):
    asked = ("2024-12-21", "2024-12-23")
    requests = spark.createDataFrame(
        [(1, 7, "101", *asked, "E1", None, None, None, None, "late", T), (2, 8, "101", *asked, None, None, None, None, None, None, T)], REQUESTS
    )
    bookings = spark.createDataFrame([booking("241220001", "102", "2024-12-20", "2024-12-22")], BOOKINGS)
    rooms = spark.createDataFrame([room("101"), room("102")], ROOMS)
    outcomes = ops.admit_bookings(requests, bookings, rooms, T.date())
    new = ops.admitted_bookings(outcomes, requests)
    assert new.columns == bookings.columns
    amounts = (2, Decimal("200.00"), Decimal("0.00"))
    assert bag(new.collect()) == bag([("241220002", 7, "101", "E1", *asked, *amounts, "未支付", "预定中", "late", T, T)])
    marked = ops.rooms_marked_booked(rooms, outcomes, requests)
    assert marked.columns == rooms.columns
    assert bag(marked.collect()) == bag([room("101", BOOKED), room("102")])


def test_payments_change_only_paid_bookings(spark):
    def row(order_id, paid, status):
        return (order_id, 1, "101", None, "2024-12-20", "2024-12-21", 1, Decimal("100.00"), paid, status, "预定中", None, T, T)

    bookings = spark.createDataFrame([row("B1", None, "未支付"), row("B2", None, "未支付"), row("B3", Decimal("10.00"), "部分支付")], BOOKINGS)
    paid = [(1, "B1", "60"), (2, "B1", "40"), (3, None, "5"), (4, "B9", "5"), (5, "B1", "0"), (6, "B3", "20"), (7, None, None)]
    payments = spark.createDataFrame([(i, o, a and Decimal(a)) for i, o, a in paid], "payment_id bigint, order_id string, payment_amount decimal(10,2)")
    outcomes = ops.apply_payments(payments, bookings)
    assert outcomes.count() == len(paid)
    after = ops.bookings_after_payments(bookings, outcomes)
    assert after.columns == bookings.columns
    expected = [row("B1", Decimal("100.00"), "已支付"), row("B2", None, "未支付"), row("B3", Decimal("30.00"), "部分支付")]
    assert bag(after.collect()) == bag(expected)


def test_registration_appends_accepted_guests(spark):
    # Names, phones and cards are made up for the test.
    known = (5, "甲", "1", "c1", "2024-01-01 00:00:00")
    guests = spark.createDataFrame([known], GUESTS)
    signups = spark.createDataFrame([(1, " 乙 ", "2", "c2"), (2, "丙", "2", "c3"), (3, "丁", "4", "c4")], "signup_id bigint, name string, phone string, id_card string")
    after = ops.customers_with_registered(guests, ops.register_guests(signups, guests), T)
    assert after.columns == guests.columns
    stamp = T.strftime("%Y-%m-%d %H:%M:%S")
    assert bag(after.collect()) == bag([known, (6, "乙", "2", "c2", stamp), (7, "丁", "4", "c4", stamp)])
