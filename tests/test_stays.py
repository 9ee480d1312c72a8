"""Stays, vacancies and merged guests against plain models, with rooms and guests that hold most rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lodgeframe.operators import history, stays
from lodgeframe.plans import stays as jobs
from lodgeframe.sources.schemas import SCHEMAS
from tests.helpers import bag
from tests.test_feeds import clean, written
from tests.test_identity import components

START = dt.date(2024, 1, 1)
T = dt.datetime(2024, 1, 1)


def made_bookings(spark, n, seed, rooms="1112"):
    """Invented bookings; most want room 1, a few last for years or are reversed."""
    random.seed(seed)
    rows = []
    for i in range(n):
        begin = START + dt.timedelta(days=random.randint(0, 400))
        until = begin + dt.timedelta(days=random.choice([1, 1, 2, 3, 9, 40, -2, 0]))
        text = "9999-12-31" if i % 50 == 7 else until.isoformat()
        status = random.choice(["预定中", "已入住", "异常", "已取消", None])
        rows.append((f"B{i:04d}", 1, random.choice(rooms), None, begin.strftime("%Y/%m/%d"), text, 1, Decimal("10.00"), None, None, status, None, T, T))
    return spark.createDataFrame(rows, SCHEMAS["bookings"])


def open_stays(bookings):
    return [
        (r.order_id, r.room_number, dt.date.fromisoformat(r.check_in_date.replace("/", "-")), dt.date.fromisoformat(r.check_out_date))
        for r in bookings.collect()
        if r.order_status not in (None, "已取消", "已完成")
    ]


def made_rooms(spark, *numbers):
    return spark.createDataFrame([(r, "单人房", 1, 1, None, "空闲" if r != "2" else None, "", 1, 1) for r in numbers], SCHEMAS["rooms"])


def test_clashes_in_a_busy_room(spark):
    bookings = made_bookings(spark, 600, 1)
    own = [s for s in open_stays(bookings) if s[2] < s[3] and s[1] != "2"]
    want = [
        (a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3]), (min(a[3], b[3]) - max(a[2], b[2])).days)
        for a in own for b in own if a[0] < b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    ]
    assert len(want) > 500
    assert bag(stays.double_bookings(bookings, made_rooms(spark, "1", "3")).collect()) == bag(want)
    assert stays.double_bookings(bookings.limit(0), made_rooms(spark, "1")).collect() == []


def test_vacancies_night_by_night(spark):
    bookings, first, last = made_bookings(spark, 40, 2).where("check_out_date < '9'"), dt.date(2024, 3, 1), dt.date(2024, 12, 1)
    taken = {}
    for _, room, a, b in open_stays(bookings):
        taken.setdefault(room, set()).update(a + dt.timedelta(days=k) for k in range((b - a).days))
    want = []
    for room in ("1", "2", "9"):
        run, night = None, first
        while night <= last:
            free = night < last and night not in taken.get(room, ())
            if free and run is None:
                run = night
            if not free and run is not None:
                want.append((room, run, night, (night - run).days, "单人房", room != "2"))
                run = None
            night += dt.timedelta(days=1)
    rooms = made_rooms(spark, "1", "2", "9")
    assert len(want) > 8
    assert bag(stays.room_vacancies(rooms, bookings, first, last).collect()) == bag(want)
    assert stays.room_vacancies(rooms, bookings, last, last).collect() == []


def test_shares_of_stays_add_up(spark):
    bookings = made_bookings(spark, 60, 3).where("check_out_date < '9'").withColumnRenamed("order_status", "_s").selectExpr("*", "'已完成' AS order_status")
    sold = stays.room_performance(bookings, made_rooms(spark, "1", "2", "9"), ["已完成"])
    total = sum(r.revenue for r in sold.collect())
    real = bookings.where("replace(check_in_date, '/', '-') < check_out_date").count()
    assert abs(total - 10 * real) < 1e-6
    assert stays.room_performance(bookings, made_rooms(spark, "1"), ["异常"]).collect() == []


def test_statuses_stay_right_once_corrected(spark, data_root):
    from lodgeframe.plans.common import AS_OF
    from lodgeframe.sources.tables import Catalog

    c = Catalog(spark, f"{data_root}/odd")
    once = stays.rooms_with_statuses(c.rooms, stays.right_room_statuses(c.rooms, c.bookings, AS_OF))
    assert once.columns == c.rooms.columns and once.count() == c.rooms.count()
    assert stays.right_room_statuses(once, c.bookings, AS_OF).where("changed").count() == 0


def test_a_booking_that_is_changed_all_the_time(spark):
    bookings = made_bookings(spark, 2, 5)
    random.seed(5)
    changes = [
        (i, "B0000", "update", None, None, None, random.choice([None, i]), None, None, None, random.choice([None, "异常", "bad"]), None, None, T + dt.timedelta(seconds=20 * random.randint(0, 60)))
        for i in range(120)
    ]
    changes.append((120, "B0000", "delete", *[None] * 10, T + dt.timedelta(seconds=1000)))
    feed = spark.createDataFrame([c[:14] for c in changes], SCHEMAS["booking_changes"])
    start = next(r for r in bookings.collect() if r.order_id == "B0000")
    state, versions = (start.days, start.order_status), [[None, None, start.days, start.order_status]]
    for c in sorted(changes, key=lambda c: (c[13], c[0])):
        if c[2] == "delete":
            versions[-1][1] = c[13]
            break
        if c[10] == "bad" or c[6] is None and c[10] is None:
            continue
        state = (state[0] if c[6] is None else c[6], state[1] if c[10] is None else c[10])
        versions[-1][1] = c[13]
        versions.append([c[13], None, *state])
    want = [(k, *v) for k, v in enumerate([v for v in versions if v[0] is None or v[0] != v[1]], 1)]
    got = history.booking_versions(bookings, feed).where("order_id = 'B0000'").select("version", "valid_from", "valid_to", "days", "order_status")
    assert len(want) > 20 and bag(got.collect()) == bag(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_guests_on_data(spark, data_root, scratch_dir, folder):
    d = f"{data_root}/{folder}"
    guests = {g["id"]: g for g in pq.read_table(f"{d}/customers.parquet").to_pylist()}
    group = components([(i, g["phone"], g["id_card"]) for i, g in guests.items()])
    kept = {i: group.get(i, (i,))[0] for i in guests}
    people = {}
    for i, k in kept.items():
        people.setdefault(k, []).append(guests[i])
    bookings = pq.read_table(f"{d}/bookings.parquet", columns=["order_id", "customer_id"]).to_pylist()
    moved = [(b["order_id"], kept.get(b["customer_id"], b["customer_id"])) for b in bookings]
    held = {}
    for _, k in moved:
        held[k] = held.get(k, 0) + 1
    want = [
        (k, guests[k]["name"], *[tuple(sorted({clean(g[c]) for g in own} - {None})) for c in ("phone", "id_card")], len(own), held.get(k, 0))
        for k, own in people.items()
    ]
    got = jobs.merge_duplicate_guests(spark, d, out_dir=scratch_dir)
    assert got.columns == ["id", "name", "phones", "id_cards", "records", "bookings"]
    assert bag(got.collect()) == bag(want)
    assert bag(written(spark, scratch_dir, "merge_duplicate_guests", "bookings").select("order_id", "customer_id").collect()) == bag(moved)
    left = written(spark, scratch_dir, "merge_duplicate_guests", "customers")
    assert left.columns == [f.name for f in SCHEMAS["customers"]] and {r.id for r in left.collect()} == set(people)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_forecast_is_close_to_what_came(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.night: r for r in jobs.forecast_room_demand(spark, d).collect()}
    assert len(got) == 30
    as_of = min(got) - dt.timedelta(days=1)
    final, early = dict.fromkeys(got, 0), dict.fromkeys(got, 0)
    for b in pq.read_table(f"{d}/bookings.parquet", columns=["check_in_date", "check_out_date", "created_at"]).to_pylist():
        try:
            first, until = (dt.date.fromisoformat(b[c].strip().replace("/", "-")) for c in ("check_in_date", "check_out_date"))
        except ValueError:
            continue
        if b["created_at"] is not None:
            for night in got:
                if first <= night < until:
                    final[night] += 1
                    early[night] += b["created_at"].date() <= as_of
    assert {n: r.on_the_books for n, r in got.items()} == early
    assert all(r.expected >= r.on_the_books for r in got.values())
    assert sum(abs(got[n].expected - final[n]) for n in got) <= 0.1 * sum(final.values())


def test_later_bookings_do_not_change_the_forecast(spark):
    bookings = made_bookings(spark, 50, 8)
    later = bookings.selectExpr("* EXCEPT (created_at)", "TIMESTAMP_NTZ'2024-01-02 00:00:00' AS created_at").select(bookings.columns)
    one, other = (bag(stays.forecast_room_demand(b, START).collect()) for b in (bookings, bookings.union(later)))
    assert one == other and len(one) == 30
    assert {r.expected for r in stays.forecast_room_demand(bookings.limit(0), START).collect()} == {0.0}
