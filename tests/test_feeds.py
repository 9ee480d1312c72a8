"""Change feeds against models that apply one change at a time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lodgeframe.operators import feeds
from lodgeframe.plans import feeds as jobs
from lodgeframe.plans.common import AS_OF
from lodgeframe.sources.schemas import SCHEMAS
from tests.helpers import bag

FREE, ACTIVE, LEFT = "空闲", "在职", "离职"
T = dt.datetime(2024, 12, 20)


def clean(v):
    return (v.strip() or None) if isinstance(v, str) else v


def table(path):
    return pq.read_table(path).to_pylist()


def ordered(changes):
    return sorted(changes, key=lambda c: c["change_id"])


def room_model(rooms, changes):
    """Rooms by number and whether each change was accepted."""
    rooms, accepted = {r["room_number"]: dict(r) for r in rooms}, {}
    defaults = {"has_window": 0, "capacity": 1, "area": 23, "price": Decimal("0.00"), "description": "", "room_type": None}
    for c in ordered(changes):
        n, op = c["room_number"], c["op"]
        given = {k: v if c[k] is None else c[k] for k, v in defaults.items()}
        ok = False
        if op == "add" and n not in rooms and c["room_type"] is not None:
            rooms[n], ok = {"room_number": n, "has_breakfast": None, "status": FREE, **given}, True
        elif op == "replace" and n in rooms and c["room_type"] is not None:
            rooms[n].update(given)
            ok = True
        elif op == "delete" and n in rooms and rooms[n]["status"] == FREE:
            del rooms[n]
            ok = True
        accepted[c["change_id"]] = ok
    return rooms, accepted


def year_of(text):
    try:
        text = clean(text)
        return str(dt.datetime.strptime(text.replace("/", "-"), "%Y-%m-%d").year) if len(text) == 10 else str(AS_OF.year)
    except (ValueError, AttributeError):
        return str(AS_OF.year)


def staff_model(employees, changes):
    """Employees by id and whether each change was accepted."""
    staff, accepted = {e["employee_id"]: dict(e) for e in employees}, {}
    start, held, serial = set(staff), {}, {}
    for e in employees:
        if e["username"] is not None:
            held.setdefault(e["username"], set()).add(e["employee_id"])
        if len(e["employee_id"]) >= 4:
            tail = e["employee_id"][4:]
            serial[e["employee_id"][:4]] = max(serial.get(e["employee_id"][:4], 0), int(tail) if tail.isdigit() else 0)
    attributes = feeds.STAFF_ATTRIBUTES
    for c in ordered(changes):
        op, i, ok = c["op"], c["employee_id"], False
        if op == "delete" and i in start and i in staff:
            del staff[i]
            ok = True
        elif op in ("hire", "update"):
            v = {a: clean(c[a]) if op == "hire" else c[a] for a in attributes}
            if op == "hire":
                v |= {a: d for a, d in (("hire_date", AS_OF.isoformat()), ("status", ACTIVE), ("salary", Decimal("0.00"))) if v[a] is None}
                ok, who = v["employee_name"] is not None and v["gender"] is not None, f"new {c['change_id']}"
            else:
                ok, who = i in start and i in staff and any(x is not None for x in v.values()), i
            ok = ok and v["gender"] in (None, "男", "女") and v["status"] in (None, ACTIVE, LEFT)
            ok = ok and (v["username"] is None or not held.get(v["username"], set()) - {who})
            if ok and op == "hire":
                year = year_of(v["hire_date"])
                serial[year] = serial.get(year, 0) + 1
                i = who = f"{year}{serial[year]:03d}"
                staff[i] = {"employee_id": i, "termination_date": None, **v}
            elif ok:
                e = staff[i]
                if v["status"] == LEFT and e["status"] not in (None, LEFT) and e["termination_date"] is None:
                    e["termination_date"] = AS_OF.isoformat()
                e.update({a: x for a, x in v.items() if x is not None})
            if ok and v["username"] is not None:
                held.setdefault(v["username"], set()).add(who)
        accepted[c["change_id"]] = ok
    return staff, accepted


def guest_model(customers, changes, bookings):
    """Remaining guests as ``(old_id, id, name, phone, id_card, bookings)`` and whether each change was accepted."""
    guests, accepted = {g["id"]: dict(g) for g in customers}, {}
    for c in ordered(changes):
        g = guests.get(c["customer_id"])
        new = {k: clean(c[k]) for k in feeds.GUEST_ATTRIBUTES if clean(c[k]) is not None}
        ok = g is not None and (c["op"] == "delete" or c["op"] == "update" and bool(new))
        if ok and c["op"] == "delete":
            del guests[c["customer_id"]]
        elif ok:
            g.update(new)
        accepted[c["change_id"]] = ok
    held = {}
    for i in bookings:
        held[i] = held.get(i, 0) + 1
    return [(i, n, *[guests[i][k] for k in feeds.GUEST_ATTRIBUTES], held.get(i, 0)) for n, i in enumerate(sorted(guests), 1)], accepted


def decisions(outcomes):
    rows = outcomes.collect()
    assert all(r.accepted == (r.reason is None) for r in rows)
    return {r.change_id: r.accepted for r in rows}


def written(spark, folder, job, name):
    import glob

    (run,) = glob.glob(f"{folder}/{job}/*")
    return spark.read.json(f"{run}/{name}") if name == "outcomes_report" else spark.read.parquet(f"{run}/{name}")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_room_changes_on_data(spark, data_root, scratch_dir, folder):
    d = f"{data_root}/{folder}"
    rooms, accepted = room_model(table(f"{d}/rooms.parquet"), table(f"{d}/room_changes.parquet"))
    got = jobs.apply_room_changes(spark, d, out_dir=scratch_dir)
    assert got.columns == [f.name for f in SCHEMAS["rooms"]]
    assert bag(got.collect()) == bag([[r[c] for c in got.columns] for r in rooms.values()])
    assert decisions(written(spark, scratch_dir, "apply_room_changes", "outcomes")) == accepted
    assert tuple(written(spark, scratch_dir, "apply_room_changes", "outcomes_report").select("requests", "applied").first()) == (len(accepted), sum(accepted.values()))


def test_one_busy_room_is_split_over_buckets(spark):
    random.seed(4)
    rooms = [("1", "单人房", 1, 1, Decimal("9.00"), s, "", 1, 1) for s in (FREE,)] + [("2", "单人房", 1, 1, None, "已入住", None, 1, 1)]
    changes = [
        (i, random.choice(["add", "replace", "delete", "delete", "Add"]), random.choice("1112B"), random.choice(["双人房", "单人房", None]), i % 3 or None, None, i, None, f"v{i}", T)
        for i in range(600)
    ]
    tables = [spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in (("rooms", rooms), ("room_changes", changes))]
    outcomes = feeds.room_change_outcomes(tables[1], tables[0], bucket_width=16)
    want, accepted = room_model(*[[r.asDict() for r in t.collect()] for t in tables])
    assert decisions(outcomes) == accepted and 100 < sum(accepted.values()) < 400
    after = feeds.rooms_after_changes(*tables, outcomes)
    assert bag(after.collect()) == bag([[r[c] for c in after.columns] for r in want.values()])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_staff_changes_on_data(spark, data_root, scratch_dir, folder):
    d = f"{data_root}/{folder}"
    staff, accepted = staff_model(table(f"{d}/employees.parquet"), table(f"{d}/staff_changes.parquet"))
    got = jobs.apply_staff_changes(spark, d, out_dir=scratch_dir)
    assert decisions(written(spark, scratch_dir, "apply_staff_changes", "outcomes")) == accepted
    assert bag(got.collect()) == bag([[e[c] for c in got.columns] for e in staff.values()])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_staff_changes(spark, seed):
    # Names and usernames are made up for the test.
    random.seed(seed)
    pick = random.choice
    people = [(f"2020{i:03d}", "n", "男", None, None, None, None, "2020-01-01", pick([None, None, "2023-01-01"]), pick([ACTIVE, LEFT, None]), None, pick([None, f"u{i}"]), None, T, T) for i in range(12)]
    changes = []
    for i in range(400):
        op = pick(["hire", "update", "update", "update", "delete", "Update"] if i % 9 else ["delete", "hire"])
        who = None if op == "hire" else pick([p[0] for p in people] + ["2020999", None])
        changes.append((
            i, op, who, pick([" a ", "b", None, " "]), pick(["男", "女", " 男", None, "x"]), None, None, None, None, pick([None, "2021/05/06", "bad", "2020-02-30"]),
            pick([None, ACTIVE, LEFT, LEFT, "?"]), pick([None, Decimal("5.00")]), pick([None, *[f"u{k}" for k in range(40)], " u3 "]), T,
        ))
    tables = [spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in (("employees", people), ("staff_changes", changes))]
    staff, accepted = staff_model(*[[r.asDict() for r in t.collect()] for t in tables])
    outcomes = feeds.staff_change_outcomes(tables[1], tables[0], AS_OF).checkpoint()
    assert decisions(outcomes) == accepted
    after = feeds.employees_after_changes(*tables, outcomes, AS_OF).drop("password_hash", "created_at", "updated_at")
    assert bag(after.collect()) == bag([[e[c] for c in after.columns] for e in staff.values()])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_guest_changes_on_data(spark, data_root, scratch_dir, folder):
    d = f"{data_root}/{folder}"
    bookings = pq.read_table(f"{d}/bookings.parquet", columns=["order_id", "customer_id"]).to_pylist()
    want, accepted = guest_model(table(f"{d}/customers.parquet"), table(f"{d}/guest_changes.parquet"), [b["customer_id"] for b in bookings])
    got = jobs.apply_guest_changes(spark, d, out_dir=scratch_dir)
    assert bag(got.collect()) == bag(want)
    assert decisions(written(spark, scratch_dir, "apply_guest_changes", "outcomes")) == accepted
    new_id = {g[0]: g[1] for g in want}
    moved = written(spark, scratch_dir, "apply_guest_changes", "bookings").select("order_id", "customer_id").collect()
    assert bag(moved) == bag([(b["order_id"], new_id.get(b["customer_id"])) for b in bookings])
