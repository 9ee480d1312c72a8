"""Order-dependent jobs on the given tables agree with one-at-a-time Python models."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lodgeframe.plans import changes, features
from tests.test_identity import components
from tests.test_roomstate import machine


def rows(path, cols):
    t = pq.read_table(path, columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_room_replay_on_data(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    start = dict(rows(f"{d}/rooms.parquet", ["room_number", "status"]))
    actions = sorted(set(rows(f"{d}/room_actions.parquet", ["action_id", "room_number", "action"])))
    want, _ = machine(start, actions)
    got = {r.action_id: (r.accepted, r.status_after) for r in changes.replay_room_actions(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_guest_registration_on_data(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    customers = rows(f"{d}/customers.parquet", ["id", "phone", "id_card"])
    signups = sorted(rows(f"{d}/guest_signups.parquet", ["signup_id", "name", "phone", "id_card"]))

    def clean(v):
        v = v.strip() if v is not None else None
        return v or None

    phones = {clean(p) for _, p, _ in customers} - {None}
    cards = {clean(c) for _, _, c in customers} - {None}
    next_id = max(i for i, _, _ in customers) + 1
    want = {}
    for sid, name, phone, card in signups:
        n, p, c = clean(name), clean(phone), clean(card)
        if n is None or p is None or c is None:
            want[sid] = (False, None)
        elif p in phones or c in cards:
            want[sid] = (False, None)
        else:
            want[sid] = (True, next_id)
            next_id += 1
            phones.add(p)
            cards.add(c)
    got = {r.signup_id: (r.accepted, r.customer_id) for r in changes.register_guests(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duplicate_groups_on_data(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    customers = rows(f"{d}/customers.parquet", ["id", "phone", "id_card"])
    if len({i for i, _, _ in customers}) != len(customers):
        pytest.skip("repeated guest ids make a record ambiguous")
    got = {r.id: (r.group_id, r.group_size) for r in features.guest_duplicate_groups(spark, d).collect()}
    assert got == components(customers)
