"""Room status replay agrees with a one-action-at-a-time state machine."""

from __future__ import annotations

import random

from lodgeframe.operators.roomstate import final_statuses, replay

FREE, BOOKED, OCCUPIED = "空闲", "已预订", "已入住"
ACTIONS = ["reserve", "checkin", "checkout", "cancel", "clean", "Reserve", "", "reserve", "reserve"]


def machine(start, actions):
    """Apply actions in id order; returns {action_id: (accepted, status_after)} and final statuses."""
    state = dict(start)
    out = {}
    for aid, room, action in sorted(actions):
        if room not in state:
            out[aid] = (False, None)
            continue
        s = state[room]
        if action == "reserve":
            ok = s == FREE
            if ok:
                state[room] = BOOKED
        else:
            ok = True
            if action == "checkin":
                state[room] = OCCUPIED
            elif action in ("checkout", "cancel"):
                state[room] = FREE
        out[aid] = (ok, state[room])
    return out, state


def test_replay_matches_state_machine_across_buckets(spark):
    rnd = random.Random(11)
    start = {"101": FREE, "102": OCCUPIED, "103": None, "104": " 空闲", "105": BOOKED}
    rooms = list(start) + ["X00"]
    actions = [(i, rnd.choice(rooms), rnd.choice(ACTIONS)) for i in range(1, 600)]
    start_df = spark.createDataFrame(list(start.items()), "room_number string, status string")
    act_df = spark.createDataFrame(actions, "action_id long, room_number string, action string")
    got = replay(act_df, start_df, bucket_width=7).collect()
    want, final = machine(start, actions)
    assert {r.action_id: (r.accepted, r.status_after) for r in got} == want
    outcomes = replay(act_df, start_df, bucket_width=7)
    finals = {r.room_number: r.status for r in final_statuses(start_df, outcomes).collect()}
    assert finals == final


def test_short_sequences_exhaustively(spark):
    rnd = random.Random(5)
    cases = []
    for case in range(200):
        start = rnd.choice([FREE, BOOKED, OCCUPIED, None])
        seq = [rnd.choice(["reserve", "checkin", "checkout", "noop"]) for _ in range(rnd.randint(1, 6))]
        cases.append((f"r{case}", start, seq))
    start_df = spark.createDataFrame([(r, s) for r, s, _ in cases], "room_number string, status string")
    rows, aid = [], 0
    for room, _, seq in cases:
        for a in seq:
            aid += 1
            rows.append((aid, room, a))
    got = replay(spark.createDataFrame(rows, "action_id long, room_number string, action string"), start_df, bucket_width=3).collect()
    want, _ = machine({r: s for r, s, _ in cases}, rows)
    assert {r.action_id: (r.accepted, r.status_after) for r in got} == want
