"""Sequential acceptance under two unique keys agrees with judging requests one at a time."""

from __future__ import annotations

import itertools
import random

from lodgeframe.operators.ordering import accept_in_order


def one_at_a_time(rows):
    taken_a, taken_b, out = set(), set(), {}
    for seq, a, b in sorted(rows):
        if (a is not None and a in taken_a) or (b is not None and b in taken_b):
            out[seq] = False
            continue
        out[seq] = True
        if a is not None:
            taken_a.add(a)
        if b is not None:
            taken_b.add(b)
    return out


def run(spark, rows):
    df = spark.createDataFrame(rows, "seq long, a string, b string")
    return {r.seq: r.accepted for r in accept_in_order(df, "seq", ["a", "b"], ["dup_a", "dup_b"]).collect()}


def test_rejected_request_blocks_nothing(spark):
    rows = [(1, "p1", "c1"), (2, "p1", "c2"), (3, "p2", "c2")]
    assert run(spark, rows) == {1: True, 2: False, 3: True}


def test_chains_and_nulls_match_sequential_model(spark):
    rnd = random.Random(1)
    rows = []
    for seq in range(1, 200):
        a = rnd.choice(["p1", "p2", "p3", "p4", None])
        b = rnd.choice(["c1", "c2", "c3", None])
        rows.append((seq, a, b))
    assert run(spark, rows) == one_at_a_time(rows)


def test_all_small_batches(spark):
    keys = list(itertools.product(["p1", "p2"], ["c1", "c2"]))
    batches = list(itertools.product(keys, repeat=3))
    rows, base, want = [], 0, {}
    for batch in batches:
        # Give every batch its own key space so all batches run as one DataFrame.
        local = [(base + i + 1, f"{base}{a}", f"{base}{b}") for i, (a, b) in enumerate(batch)]
        rows.extend(local)
        want.update(one_at_a_time(local))
        base += 10
    assert run(spark, rows) == want
