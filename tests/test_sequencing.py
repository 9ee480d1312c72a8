"""Bucketed positions and running totals agree with plain sequential numbering and sums."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodgeframe.operators.sequencing import id_bucket, positions, running_total, text_bucket


def test_positions_match_sorted_order_with_hot_group(spark):
    rnd = random.Random(7)
    rows = [(i, "hot" if rnd.random() < 0.4 else rnd.choice("abc")) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, grp string")
    out = positions(df, [F.col("id").asc()], id_bucket(F.col("id"), 16), partition_by=["grp"]).collect()
    want = {}
    for grp in {g for _, g in rows}:
        for pos, (i, _) in enumerate(sorted(r for r in rows if r[1] == grp), 1):
            want[i] = pos
    assert {r.id: r.position for r in out} == want


def test_global_positions_by_text(spark):
    names = ["1001", "101", "10", "2", "1002", "", "A-1", "101-B"]
    df = spark.createDataFrame([(n,) for n in names], "room string")
    out = positions(df, [F.col("room").asc()], text_bucket(F.col("room"), 2)).collect()
    assert [r.room for r in sorted(out, key=lambda r: r.position)] == sorted(names)


def test_running_total_matches_prefix_sums(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["o1", "o1", "o1", "o2", "o3"]), rnd.randint(-5, 20)) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "pid long, key string, amount long")
    out = running_total(df, ["key"], [F.col("pid").asc()], id_bucket(F.col("pid"), 10), F.col("amount"), "total").collect()
    want, acc = {}, {}
    for pid, key, amount in rows:
        acc[key] = acc.get(key, 0) + amount
        want[pid] = acc[key]
    assert {r.pid: r.total for r in out} == want


def test_carry_forward_matches_last_non_null(spark):
    from lodgeframe.operators.sequencing import carry_forward

    rnd = random.Random(6)
    rows = [(i, rnd.choice(["k1", "k1", "k2"]), rnd.choice([None, None, "a", "b", "c"])) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, key string, v string")
    for inclusive in (True, False):
        out = carry_forward(df, ["key"], ["seq"], id_bucket(F.col("seq"), 9), {"v": "last"}, include_current=inclusive)
        want, seen = {}, {}
        for seq, key, v in rows:
            if inclusive and v is not None:
                seen[key] = v
            want[seq] = seen.get(key)
            if not inclusive and v is not None:
                seen[key] = v
        assert {r.seq: r.last for r in out.collect()} == want


def test_sorted_positions_split_a_hot_value(spark):
    import datetime as dt

    from lodgeframe.operators.sequencing import sorted_positions

    rnd = random.Random(12)
    hot = dt.datetime(2024, 12, 20, 10, 0)
    rows = []
    for i in range(600):
        ts = hot if rnd.random() < 0.35 else (None if rnd.random() < 0.05 else hot + dt.timedelta(minutes=rnd.randint(-500, 500)))
        rows.append((f"o{i:04d}", rnd.choice(["a", "b"]), ts))
    df = spark.createDataFrame(rows, "order_id string, grp string, created_at timestamp_ntz").repartition(7)
    order = (F.col("created_at").desc_nulls_last(), F.col("order_id").asc())

    def key(r):
        return (r[2] is None, -(r[2].timestamp() if r[2] else 0), r[0])

    got = {r.order_id: r.position for r in sorted_positions(df, order).collect()}
    assert got == {r[0]: i for i, r in enumerate(sorted(rows, key=key), 1)}
    got = {r.order_id: r.position for r in sorted_positions(df, order, partition_by=["grp"]).collect()}
    want = {}
    for g in ("a", "b"):
        for i, r in enumerate(sorted([r for r in rows if r[1] == g], key=key), 1):
            want[r[0]] = i
    assert got == want
