"""Streaming jobs give the batch result, also when stopped and restarted part way."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeframe.operators import roomstate
from lodgeframe.streaming import jobs
from tests.helpers import bag


def split_feed(spark, data_dir, name, order_col, folder, parts):
    """Write a feed as several files in ``order_col`` order, one folder per part."""
    raw = spark.read.parquet(f"{data_dir}/{name}.parquet")
    key = F.col(order_col)
    if dict(raw.dtypes)[order_col].startswith("timestamp"):
        key = F.unix_micros(key.cast("timestamp"))
    # Rows without an order key go to the first part.
    df = raw.withColumn("_k", F.coalesce(key.cast("double"), F.lit(float("-inf"))))
    bounds = df.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("_k") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_k") <= edges[i + 1])
        path = f"{folder}/part{i}"
        part.drop("_k").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(spark, paths, feed_dir):
    """Copy part files into the stream's source folder, in order."""
    for i, p in enumerate(paths):
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(feed_dir)


def test_room_status_restart_matches_batch_replay(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    parts = split_feed(spark, data_dir, "room_actions", "action_id", f"{scratch_dir}/parts", 4)
    feed = f"{scratch_dir}/feed"
    out = f"{scratch_dir}/state"
    stage(spark, parts[:2], feed)
    jobs.stream_room_status(spark, data_dir, out_dir=out, source=feed, max_files_per_trigger=1, compact_every=2)
    stage(spark, parts[2:], feed)
    # Resend a slice of earlier actions: exact copies must count once.
    spark.read.parquet(parts[0]).limit(20).coalesce(1).write.mode("append").parquet(feed)
    got = jobs.stream_room_status(spark, data_dir, out_dir=out, source=feed, max_files_per_trigger=1, compact_every=2)
    rooms = spark.read.parquet(f"{data_dir}/rooms.parquet")
    outcomes = roomstate.replay(spark.read.parquet(f"{data_dir}/room_actions.parquet").distinct(), rooms)
    want = roomstate.final_statuses(rooms, outcomes).select("room_number", "status", "actions_applied")
    assert bag(got.collect()) == bag(want.collect())


def test_payments_and_daily_bookings_restart(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    once = jobs.stream_payments(spark, data_dir).collect()
    parts = split_feed(spark, data_dir, "payments", "payment_id", f"{scratch_dir}/pp", 3)
    feed, out = f"{scratch_dir}/pfeed", f"{scratch_dir}/pout"
    stage(spark, parts[:1], feed)
    jobs.stream_payments(spark, data_dir, out_dir=out, source=feed)
    stage(spark, parts[1:], feed)
    again = jobs.stream_payments(spark, data_dir, out_dir=out, source=feed).collect()
    assert bag(again) == bag(once)

    daily_once = jobs.stream_daily_bookings(spark, data_dir).collect()
    bparts = split_feed(spark, data_dir, "bookings", "created_at", f"{scratch_dir}/bp", 3)
    bfeed, bout = f"{scratch_dir}/bfeed", f"{scratch_dir}/bout"
    stage(spark, bparts[:2], bfeed)
    jobs.stream_daily_bookings(spark, data_dir, out_dir=bout, source=bfeed, max_files_per_trigger=1, compact_every=2)
    stage(spark, bparts[2:], bfeed)
    daily_again = jobs.stream_daily_bookings(
        spark, data_dir, out_dir=bout, source=bfeed, max_files_per_trigger=1, compact_every=2
    ).collect()
    assert bag(daily_again) == bag(daily_once)


def test_versioned_table_compaction(spark, scratch_dir):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from lodgeframe.streaming.versioned import latest_base, read_current, start_table, upsert

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    path = f"{scratch_dir}/table"
    start_table(spark, path, schema, spark.createDataFrame([("a", 0), ("b", 0)], schema))
    want = {"a": 0, "b": 0}
    for batch in range(7):
        rows = [(k, batch * 10 + i) for i, k in enumerate(["a", "c", f"n{batch}"][: 1 + batch % 3])]
        upsert(spark.createDataFrame(rows, schema), path, schema, ["k"], batch, compact_every=3)
        want.update(dict(rows))
        # A replayed batch overwrites its own attempt instead of adding to it.
        upsert(spark.createDataFrame(rows, schema), path, schema, ["k"], batch, compact_every=3)
    assert latest_base(spark, path) == 6
    assert {r.k: r.v for r in read_current(spark, path, schema, ["k"]).collect()} == want
