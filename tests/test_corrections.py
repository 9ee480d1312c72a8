"""Ties in rounding, late stream files, clashing requests and damaged outputs, on rows made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from lodgeframe.functions import cents_ratio, money_ratio, percent
from lodgeframe.operators import changes, manifest, roomstate
from lodgeframe.plans import loads
from lodgeframe.streaming import jobs

NOW = datetime.datetime(2024, 12, 20, 12)


def test_ratios_are_rounded_once(spark):
    row = spark.range(1).select(
        percent(F.lit("1234500.05").cast("decimal(20,2)"), F.lit("9999999.99").cast("decimal(20,2)")).alias("above_tie"),
        percent(F.lit(1), F.lit(800)).alias("tie_to_even"),
        percent(F.lit(1), F.lit(0)).alias("none"),
        money_ratio(F.lit("1234999.99").cast("decimal(20,2)"), F.lit(1_000_000)).cast("string").alias("below_tie"),
        money_ratio(F.lit("-0.01").cast("decimal(20,2)"), F.lit(2)).cast("string").alias("negative_tie"),
        cents_ratio(F.lit("49399.99").cast("decimal(20,2)"), F.lit(40_000)).cast("string").alias("average"),
    ).first()
    assert row.asDict() == {"above_tie": 12.35, "tie_to_even": 0.12, "none": 0.0, "below_tie": "1.23", "negative_tie": "-0.01", "average": "1.23"}


def test_late_and_resent_room_actions_count(spark, scratch_dir):
    spark.createDataFrame([("101", "空闲"), ("102", "空闲")], "room_number string, status string").write.parquet(f"{scratch_dir}/rooms.parquet")
    actions = [(5, "101", "checkin"), (10, "101", "reserve"), (3, "101", "checkout"), (4, "102", "reserve"), (12, "102", "cancel"), (10, "101", "reserve"), (1, "101", "reserve")]
    rows = spark.createDataFrame(actions, "action_id long, room_number string, action string")
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    for i, own in enumerate(([10, 12], [5], [10, 3, 4, 1])):
        rows.where(F.col("action_id").isin(own)).coalesce(1).write.mode("append").parquet(feed)
        if i:  # stops and starts again between the files
            got = jobs.stream_room_status(spark, scratch_dir, out_dir=out, source=feed, max_files_per_trigger=1, compact_every=2)
    rooms = spark.read.parquet(f"{scratch_dir}/rooms.parquet")
    want = roomstate.final_statuses(rooms, roomstate.replay(rows.distinct(), rooms))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("room_number", "status", "actions_applied").collect()))


def departments(spark):
    rows = [("D1", "front"), ("D2", "kitchen"), ("D3", "kitchen")]
    return spark.createDataFrame(rows, "department_id string, department_name string").withColumns(
        {"manager": F.lit("m"), "description": F.lit("d"), "created_at": F.lit(NOW), "updated_at": F.lit(None).cast("timestamp_ntz")}
    ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))


def test_department_patches(spark):
    rows = [(1, "D1", "kitchen", None, None), (2, "D1", None, None, None), (3, "D2", None, "new", ""), (4, "D9", "x", None, None), (5, "D1", "hall", None, None)]
    patches = spark.createDataFrame(rows, "seq int, department_id string, department_name string, manager string, description string")
    outcomes = changes.patch_departments(patches, departments(spark))
    assert sorted((r.seq, r.reason) for r in outcomes.collect()) == [(1, "duplicate_name"), (2, "empty"), (3, None), (4, "unknown"), (5, None)]
    after = changes.departments_after_patches(departments(spark), outcomes, NOW).orderBy("department_id").collect()
    assert [(r.department_name, r.manager, r.description, r.updated_at) for r in after] == [("hall", "m", "d", NOW), ("kitchen", "new", "", NOW), ("kitchen", "m", "d", None)]


def test_added_departments_name_the_first_clash_and_are_trimmed(spark):
    rows = [(1, "A", "one"), (2, "A", "two"), (3, "B", " two "), (4, "B", "one"), (5, "C", None)]
    requests = spark.createDataFrame(rows, "request_no int, department_id string, department_name string")
    outcomes = changes.add_departments(requests, departments(spark))
    assert sorted((r.request_no, r.reason) for r in outcomes.collect()) == [(1, None), (2, "duplicate_id"), (3, None), (4, "duplicate_id"), (5, "missing_name")]
    after = changes.departments_with_added(departments(spark), outcomes, requests, NOW)
    assert {r.department_name for r in after.where("department_id IN ('A', 'B')").collect()} == {"one", "two"}


def test_quarantine_without_rows_can_be_read(spark, data_root, scratch_dir):
    clean = spark.read.parquet(f"{data_root}/sf0.001/bookings.parquet").where("check_in_date = '2024-06-01'").withColumn("check_out_date", F.lit("2024-06-03"))
    clean.write.parquet(f"{scratch_dir}/in/bookings.parquet")
    loaded = loads.load_bookings(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert loaded.count() == clean.count()
    run = spark.read.parquet(f"{scratch_dir}/out/load_bookings/*").inputFiles()[0].split("/part=")[0]
    assert loads.read_quarantine(spark, run).count() == 0


def test_manifest_with_a_lost_part_is_refused(spark, scratch_dir):
    entries = spark.createDataFrame([(str(i), "x" * 64) for i in range(4)], "path string, sha256 string")
    columns = entries.select(*[F.col(f.name).cast(f.dataType) if f.name in entries.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in manifest.MANIFEST_SCHEMA.fields])
    manifest.write_manifest(columns, f"{scratch_dir}/whole", NOW)
    assert manifest.read_manifest(spark, f"{scratch_dir}/whole").count() == 4
    columns.limit(3).write.parquet(f"{scratch_dir}/part/entries")
    spark.read.text(f"{scratch_dir}/whole/summary").write.text(f"{scratch_dir}/part/summary")
    with pytest.raises(ValueError, match="3 entries"):
        manifest.read_manifest(spark, f"{scratch_dir}/part")
