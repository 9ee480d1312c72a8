"""Structured Streaming jobs over the operations feeds.

Every job reads its feed as a file stream, keeps its progress and state in a
checkpoint folder, and maintains a result table through an idempotent
per-batch sink (:mod:`lodgeframe.streaming.versioned`) that writes a full
base every ``compact_every`` batches. Calling a job again
with the same ``out_dir`` resumes from the checkpoint: files already
processed are not read again and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from lodgeframe.functions import day_of
from lodgeframe.operators import roomstate
from lodgeframe.plans.common import run_folder
from lodgeframe.sources.schemas import SCHEMAS
from lodgeframe.sources.tables import read_rooms, read_table, table_path
from lodgeframe.streaming.versioned import BATCH, COMPACT_EVERY, read_current, run_available, start_table, upsert, write_version
from lodgeframe.vocab import PAID, PARTIAL, UNPAID


def feed_glob(data_dir: str, name: str) -> str:
    """Glob naming a feed stored as one Parquet file or as a folder of files."""
    return table_path(data_dir, name) + "*"


def _source(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# --- daily bookings -------------------------------------------------------------

DAILY_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("orders", LongType()),
        StructField("revenue", DecimalType(20, 2)),
        StructField("paid", DecimalType(20, 2)),
    ]
)


def stream_daily_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Running bookings, booked value and paid value per creation day, fed from the bookings feed as a stream.

    The running totals live in the streaming aggregation state (no
    watermark, so no late row is dropped); each batch upserts the days it
    changed.
    """
    folder = out_dir or run_folder(spark, "stream_daily_bookings")
    table = f"{folder}/daily"
    stream = _source(spark, source or feed_glob(data_dir, "bookings"), "bookings", max_files_per_trigger)
    totals = (
        stream.where(F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
            F.sum(F.coalesce("paid_amount", F.lit(0))).cast("decimal(20,2)").alias("paid"),
        )
    )

    start_table(spark, table, DAILY_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table, DAILY_SCHEMA, ["day"], batch_id, compact_every)

    run_available(totals.writeStream.outputMode("update").foreachBatch(apply), f"{folder}/checkpoint")
    return read_current(spark, table, DAILY_SCHEMA, ["day"])


# --- payments -------------------------------------------------------------------

PAYMENT_STATE_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("paid_amount", DecimalType(20, 2)),
        StructField("payment_status", StringType()),
        StructField("payments_applied", LongType()),
    ]
)


def stream_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Each booking's paid total and payment status maintained from the payment stream.

    Positive amounts are summed per order in the streaming state; each batch
    joins only the orders it changed with the bookings (start paid amount and
    total), drops unknown orders and upserts the result.
    """
    folder = out_dir or run_folder(spark, "stream_payments")
    table = f"{folder}/paid"
    stream = _source(spark, source or feed_glob(data_dir, "payments"), "payments", max_files_per_trigger)
    sums = (
        stream.where(F.col("payment_amount") > 0)
        .groupBy("order_id")
        .agg(F.sum("payment_amount").alias("_sum"), F.count(F.lit(1)).alias("payments_applied"))
    )
    bookings = read_table(spark, data_dir, "bookings").select(
        F.col("order_id").alias("_o"),
        F.coalesce(F.col("paid_amount"), F.lit(0)).alias("_start"),
        F.col("total_amount").alias("_total"),
    )

    start_table(spark, table, PAYMENT_STATE_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        j = batch.join(bookings, F.col("order_id") == F.col("_o"), "inner")
        paid = (F.col("_start") + F.col("_sum")).cast("decimal(20,2)")
        status = F.when(paid <= 0, F.lit(UNPAID)).when(paid >= F.col("_total"), F.lit(PAID)).otherwise(F.lit(PARTIAL))
        changed = j.select("order_id", paid.alias("paid_amount"), status.alias("payment_status"), "payments_applied")
        upsert(changed, table, PAYMENT_STATE_SCHEMA, ["order_id"], batch_id, compact_every)

    run_available(sums.writeStream.outputMode("update").foreachBatch(apply), f"{folder}/checkpoint")
    return read_current(spark, table, PAYMENT_STATE_SCHEMA, ["order_id"])


# --- room status ----------------------------------------------------------------

ROOM_STATE_SCHEMA = StructType(
    [
        StructField("room_number", StringType()),
        StructField("status", StringType()),
        StructField("actions_applied", LongType()),
        StructField("last_action_id", LongType()),
    ]
)


ROOM_ACTION_SCHEMA = StructType(
    [StructField("action_id", LongType()), StructField("room_number", StringType()), StructField("action", StringType())]
)


def stream_room_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Live room statuses from the room action stream; actions may arrive in any order and more than once.

    New actions are recognised by their id and kept in a log. A room whose new
    actions are all later than those before is replayed from its current
    status. If an older action arrives, the room is replayed from its starting
    status over its whole log. Unknown rooms are ignored. Returns every room
    with its status and the number of accepted actions.
    """
    folder = out_dir or run_folder(spark, "stream_room_status")
    table = f"{folder}/rooms"
    rooms = read_rooms(spark, table_path(data_dir, "rooms")).select("room_number", "status")
    start = rooms.select("room_number", "status", F.lit(0).cast("long").alias("actions_applied"), F.lit(None).cast("long").alias("last_action_id"))
    start_table(spark, table, ROOM_STATE_SCHEMA, start)
    stream = _source(spark, source or feed_glob(data_dir, "room_actions"), "room_actions", max_files_per_trigger)

    log = f"{folder}/actions"
    start_table(spark, log, ROOM_ACTION_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = read_current(spark, table, ROOM_STATE_SCHEMA, ["room_number"], before=batch_id)
        logged = spark.read.schema(f"{ROOM_ACTION_SCHEMA.toDDL()}, {BATCH} bigint").option("basePath", log).parquet(log)
        earlier = logged.where(F.col(BATCH) < batch_id).drop(BATCH)
        new = batch.select(*ROOM_ACTION_SCHEMA.fieldNames()).dropDuplicates(["action_id"]).join(earlier, "action_id", "left_anti")
        write_version(new, log, batch_id)
        new = spark.read.schema(f"{ROOM_ACTION_SCHEMA.toDDL()}, {BATCH} bigint").option("basePath", log).parquet(log).where(F.col(BATCH) == batch_id).drop(BATCH)

        first = new.groupBy("room_number").agg(F.min("action_id").alias("_first"))
        state = current.join(first, "room_number").withColumn("_late", F.coalesce(F.col("_first") < F.col("last_action_id"), F.lit(False)))
        state = state.join(rooms.select("room_number", F.col("status").alias("_start")), "room_number")
        begin = state.select(
            "room_number",
            F.when(F.col("_late"), F.col("_start")).otherwise(F.col("status")).alias("status"),
            F.when(F.col("_late"), 0).otherwise(F.col("actions_applied")).alias("_before"),
            "last_action_id",
        )
        again = earlier.join(state.where("_late").select("room_number"), "room_number", "left_semi")
        outcomes = roomstate.replay(new.unionByName(again), begin.select("room_number", "status"))
        per_room = outcomes.groupBy("room_number").agg(
            F.max_by("status_after", "action_id").alias("_status"), F.count_if("accepted").alias("_applied"), F.max("action_id").alias("_last")
        )
        touched = begin.join(per_room, "room_number").select(
            "room_number",
            F.col("_status").alias("status"),
            (F.col("_before") + F.col("_applied")).alias("actions_applied"),
            F.greatest("last_action_id", "_last").alias("last_action_id"),
        )
        upsert(touched, table, ROOM_STATE_SCHEMA, ["room_number"], batch_id, compact_every)

    run_available(stream.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    current = read_current(spark, table, ROOM_STATE_SCHEMA, ["room_number"])
    return rooms.select("room_number").join(current, "room_number", "left").select("room_number", "status", "actions_applied")


STREAM_DAILY_BOOKINGS_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS orders, sum(total_amount)::DECIMAL(20,2) AS revenue,
       sum(coalesce(paid_amount, 0))::DECIMAL(20,2) AS paid
FROM bookings WHERE created_at IS NOT NULL GROUP BY 1
"""

STREAM_PAYMENTS_SQL = """
WITH s AS (SELECT order_id, sum(payment_amount) AS total_paid, count(*) AS n FROM payments WHERE payment_amount > 0 GROUP BY 1),
j AS (SELECT s.order_id, (coalesce(b.paid_amount, 0) + s.total_paid)::DECIMAL(20,2) AS paid_amount, b.total_amount, s.n
      FROM s JOIN bookings b ON b.order_id = s.order_id)
SELECT order_id, paid_amount,
       CASE WHEN paid_amount <= 0 THEN '未支付' WHEN paid_amount >= total_amount THEN '已支付' ELSE '部分支付' END AS payment_status,
       n::BIGINT AS payments_applied
FROM j
"""
