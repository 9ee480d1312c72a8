"""A table kept as per-batch change sets, for idempotent streaming sinks.

Each micro-batch writes the rows it changed into partition ``batch_id=N``
with dynamic partition overwrite, so a batch replayed after a failure
replaces its own earlier attempt instead of adding to it. The current table
is the latest version of every key; a batch reads only versions older than
itself, never a half-written attempt of its own.

Every ``compact_every`` batches a batch writes the whole current table as its
version and records itself as a base; reads start at the latest base before
them (partition pruning on ``batch_id``), so the work per batch stays bounded
however long the stream runs. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
COMPACT_EVERY = 16


def _bases(path: str) -> str:
    return f"{path.rstrip('/')}_bases"


def _overwrite_partition(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    _overwrite_partition(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path)


def write_base(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the complete table at ``batch_id`` and mark that version as a base."""
    write_version(df, path, batch_id)
    marker = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias(BATCH), F.lit(True).alias("base"))
    _overwrite_partition(marker, _bases(path))


def latest_base(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    marks = spark.read.schema(f"base boolean, {BATCH} bigint").option("basePath", _bases(path)).parquet(_bases(path))
    if before is not None:
        marks = marks.where(F.col(BATCH) < before)
    return marks.agg(F.max(BATCH)).first()[0]


def read_current(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], before: int | None = None
) -> DataFrame:
    """Latest row per key over the versions from the latest base on (older than ``before`` when given)."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    versions = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        versions = versions.where(F.col(BATCH) < before)
    base = latest_base(spark, path, before)
    if base is not None:
        versions = versions.where(F.col(BATCH) >= base)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def upsert(
    changed: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    batch_id: int,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Record ``changed`` rows as version ``batch_id``; every ``compact_every`` batches write a full base instead."""
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        spark = changed.sparkSession
        current = read_current(spark, path, schema, keys, before=batch_id)
        rest = current.join(changed.select(*keys), list(keys), "left_anti")
        write_base(rest.unionByName(changed.select(*schema.fieldNames())), path, batch_id)
    else:
        write_version(changed, path, batch_id)


def start_table(spark: SparkSession, path: str, schema: StructType, initial: DataFrame | None = None) -> None:
    """(Re)write base version -1 with the starting rows (``initial``, or none).

    Calling it again on restart rewrites the same starting point; later bases
    written by compaction take precedence, so restarts are idempotent.
    """
    rows = initial if initial is not None else spark.createDataFrame([], schema)
    write_base(rows.select(*schema.fieldNames()), path, -1)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now in checkpointed micro-batches and stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
