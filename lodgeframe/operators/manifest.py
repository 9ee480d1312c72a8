"""Checksum manifests of a dataset's objects and their verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgeframe.functions import ntz_lit, sha256_hex

MANIFEST_SCHEMA = StructType([StructField("path", StringType(), False), StructField("sha256", StringType(), False)])


def object_hashes(objects: DataFrame) -> DataFrame:
    """``(path, sha256)`` of ``(path, content)`` objects; NULL content hashes as empty content."""
    return objects.select("path", sha256_hex(F.coalesce(F.col("content"), F.lit(""))).alias("sha256"))


def documents_as_objects(documents: DataFrame) -> DataFrame:
    """Documents as objects: the path is the document id as text, the content its text."""
    return documents.select(F.col("doc_id").cast("string").alias("path"), F.col("text").alias("content"))


def write_manifest(entries: DataFrame, folder: str, generated_at) -> DataFrame:
    """Write the entries and a one-row summary with the object count and generation time."""
    entries.write.mode("errorifexists").parquet(f"{folder}/entries")
    written = entries.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/entries")
    summary = written.agg(F.count(F.lit(1)).alias("count")).withColumn("generated_at", ntz_lit(generated_at))
    summary.coalesce(1).write.mode("errorifexists").json(f"{folder}/summary")
    return written


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries; a missing or malformed manifest fails the job instead of reading as empty."""
    entries = spark.read.schema(MANIFEST_SCHEMA).option("mode", "FAILFAST").parquet(f"{folder}/entries")
    summary = spark.read.schema("count bigint, generated_at timestamp_ntz").option("mode", "FAILFAST").json(f"{folder}/summary")
    rows = summary.collect()
    if len(rows) != 1 or rows[0]["count"] is None:
        raise ValueError(f"unreadable manifest summary in {folder}")
    if (found := entries.count()) != rows[0]["count"]:
        raise ValueError(f"the manifest in {folder} lists {rows[0]['count']} objects, but {found} entries are left")
    return entries


def verify_manifest(entries: DataFrame, current: DataFrame) -> DataFrame:
    """Entries whose object is missing or whose checksum changed; unlisted objects are ignored."""
    now = current.select(F.col("path").alias("_path"), F.col("sha256").alias("_now"))
    j = entries.join(now, F.col("path") == F.col("_path"), "left")
    problem = F.when(F.col("_path").isNull(), F.lit("missing")).when(~F.col("sha256").eqNullSafe(F.col("_now")), F.lit("changed"))
    return j.select("path", problem.alias("problem")).where(F.col("problem").isNotNull())
