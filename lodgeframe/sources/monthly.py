"""A bookings table of which a change rewrites only the creation months that it touches.

The table's folder holds a list of versions. A version says for each month in
which folder its rows are; months that were never rewritten are still in the
files the table was made from. New rows are written first, to a folder of their
own, and the version that names them is added last, as one small file. Readers
therefore see all of a change or nothing of it, and what they have begun to
read is never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lodgeframe.sources.schemas import SCHEMAS

_ROWS = StructType([*SCHEMAS["bookings"].fields, StructField("month", StringType())])
_VERSIONS = "version bigint, month string, path string"
#: Bookings whose creation time is missing count as a month too.
NO_MONTH = "none"
#: Files that a rewritten month is spread over, at most.
FILES_PER_MONTH = 16


def creation_month() -> Column:
    return F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(NO_MONTH))


def _add_version(spark: SparkSession, table: str, rows: list[tuple[int, str | None, str]]) -> None:
    spark.createDataFrame(rows, _VERSIONS).coalesce(1).write.mode("append").json(f"{table}/versions")


def create_table(spark: SparkSession, table: str, bookings_path: str) -> None:
    """Begin a table in the new folder ``table`` with the bookings of existing Parquet files, which stay where they are."""
    _add_version(spark, table, [(0, None, bookings_path)])


def _current(spark: SparkSession, table: str) -> tuple[int, dict[str | None, str]]:
    """Number of the latest version and the folder of every month; the list is as long as the table has rewritten months."""
    versions = spark.read.schema(_VERSIONS).json(f"{table}/versions")
    rows = versions.groupBy("month").agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version")).collect()
    return max(r["version"] for r in rows), {r["month"]: r["path"] for r in rows}


def read_bookings(spark: SparkSession, table: str, months: Sequence[str] | None = None) -> DataFrame:
    """The table as of now, or only some of its creation months."""
    _, paths = _current(spark, table)
    columns = SCHEMAS["bookings"].names
    rewritten = [m for m in paths if m is not None]
    untouched = spark.read.schema(SCHEMAS["bookings"]).parquet(paths[None]).where(~creation_month().isin(rewritten))
    out = untouched if months is None else untouched.where(creation_month().isin(list(months)))
    for path in sorted({paths[m] for m in rewritten}):
        wanted = [m for m in rewritten if paths[m] == path and (months is None or m in months)]
        if wanted:
            out = out.unionByName(spark.read.schema(_ROWS).parquet(path).where(F.col("month").isin(wanted)).select(*columns))
    return out


def replace_months(spark: SparkSession, table: str, months: Sequence[str], bookings: DataFrame) -> None:
    """Make ``bookings`` all that the table has for ``months``; other months aren't written."""
    version = _current(spark, table)[0] + 1
    if months:
        path = f"{table}/rows-{version}"
        rows = bookings.withColumn("month", creation_month()).repartition("month", F.pmod(F.xxhash64("order_id"), F.lit(FILES_PER_MONTH)))
        rows.write.mode("errorifexists").partitionBy("month").parquet(path)
        _add_version(spark, table, [(version, m, path) for m in months])
