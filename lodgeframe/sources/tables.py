"""Reading the raw feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeframe.sources.schemas import SCHEMAS
from lodgeframe.vocab import MIGRATED_ROOM_DEFAULTS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one feed with its declared schema.

    A declared schema skips inference and keeps column pruning and filter
    pushdown intact; the rooms feed goes through :func:`read_rooms` because
    older snapshots lack two columns.
    """
    if name == "rooms":
        return read_rooms(spark, table_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_rooms(spark: SparkSession, path: str) -> DataFrame:
    """Rooms with ``area`` and ``capacity`` filled by their migration defaults when the snapshot lacks the column.

    A present column keeps its values, NULL included; only an absent column
    gets the default, so the decision is made on the file schema.
    """
    present = set(spark.read.parquet(path).columns)
    schema = SCHEMAS["rooms"]
    declared = [f for f in schema.fields if f.name in present or f.name not in MIGRATED_ROOM_DEFAULTS]
    df = spark.read.schema(StructType(declared)).parquet(path)
    for name, default in MIGRATED_ROOM_DEFAULTS.items():
        if name not in present:
            df = df.withColumn(name, F.lit(default).cast("int"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


class Catalog:
    """The hotel feeds of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
