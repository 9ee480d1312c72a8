"""Tables that an operator writes between its steps.

A step whose rows are read more than once, or whose row numbering must not
change, is written as Parquet in the session's shared checkpoint folder and
read back. A lost executor then costs only its running tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lodgeframe.plans.common import write_parquet


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder (``spark.checkpoint.dir``), or one beside the warehouse's tables when none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back."""
    return write_parquet(df, f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``. Texts can be long, so the session hands Python workers at most 8 MB of them at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
