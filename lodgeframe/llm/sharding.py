"""Assigning records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random number from the record's key, and the shard
with the largest weighted draw gets the record. A new shard wins some records
from all others and moves none between them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; ``weights[i]`` is the relative share of shard ``i``.

    Ties go to the smaller number. All NULL keys belong to one shard.
    """
    if not weights or any(w <= 0 or not math.isfinite(w) for w in weights):
        raise ValueError("weights must be positive")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("draw"), F.lit(-shard).alias("shard")))
    return (-F.array_max(F.array(*draws))["shard"] if len(draws) > 1 else F.lit(0)).cast("int")


def sharded(records: DataFrame, key: str, size: Column, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Shard and place of every record.

    Adds ``size``, ``shard``, ``slot`` (0, 1, 2, ... within the shard) and, if
    the weights ``grown`` are given, ``grown_shard``: the shard under these.
    Records that repeat a key share its shard and get slots of their own. The
    columns that are added replace any of the same name.

    Slots follow the order of the written records. Each task's records are
    counted per shard, and a record's slot is its number within task and shard
    after those of earlier tasks. No window holds more than one task's records.
    """
    placed = records.withColumns({
        "size": size.cast("long"),
        "shard": shard_of(F.col(key), weights),
        "grown_shard": shard_of(F.col(key), grown) if grown else F.lit(None).cast("int"),
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    })
    placed = saved(placed, "sharded")
    tallies = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tallies.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    nth = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row"))
    numbered = placed.withColumn("_nth", nth).join(offsets, ["shard", "_part"])
    return numbered.withColumn("slot", F.col("_earlier") + F.col("_nth") - 1).drop("_part", "_row", "_earlier", "_nth")
