"""Spark session settings the jobs are designed for.

* ANSI mode stays on; every parser of feed text uses ``try_*`` functions, so
  one bad value yields NULL instead of failing a job.
* Adaptive execution re-plans at stage boundaries: it coalesces small
  shuffle partitions, turns joins whose measured side is small into
  broadcast joins, and splits skewed partitions of sort-merge joins (the
  walk-in guest and the shared desk account own large shares of bookings).
* The session time zone is UTC; feed timestamps are wall-clock values
  without a zone and are read as ``timestamp_ntz``.
* Streaming state lives in RocksDB with changelog checkpoints: the payment
  and daily-booking streams keep one entry per order or day and must never
  drop a late row, so their state is kept on disk rather than on the heap.
* ``spark.checkpoint.dir`` must name storage every executor can reach;
  iterative jobs cut their lineage there, and written snapshots default to a
  folder beneath it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "lodgeframe",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; ``conf`` entries override it.

    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from; size it so one partition of the largest shuffle fits executor
    memory (for example a few thousand on a large cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
