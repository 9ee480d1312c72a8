"""Order-dependent building blocks that keep hot groups split.

A window partitioned by a hot key (one room, one guest, one creation day)
sends the whole group to one task, and an unpartitioned window sends the whole
table to one task. The helpers here cut every ordered group into buckets that
are monotone in the sort order, work inside each bucket, and add per-bucket
offsets computed from a small aggregated table:

* :func:`positions` - 1-based row numbers in a global or per-group order
* :func:`row_numbers` - the same for a whole table, by a range-partitioned sort
* :func:`running_total` - cumulative sums in a per-group order

Both are exact: buckets only decide where rows are processed, never which
rows count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_OFFSET = "_offset"
_LOCAL = "_local"


def positions(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    name: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1-based row number in ``order`` within ``partition_by`` groups.

    ``bucket`` must be non-NULL and non-decreasing along ``order`` (for
    example whole minutes of a timestamp, negated for a descending order); all
    rows of one bucket are numbered by one task, and buckets are placed after
    each other with a running sum of their sizes.
    """
    part = list(partition_by)
    b = df.withColumn(_BUCKET, bucket)
    counts = b.groupBy(*part, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = b.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(*part, _BUCKET).orderBy(*order)))
    out = local.join(offsets, [*part, _BUCKET], "inner")
    return out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")).drop(_BUCKET, _OFFSET, _LOCAL)


def row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add bigint ``name`` = 1-based row number of the whole table in ``order``, with no window over unaggregated rows.

    The rows are range-partitioned and sorted on the whole order, so even a
    single timestamp or day shared by a third of the rows is spread over many
    sorted partitions. Inside a sorted partition ``monotonically_increasing_id``
    counts rows; the per-partition row counts (one row per partition, so the
    table is bounded by the shuffle partition count and safe to broadcast)
    give each partition's offset.

    The sorted, numbered rows are checkpointed before they are counted: the
    numbering depends on how the sort partitioned the rows, so both the counts
    and the rows must come from one run of the sort, also when tasks are
    retried. Select the columns that the order and the result need first.
    """
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranked.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return out.drop("_mid", "_pid", "_local", "_offset")


def sorted_positions(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1-based row number in ``order`` (unique within a group), per ``partition_by`` group.

    Rows are numbered by :func:`row_numbers`; groups subtract the number of
    their first row. Use it on selections (a day, a guest, a status), not
    whole feeds.
    """
    out = row_numbers(df, [*[F.col(c).asc_nulls_first() for c in partition_by], *order], "_global")
    if partition_by:
        first = out.groupBy(*partition_by).agg(F.min("_global").alias("_first"))
        out = out.join(first, list(partition_by), "inner").withColumn("_global", F.col("_global") - F.col("_first") + 1)
        out = out.drop("_first")
    return out.withColumn(name, F.col("_global").cast("int")).drop("_global")


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows up to and including this one in ``order`` per group.

    As in :func:`positions`, ``bucket`` is non-decreasing along ``order``;
    bucket totals are accumulated on the aggregated table, and each bucket
    adds its own running sum.
    """
    part = list(partition_by)
    b = df.withColumn(_BUCKET, bucket).withColumn("_v", value)
    totals = b.groupBy(*part, _BUCKET).agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, _BUCKET, F.sum("_t").over(before).alias(_OFFSET))
    upto = Window.partitionBy(*part, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn(_LOCAL, F.sum("_v").over(upto))
    out = local.join(offsets, [*part, _BUCKET], "inner")
    total = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(F.col(_LOCAL), F.lit(0))
    return out.withColumn(name, total).drop(_BUCKET, _OFFSET, _LOCAL, "_v")


def minute_bucket(ts: Column, descending: bool = False, nulls_last: bool = True) -> Column:
    """Whole minutes of a timestamp as a bucket along an ascending or descending order."""
    m = F.floor(F.unix_micros(F.to_timestamp(ts)) / F.lit(60_000_000))
    m = -m if descending else m
    sentinel = F.lit(1 << 60) if nulls_last else F.lit(-(1 << 60))
    return F.coalesce(m, sentinel)


def day_bucket(d: Column, descending: bool = False, nulls_last: bool = True) -> Column:
    """Days of a date as a bucket along an ascending or descending order."""
    n = F.unix_date(d).cast("bigint")
    n = -n if descending else n
    sentinel = F.lit(1 << 40) if nulls_last else F.lit(-(1 << 40))
    return F.coalesce(n, sentinel)


def id_bucket(c: Column, width: int = 1 << 16) -> Column:
    """Ranges of ``width`` consecutive ids as a bucket along the id order."""
    return F.floor(c / F.lit(width))


def text_bucket(c: Column, length: int = 3) -> Column:
    """Leading characters of a text as a bucket along text order (NULL text first)."""
    return F.coalesce(F.concat(F.lit("1"), F.substring(c, 1, length)), F.lit("0"))


def carry_forward(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    values: dict[str, str],
    include_current: bool = True,
) -> DataFrame:
    """Add, for each ``value -> name`` pair, the last non-NULL ``value`` up to this row (or strictly before it).

    Rows are ordered per group by the ``order_by`` columns ascending, which
    must be unique within a group and decide ``bucket`` monotonically. Each
    bucket reports its own last non-NULL values; a window over those
    per-bucket summaries gives the values entering every bucket, and the rows
    of a bucket fall back to them until the bucket has values of its own. All
    columns are carried in one pass.
    """
    part = list(partition_by)
    b = df.withColumn(_BUCKET, bucket).withColumn("_seqkey", F.struct(*[F.col(c) for c in order_by]))
    summary = b.groupBy(*part, _BUCKET).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col("_seqkey"))).alias(f"_bl_{v}") for v in values]
    )
    before = Window.partitionBy(*part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    entering = summary.select(
        *part, _BUCKET, *[F.last(f"_bl_{v}", ignorenulls=True).over(before).alias(f"_enter_{v}") for v in values]
    )
    end = 0 if include_current else -1
    upto = Window.partitionBy(*part, _BUCKET).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    local = b.select("*", *[F.last(F.col(v), ignorenulls=True).over(upto).alias(f"_own_{v}") for v in values])
    out = local.join(entering, [*part, _BUCKET], "inner")
    for v, name in values.items():
        out = out.withColumn(name, F.coalesce(F.col(f"_own_{v}"), F.col(f"_enter_{v}")))
    helper = [f"_own_{v}" for v in values] + [f"_enter_{v}" for v in values]
    return out.drop(_BUCKET, "_seqkey", *helper)
