"""Room status replay: a state machine over room actions in arrival order.

Rules: ``reserve`` turns a free room booked and is rejected in any other
state; ``checkin`` makes any room occupied; ``checkout`` and ``cancel`` free
any room; any other action text is accepted and changes nothing; actions on
rooms that do not exist are rejected.

Only ``reserve`` depends on the state, so the state after an action is fixed
by the last unconditional action (or the starting state) and whether a
``reserve`` followed it. Actions are cut into buckets of consecutive
action ids per room. Each bucket is summarised by its effect on any entering
state; a window over these small summaries gives the state entering each
bucket, and the actions of one bucket are replayed from it. A room that
receives a third of all actions is therefore replayed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.vocab import ROOM_BOOKED, ROOM_FREE, ROOM_OCCUPIED

BUCKET_WIDTH = 1 << 16


def _kind(action: Column) -> Column:
    """'set' for unconditional actions, 'reserve', or 'noop'."""
    return (
        F.when(action.isin("checkin", "checkout", "cancel"), F.lit("set"))
        .when(action == "reserve", F.lit("reserve"))
        .otherwise(F.lit("noop"))
    )


def _set_result(action: Column) -> Column:
    return F.when(action == "checkin", F.lit(ROOM_OCCUPIED)).when(action.isin("checkout", "cancel"), F.lit(ROOM_FREE))


def _after_reserves(base: Column, reserved: Column) -> Column:
    return F.when((base == ROOM_FREE) & reserved, F.lit(ROOM_BOOKED)).otherwise(base)


def replay(actions: DataFrame, start: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Replay distinct ``actions (action_id, room_number, action)`` from ``start (room_number, status)``.

    Returns one row per action: ``action_id, room_number, accepted,
    status_after``; actions on rooms missing from ``start`` are rejected with
    a NULL state.
    """
    a = actions.select("action_id", "room_number", "action")
    known = start.select(F.col("room_number").alias("_r"), F.col("status").alias("_stored"))
    a = a.join(known, F.col("room_number") == F.col("_r"), "left")
    unknown = a.where(F.col("_r").isNull()).select(
        "action_id", "room_number", F.lit(False).alias("accepted"), F.lit(None).cast("string").alias("status_after")
    )
    k = a.where(F.col("_r").isNotNull()).select(
        "action_id",
        "room_number",
        "_stored",
        _kind(F.col("action")).alias("_kind"),
        _set_result(F.col("action")).alias("_set"),
        F.floor(F.col("action_id") / F.lit(bucket_width)).alias("_b"),
    )
    # Inside a bucket: number the unconditional actions seen so far (segments).
    in_bucket = Window.partitionBy("room_number", "_b").orderBy("action_id")
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    k = k.withColumn("_seg", F.count(F.when(F.col("_kind") == "set", 1)).over(upto))
    k = k.withColumn("_seg_set", F.last("_set", ignorenulls=True).over(upto))
    seg_w = Window.partitionBy("room_number", "_b", "_seg").orderBy("action_id").rowsBetween(Window.unboundedPreceding, 0)
    k = k.withColumn("_res", F.count(F.when(F.col("_kind") == "reserve", 1)).over(seg_w))

    # Effect of each bucket on its entering state.
    summary = k.groupBy("room_number", "_b").agg(
        F.first("_stored").alias("_stored"),
        F.max("_seg").alias("_sets"),
        F.max_by("_seg_set", "action_id").alias("_last_set"),
        F.max_by("_res", "action_id").alias("_tail_res"),
        F.count_if(F.col("_kind") == "reserve").alias("_all_res"),
    )
    exit_if_set = _after_reserves(F.col("_last_set"), F.col("_tail_res") > 0)
    summary = summary.withColumn("_exit_set", F.when(F.col("_sets") > 0, exit_if_set))
    before = Window.partitionBy("room_number").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    last_set_bucket = F.max(F.when(F.col("_sets") > 0, F.col("_b"))).over(before)
    last_exit = F.last("_exit_set", ignorenulls=True).over(before)
    last_res_bucket = F.max(F.when(F.col("_all_res") > 0, F.col("_b"))).over(before)
    summary = summary.select("room_number", "_b", "_stored", last_set_bucket.alias("_L"), last_exit.alias("_LE"), last_res_bucket.alias("_R"))
    entering = F.when(
        F.col("_L").isNotNull(), _after_reserves(F.col("_LE"), F.coalesce(F.col("_R") > F.col("_L"), F.lit(False)))
    ).otherwise(_after_reserves(F.col("_stored"), F.col("_R").isNotNull()))
    entry = summary.select("room_number", "_b", entering.alias("_enter"))

    k = k.join(entry, ["room_number", "_b"], "inner")
    base = F.when(F.col("_seg") > 0, F.col("_seg_set")).otherwise(F.col("_enter"))
    status_after = _after_reserves(base, F.col("_res") >= 1)
    accepted = (F.col("_kind") != "reserve") | (F.coalesce(base == ROOM_FREE, F.lit(False)) & (F.col("_res") == 1))
    replayed = k.select("action_id", "room_number", accepted.alias("accepted"), status_after.alias("status_after"))
    return replayed.unionByName(unknown)


def final_statuses(start: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``start`` rooms with the status after their last action and the count of accepted actions."""
    last = outcomes.groupBy(F.col("room_number").alias("_r")).agg(
        F.max_by("status_after", "action_id").alias("_final"),
        F.count_if(F.col("accepted")).alias("_applied"),
    )
    j = start.join(last, F.col("room_number") == F.col("_r"), "left")
    cols = [
        F.when(F.col("_r").isNotNull(), F.col("_final")).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
        for c in start.columns
    ]
    return j.select(*cols, F.coalesce(F.col("_applied"), F.lit(0)).alias("actions_applied"))
