"""Sequential acceptance under unique keys, computed in parallel rounds.

Requests are judged one at a time in ``seq`` order: a request is accepted
unless one of its key values was taken by an earlier *accepted* request; a
rejected request claims nothing. With one key this is simply the first
request per value. With two keys (a phone and an ID card) taking the first per
key is wrong: in A(p1, c1), B(p1, c2), C(p2, c2) the rejected B must not block
C. Each round accepts every undecided request that is first on all its keys,
rejects the undecided requests that share a key with them, and checkpoints
the rest; every round decides at least the earliest request, and the number of
rounds follows the longest chain of clashes, not the batch size. Requests that
share no key value with another request skip the rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def accept_in_order(candidates: DataFrame, seq: str, keys: Sequence[str], reasons: Sequence[str]) -> DataFrame:
    """``(seq, accepted, reason)`` for every candidate; ``reasons[i]`` names a clash on ``keys[i]``.

    Minimum ``seq`` per key value is a partial aggregation, so a hot value
    shared by many requests is reduced map-side rather than sorted in one task.
    """
    cands = candidates.select(seq, *keys)
    # A request whose key values no other candidate holds can clash with no
    # one and is accepted at once; only contested requests go through rounds.
    flagged = cands
    for k in keys:
        shared = cands.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        flagged = flagged.join(shared.select(k, F.lit(True).alias(f"_shared_{k}")), k, "left")
    contested_flag = F.lit(False)
    for k in keys:
        contested_flag = contested_flag | F.col(f"_shared_{k}").isNotNull()
    flagged = _checkpoint(flagged.select(seq, *keys, contested_flag.alias("_contested")))
    free = flagged.where(~F.col("_contested")).select(
        seq, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    decided: list[DataFrame] = [free]
    undecided = flagged.where(F.col("_contested")).select(seq, *keys)
    while not undecided.isEmpty():
        firsts = undecided
        for k in keys:
            lowest = undecided.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(seq).alias(f"_min_{k}"))
            firsts = firsts.join(lowest, k, "left")
        first_on_all = F.lit(True)
        for k in keys:
            first_on_all = first_on_all & (F.col(k).isNull() | (F.col(seq) == F.col(f"_min_{k}")))
        firsts = firsts.withColumn("_first", first_on_all).drop(*[f"_min_{k}" for k in keys])
        labeled = firsts
        for k in keys:
            taken = firsts.where(F.col("_first") & F.col(k).isNotNull()).select(F.col(k).alias(f"_taken_{k}")).distinct()
            labeled = labeled.join(taken.withColumn(f"_hit_{k}", F.lit(True)), F.col(k) == F.col(f"_taken_{k}"), "left")
        reason = F.lit(None).cast("string")
        for k, r in reversed(list(zip(keys, reasons))):
            reason = F.when(F.col(f"_hit_{k}").isNotNull(), F.lit(r)).otherwise(reason)
        status = F.when(F.col("_first"), F.lit("accept")).otherwise(reason)
        labeled = _checkpoint(labeled.select(seq, *keys, status.alias("_status")))
        done = labeled.where(F.col("_status").isNotNull())
        decided.append(
            done.select(
                seq,
                (F.col("_status") == "accept").alias("accepted"),
                F.when(F.col("_status") != "accept", F.col("_status")).alias("reason"),
            )
        )
        undecided = labeled.where(F.col("_status").isNull()).select(seq, *keys)
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    if len(keys) < 2 or len(decided) < 3:
        return out
    # A round names the clash it sees; a later round may accept the holder of an earlier key.
    held = flagged.join(out.where("accepted").select(seq), seq, "left_semi")
    named = out.join(flagged.select(seq, *keys), seq)
    reason = F.col("reason")
    for k, r in reversed(list(zip(keys, reasons))):
        holder = held.where(F.col(k).isNotNull()).groupBy(F.col(k).alias(f"_{k}")).agg(F.min(seq).alias(f"_by_{k}"))
        named = named.join(holder, F.col(k) == F.col(f"_{k}"), "left")
        reason = F.when(F.col(f"_by_{k}") < F.col(seq), F.lit(r)).otherwise(reason)
    return named.select(seq, "accepted", F.when(~F.col("accepted"), reason).alias("reason"))
