"""Groups of guest records that belong to one person.

Two records are linked when their trimmed phones or trimmed ID cards are
equal; groups are the connected components. Components are found by
propagating the smallest id through shared keys (a partial aggregation per
key, so a phone shared by a third of all records is combined map-side) and by
pointer jumping on the labels, which halves long chains each round. Labels
are checkpointed every round so the plan stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.functions import clean_text


def key_links(customers: DataFrame) -> DataFrame:
    """``(key, id)`` for every trimmed, non-empty phone and ID card shared by two or more records."""
    phones = customers.select(F.concat(F.lit("p:"), clean_text("phone")).alias("key"), "id")
    cards = customers.select(F.concat(F.lit("c:"), clean_text("id_card")).alias("key"), "id")
    links = phones.unionByName(cards).where(F.col("key").isNotNull()).distinct()
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("key")
    return links.join(shared, "key", "left_semi")


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for every record in a group of two or more; group_id is the smallest id."""
    links = key_links(customers).checkpoint(eager=True)
    labels = links.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        per_key = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("_kl"))
        via_keys = links.join(per_key, "key").groupBy("id").agg(F.min("_kl").alias("_via"))
        step = labels.join(via_keys, "id", "left").select("id", F.least("label", F.coalesce("_via", "label")).alias("label"))
        parent = step.select(F.col("id").alias("_pid"), F.col("label").alias("_pl"))
        jumped = step.join(parent, F.col("label") == F.col("_pid"), "left").select(
            "id", F.least("label", F.coalesce("_pl", "label")).alias("label")
        )
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old"))
        labels = jumped
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")


def merged_guests(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """One record per person: ``id, name, phones, id_cards, records``; the record with the smallest id is kept.

    ``groups`` comes from :func:`duplicate_groups`. Records that share nothing
    with another make a person each without being grouped.
    """
    tagged = customers.join(groups.select(F.col("id").alias("_id"), "group_id"), F.col("id") == F.col("_id"), "left")
    single = tagged.where("group_id IS NULL").select(
        "id", "name", *[F.array_compact(F.array(clean_text(c))).alias(f"{c}s") for c in ("phone", "id_card")], F.lit(1).cast("bigint").alias("records")
    )
    several = tagged.where("group_id IS NOT NULL").groupBy(F.col("group_id").alias("id")).agg(
        F.min_by("name", "id").alias("name"),
        *[F.sort_array(F.collect_set(clean_text(c))).alias(f"{c}s") for c in ("phone", "id_card")],
        F.count(F.lit(1)).alias("records"),
    )
    return single.unionByName(several)


def bookings_of_kept(bookings: DataFrame, groups: DataFrame) -> DataFrame:
    """Bookings of dropped records moved to the record that is kept; all others stay as they are."""
    moved = groups.where("id <> group_id").select(F.col("id").alias("_id"), "group_id")
    j = bookings.join(moved, F.col("customer_id") == F.col("_id"), "left")
    return j.select(*[F.coalesce("group_id", "customer_id").alias(c) if c == "customer_id" else F.col(c) for c in bookings.columns])
