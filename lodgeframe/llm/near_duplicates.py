"""Groups of near-duplicate texts, found by Order Min Hash and verified by alignment.

A sketch picks the three smallest of a text's hashed five-word shingles, each
labelled with its occurrence number, and keeps them in the order of the text.
Two texts agree on a sketch only if they share the shingles and their order,
so agreement follows edit similarity, not just shared vocabulary. Texts with an
equal sketch form a bucket.

Within a bucket nobody is paired with everybody: the member whose sketches
collide most, its hub, is aligned with the others. Links join texts into
classes. The texts of buckets that are left with several classes, most often
unlike texts that quote the same passage, are dealt anew by rare shingles, and
there members of different classes are compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import ODD, mixed, text_key, windows, word_hashes
from lodgeframe.llm.storage import saved
from lodgeframe.llm.tokens import blocks

WORDS = 5
SIMILARITY = 0.8
#: Texts that share four fifths of their shingles agree on a sketch with a chance of one half, so one pair in 30 million agrees on none.
SKETCHES = 24
PICKED = 3
#: Smallest shingles of a text, on average, from which a sketch picks.
LOW = 24


def shingles(hashes: np.ndarray) -> np.ndarray:
    return windows(hashes, list(range(WORDS)))


def sketches_of(labelled: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes for each text; its labelled shingles begin at ``starts``. Texts of fewer than ``PICKED`` shingles repeat one."""
    sizes = np.diff(np.append(starts, len(labelled)))
    text = np.repeat(np.arange(len(starts)), sizes)
    highest = np.full(len(starts), 0xFFFFFFFFFFFFFFFF, np.uint64)
    highest[sizes > LOW] = (LOW / sizes[sizes > LOW] * 2.0**64).astype(np.uint64)
    highest = highest[text]
    out = np.empty((len(starts), SKETCHES), np.uint64)
    for i, factor in enumerate(mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)):
        order = labelled * factor
        at = np.flatnonzero(order <= highest)
        low = np.bincount(text[at], minlength=len(starts))
        if (low < np.minimum(sizes, PICKED)).any():
            at, low = np.arange(len(order)), sizes
        at = at[np.lexsort((order[at], text[at]))]
        begins = np.cumsum(low) - low
        total = np.full(len(starts), i, np.uint64)
        for picked in np.sort([at[begins + np.minimum(k, low - 1)] for k in range(PICKED)], axis=0):
            total = (total + labelled[picked]) * ODD
        out[:, i] = mixed(total)
    return out


def labelled_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles with their occurrence numbers, and which text each belongs to."""
    hashes, sizes = word_hashes(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(text[: max(len(text) - WORDS + 1, 0)] == text[WORDS - 1 :])
    own, text = shingles(hashes)[whole], text[whole]
    # Few shingles occur twice in a text, and only those are put in order.
    apart = own + mixed(text.astype(np.uint64))
    ordered = np.sort(apart)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    again = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, apart), len(twice) - 1)] == apart) if len(twice) else np.empty(0, np.int64)
    order = again[np.lexsort((own[again], text[again]))]
    same = np.append(False, (own[order][1:] == own[order][:-1]) & (text[order][1:] == text[order][:-1]))[: len(order)]
    run = np.zeros(len(own), np.uint64)
    run[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    return mixed(own + run * ODD), text


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, most_bytes=1 << 20):
        labelled, text = labelled_shingles(batch.column("text").to_pylist())
        sketches: list = [None] * len(batch)
        sizes = pa.array(np.bincount(text, minlength=len(batch)))
        if len(text):
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            for i, row in zip(text[starts].tolist(), sketches_of(labelled, starts).view(np.int64)):
                sketches[i] = row
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), sizes, pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "key", "shingles", "sketches"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, most_bytes=1 << 20):
        labelled, text = labelled_shingles(batch.column("text").to_pylist())
        n = np.bincount(text, minlength=len(batch))[text]
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array(labelled.view(np.int64)), pa.array(n)], ["key", "bucket", "shingles"])


def rare_buckets(texts: DataFrame) -> DataFrame:
    """``bucket, key, shingles, place``: buckets of the texts (key, text) that have one of their rarest shingles in common.

    However all shingles are ordered, two texts that share four fifths of
    theirs have one in common among the first fifth of each. With the rarest
    first, a passage that many unlike texts quote makes no bucket. ``place``
    is the shingle's place in that order.
    """
    rows = saved(texts.mapInArrow(_shingle_rows, "key binary, bucket long, shingles long"), "shingles")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = Window.partitionBy("key")
    place = F.col("shingles") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("texts", "bucket"))
    placed = rows.join(shared, "bucket").select("bucket", "key", "shingles", place.alias("place"))
    return placed.where(F.col("place") <= F.col("shingles") - F.ceil(F.col("shingles") * SIMILARITY - 1e-6) + 1)


def aligned(masks: dict[int, int], n: int, other: list[int], band: int) -> int:
    """Length of the longest common subsequence whose matches lie at most ``band`` off the diagonal.

    ``masks`` gives the places of each shingle in the first text of ``n``
    shingles as bits. One addition per shingle advances all of the band at once.
    """
    rows, window = (1 << n) - 1, (1 << band + 1) - 1
    for i, shingle in enumerate(other):
        hit = masks.get(shingle)
        if hit and (hit := hit & window & rows):
            rows = (rows + hit) | (rows - hit)
        window = window << 1 | (i < band)
    return n - (rows & ((1 << n) - 1)).bit_count()


def least_common(n: int, m: int) -> int:
    """Shingles that texts of ``n`` and ``m`` have in common at least, if ``SIMILARITY`` of all their shingles are."""
    return math.ceil(SIMILARITY * (n + m) / (1 + SIMILARITY) - 1e-9)


def _least_common(n: str, m: str) -> Column:
    """``least_common`` of two columns."""
    return F.ceil((F.col(n) + F.col(m)) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose common share of shingles, aligned in order, is ``SIMILARITY`` or more."""
    hub, masks, n = None, {}, 0
    for batch in blocks(batches, most_bytes=1 << 20):
        linked = []
        for key, text, hub_key, hub_text in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "hub", "hub_text"))):
            if hub_key != hub:
                hub, masks = hub_key, defaultdict(int)
                own = shingles(word_hashes([hub_text])[0]).tolist()
                n = len(own)
                for i, shingle in enumerate(own):
                    masks[shingle] |= 1 << i
            other = shingles(word_hashes([text])[0]).tolist()
            least = least_common(n, len(other))
            close = min(n, len(other)) >= least and sum(x in masks for x in other) >= least
            linked.append(close and aligned(masks, n, other, n + len(other) - 2 * least) >= least)
        yield batch.select(["key", "hub"]).filter(pa.array(linked, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """``key, root`` for every key in ``links`` (key, hub); linked keys have the same root.

    Each round takes the least root of all neighbours and then the root's own
    root, which halves long chains.
    """
    both = saved(links.select("key", "hub").union(links.select("hub", "key")).distinct(), "links")
    roots = saved(both.groupBy("key").agg(F.min("hub").alias("least")).select("key", F.least("key", "least").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("key", "hub"), "hub").groupBy("key").agg(F.min("root").alias("near"))
        step = roots.join(near, "key").select("key", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("key").alias("root"), F.col("root").alias("above"))
        step = saved(step.join(above, "root", "left").select("key", "old", F.coalesce("above", "root").alias("root")), "roots")
        roots = step.select("key", "root")
        if step.where("old != root").isEmpty():
            return roots


def split_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` of buckets that hold several classes, with ``root``, the class, and ``main``, the largest class of the bucket."""
    rooted = members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    classes = rooted.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"))
    several = classes.groupBy("bucket").agg(F.count(F.lit(1)).alias("classes"), F.max(F.struct("size", "root")).alias("main"))
    return rooted.join(several.where("classes > 1").select("bucket", F.col("main.root").alias("main")), "bucket")


def pairs_with_hubs(members: DataFrame) -> DataFrame:
    """``key, hub``: every member of a bucket with the one whose buckets are the fullest."""
    weight = members.groupBy("key").agg(F.sum("n").alias("weight"))
    hubs = members.join(weight, "key").groupBy("bucket").agg(F.max(F.struct("weight", "key", "shingles")).alias("hub"))
    pairs = members.join(hubs, "bucket").where("key != hub.key").where(F.least("shingles", "hub.shingles") >= _least_common("shingles", "hub.shingles"))
    return pairs.select(F.least("key", "hub.key").alias("key"), F.greatest("key", "hub.key").alias("hub")).distinct()


def pairs_across_classes(members: DataFrame) -> DataFrame:
    """``key, hub``: members of different classes that can be similar, going by the places of a shingle that they share.

    All that two texts have in common comes after the first shingle they share,
    in either text, so enough must be left there. Members of a bucket's largest
    class are not paired with each other.
    """
    others = members.where("root != main").select("bucket", *[F.col(c).alias(f"hub_{c}") for c in ("key", "root", "shingles", "place")])
    least = _least_common("shingles", "hub_shingles")
    enough = (F.col("shingles") - F.col("place") + 1 >= least) & (F.col("hub_shingles") - F.col("hub_place") + 1 >= least)
    pairs = members.join(others, "bucket").where("root != hub_root AND (root = main OR key < hub_key)").where(enough)
    return pairs.select(F.least("key", "hub_key").alias("key"), F.greatest("key", "hub_key").alias("hub")).distinct()


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every document.

    Documents are linked if their texts are equal, or if they share 0.8 or more
    of their five-word shingles in the same order; words are compared in lower
    case. Linked documents are in one class. Texts under five words are linked
    only if equal, and NULL counts as an empty text. Rows that repeat an id are
    documents of their own.

    Columns: doc_id, class_id (the smallest doc_id of the class; NULL if it has
    none), key (digest of the text), class_key (the text that stands for the
    class: the first by doc_id).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("key"))
    sketched = saved(texts.mapInArrow(_sketch, "doc_id long, key binary, shingles long, sketches array<long>"), "sketches")
    # Copies are one text from here on.
    owner = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    distinct = sketched.groupBy("key").agg(F.min(owner).alias("owner"), F.any_value("sketches").alias("sketches"), F.any_value("shingles").alias("shingles"))
    members = distinct.select("key", "shingles", F.explode("sketches").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(members.join(crowded, "bucket"), "buckets")
    one_text = sketched.groupBy("key").agg(F.min(owner).alias("owner")).select("key", "owner")

    def texts_of(keys: DataFrame) -> DataFrame:
        wanted = one_text.join(keys, "key", "left_semi").select("key", F.col("owner.doc_id").alias("owner_id"))
        own = texts.join(wanted, "key").where(F.col("doc_id").eqNullSafe(F.col("owner_id")))
        return own.select("key", "text").dropDuplicates(["key"])

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "pairs")
        own = texts_of(pairs.select("key").union(pairs.select("hub")).distinct())
        compared = pairs.join(own, "key").join(own.select(F.col("key").alias("hub"), F.col("text").alias("hub_text")), "hub")
        return saved(compared.select("key", "text", "hub", "hub_text").mapInArrow(_verify, "key binary, hub binary"), "found")

    roots = components(verified(pairs_with_hubs(members)))
    unlike = saved(split_buckets(members, roots).select("key").distinct(), "unlike")
    if not unlike.isEmpty():
        found = verified(pairs_across_classes(saved(split_buckets(rare_buckets(texts_of(unlike)), roots), "members")))
        if not found.isEmpty():
            roots = components(roots.select("key", F.col("root").alias("hub")).union(found))

    linked = roots.join(one_text, "key")
    first = linked.groupBy("root").agg(F.min("owner").alias("first"))
    classes = one_text.join(linked.join(first, "root").select("key", "first"), "key", "left").withColumn("first", F.coalesce("first", "owner"))
    classes = classes.select("key", F.col("first.doc_id").alias("class_id"), F.col("first.key").alias("class_key"))
    return sketched.select("doc_id", "key").join(classes, "key").select("doc_id", "class_id", "key", "class_key")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    first = near_duplicate_classes(documents).where(F.col("key") == F.col("class_key")).select("class_key", "class_id").distinct()
    kept = documents.withColumn("_key", text_key()).join(first.withColumnsRenamed({"class_key": "_key", "class_id": "_class"}), "_key")
    return kept.where(F.col("doc_id").eqNullSafe(F.col("_class"))).dropDuplicates(["_key"]).select(*documents.columns)
