"""Finding benchmark passages in documents, even with some words replaced.

A spaced seed is a mask over a stretch of words: the hash of the words it
selects ignores the rest. Seeds of the benchmark and of the documents are
joined by hash. A hit gives a document, an item and how far they are shifted
against each other; there both texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import ODD, windows, word_hashes
from lodgeframe.llm.storage import saved
from lodgeframe.llm.tokens import blocks

#: Positions that each seed selects. However words are replaced in a passage of ``LEAST_WORDS`` and ``SIMILARITY``, it keeps one seed whole.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 4, 5, 8, 9), (0, 2, 3, 6, 7, 10), (0, 3, 5, 6, 10, 11), (0, 1, 2, 3, 5, 7))
#: Words that must agree, and their least share of the stretch from the first to the last of them.
LEAST_WORDS = 13
SIMILARITY = 0.8
#: Punctuation that is ignored around words.
EDGES = ".,;:!?\"'()[]{}*#"
#: Slots of the filter that documents' seeds pass before the join: a fixed power of two for any benchmark.
FILTER_SLOTS = 1 << 22


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each seed, the hash at every position."""
    return [windows(words, list(mask)) ^ np.uint64((i + 1) * int(ODD) % (1 << 64)) for i, mask in enumerate(SEEDS)]


def _seeds(batches: Iterator[pa.RecordBatch], key: list[str], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of seed hash, the text's key and the position; only those in ``wanted`` slots, if given."""
    for batch in blocks(batches):
        words, sizes = word_hashes(batch.column("text").to_pylist(), EDGES)
        text, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        hashes, places, rows = [], [], []
        for mask, found in zip(SEEDS, seed_hashes(words)):
            at = np.arange(len(found))
            keep = at + mask[-1] < ends[text[: len(found)]]
            if wanted is not None:
                keep &= wanted[found % np.uint64(FILTER_SLOTS)]
            at = at[keep]
            hashes.append(found[at])
            rows.append(text[at])
            places.append(at - (ends - sizes)[text[at]])
        row = pa.array(np.concatenate(rows))
        columns = [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places)), *[batch.column(k).take(row) for k in key]]
        yield pa.RecordBatch.from_arrays(columns, ["seed", "place", *key])


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Start in the document, length and agreeing words of the stretch where most words agree, and at least ``SIMILARITY`` of them.

    ``shift`` is document minus item position. The stretch begins and ends with an agreeing word.
    """
    a, b = max(0, shift), min(len(words), shift + len(item))
    if b <= a:
        return None
    same = words[a:b] == item[a - shift : b - shift]
    agreed = np.append(0, np.cumsum(same))
    # A stretch is similar enough if this is no lower at its end than at its start.
    score = np.round(agreed - SIMILARITY * np.arange(len(agreed)), 6)
    starts = np.searchsorted(-np.minimum.accumulate(score), -score)  # the earliest for each end
    end = int((agreed - agreed[starts]).argmax())
    if not end:
        return None
    start = int(starts[end] + same[starts[end] : end].argmax())
    return a + start, end - start, int(agreed[end] - agreed[start])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_key", "item_id", "start", "words", "agreed"]
    for batch in blocks(batches, most_bytes=1 << 20):
        rows = []
        last, words = None, None
        for doc_id, key, text, item_id, item, shifts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "item_id", "item", "shifts"))):
            if last != (doc_id, key):
                last, words = (doc_id, key), word_hashes([text], EDGES)[0]
            other = word_hashes([item], EDGES)[0]
            found = [x for s in shifts if (x := best_overlap(words, other, s)) and x[2] >= LEAST_WORDS]
            if found:
                rows.append((doc_id, key, item_id, *max(found, key=lambda x: (x[2], -x[0]))))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], names)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item that share a passage.

    A passage is a stretch in which 13 words or more agree, and at least 80 %
    of its words. Case and punctuation around words don't count. Texts that are
    NULL, empty or shorter share nothing. Rows with equal id and text count as
    one; rows of NULL id are compared like others.

    Columns: doc_id, text_key (hash of the text), item_id, start and words (place
    and length, in words, of the passage in the document where most words
    agree), agreed.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64("text").alias("item_key"), "text")
    seeds = items.mapInArrow(lambda b: _seeds(b, ["item_id", "item_key"]), "seed long, item_place long, item_id long, item_key long")
    seeds = saved(seeds.distinct(), "benchmark-seeds")
    wanted = np.zeros(FILTER_SLOTS, bool)
    slots = seeds.select(F.col("seed").bitwiseAND(FILTER_SLOTS - 1).alias("slot")).distinct().toPandas()
    wanted[slots["slot"].to_numpy(np.int64)] = True

    hits = texts.mapInArrow(lambda b: _seeds(b, ["doc_id", "text_key"], wanted), "seed long, place long, doc_id long, text_key long")
    shifts = hits.join(seeds, "seed").select("doc_id", "text_key", "item_id", "item_key", (F.col("place") - F.col("item_place")).alias("shift"))
    pairs = shifts.groupBy("doc_id", "text_key", "item_id", "item_key").agg(F.collect_set("shift").alias("shifts"))
    same = lambda a, b: a.eqNullSafe(b)
    pairs = pairs.withColumnsRenamed({"doc_id": "_doc", "text_key": "_text", "item_id": "_item", "item_key": "_item_key"})
    found = texts.join(pairs, (F.col("text_key") == F.col("_text")) & same(F.col("doc_id"), F.col("_doc"))).drop("_doc", "_text")
    both = found.join(items.withColumnRenamed("text", "item"), (F.col("item_key") == F.col("_item_key")) & same(F.col("item_id"), F.col("_item")))
    columns = both.select("doc_id", "text_key", "text", "item_id", "item", "shifts")
    return columns.mapInArrow(_verify, "doc_id long, text_key long, item_id long, start long, words long, agreed long").distinct()


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that share a passage with the benchmark."""
    leaked = benchmark_overlaps(documents, benchmark).select(F.col("text_key").alias("_leaked")).distinct()
    return documents.join(leaked, F.xxhash64("text") == F.col("_leaked"), "left_anti")
