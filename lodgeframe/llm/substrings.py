"""Removing passages that repeat across documents.

Texts are cut into chunks where a gear hash rolling over their words is lowest
among its neighbours, so the cuts follow the words themselves and an insertion
moves only those next to it. Cuts are so close that every passage of the least
length holds a whole chunk. The digest of a chunk covers it and the words next
to it that are in every such passage of which it is the first whole chunk.

Where a digest repeats, the surroundings are compared: all words of all those
passages. Where these repeat too, so do the passages, and copies need no
further look. Only where a chunk has several surroundings, at the edges of what
repeats, are they compared word by word, so the ends of a passage are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import ODD, mixed, windows
from lodgeframe.llm.storage import saved
from lodgeframe.llm.tokens import blocks, return_memory

LEAST_WORDS = 50

#: Words that the rolling hash looks back on; each new one shifts the oldest out of its 64 bits.
ROLLED = 4

_GEAR = mixed(np.arange(1, 257, dtype=np.uint64))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.multiply.accumulate(np.full(1 << 16, 0x5851F42D4C957F2D, np.uint64))
#: Type of what identifies and orders documents.
_DOC = "struct<none:boolean,id:long,text:long>"


def _document() -> Column:
    """Orders documents by doc_id, those without one last, and tells texts of the same doc_id apart."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places of the bytes that begin a word, if white space comes before the first."""
    space = _SPACES[data]
    return np.flatnonzero(~space & np.append(True, space[:-1])[: len(space)])


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of the text it belongs to."""
    data = [t.encode() if t else b"" for t in texts]
    sizes = np.fromiter((len(d) + 1 for d in data), np.int64, len(data))
    joined = np.frombuffer(b" ".join(data), np.uint8)
    begins = word_starts(joined)
    if not len(begins):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    within = np.arange(begins[0], len(joined)) - np.repeat(begins, np.diff(np.append(begins, len(joined))))
    values = np.where(_SPACES, np.uint64(0), _GEAR)[joined[begins[0] :]] * _POWERS[within & 0xFFFF]
    return mixed(np.add.reduceat(values, begins - begins[0])), np.searchsorted(np.cumsum(sizes), begins, "right")


def stretches(words: np.ndarray, least_words: int, size: int | None = None) -> np.ndarray:
    """For every word but the last ones, a hash of the ``size`` words from it on: from half of ``least_words``, the default, to all."""
    half, size = (least_words + 1) // 2, size or least_words
    parts = windows(words, list(range(half)))
    n = max(len(words) - size + 1, 0)
    return mixed(parts[:n] * ODD + parts[size - half :][:n])


def places_per_cut(least_words: int) -> int:
    """Successive places for a cut of which one is chosen. A passage of ``least_words`` has twice as many."""
    return (least_words - ROLLED + 1) // 2


def chunk_starts(words: np.ndarray, text: np.ndarray, least_words: int) -> np.ndarray:
    """The words that begin a chunk: each text's first, and those after the lowest rolling hash of any run of places.

    A passage of ``least_words`` holds two cuts or more that its own words
    decide, and texts that share it have the same cuts between them.
    """
    starts = np.diff(text, prepend=-1) > 0
    run, places = places_per_cut(least_words), len(words) - ROLLED + 1
    if places < run:
        return np.flatnonzero(starts)
    rolling = np.zeros(places, np.uint64)
    for i in range(ROLLED):
        rolling = (rolling << np.uint64(64 // ROLLED)) + words[i : i + places]
    lowest, covered = np.arange(places), 1
    while covered < run:
        step = min(covered, run - covered)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(rolling[right] <= rolling[left], right, left)
        covered += step
    cuts = lowest[text[: len(lowest)] == text[run + ROLLED - 2 :]] + ROLLED
    starts[cuts[cuts < len(starts)]] = True
    return np.flatnonzero(starts)


def _chunks(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """All chunks with their surroundings: ``size`` stretches of ``least_words`` from ``word`` on have the chunk as their first."""
    for batch in blocks(batches, most_bytes=1 << 20):
        words, text = hashed_words(batch.column("text").to_pylist())
        whole, first = stretches(words, least_words), chunk_starts(words, text, least_words)
        # Passages that have a chunk as their first begin ``run`` places or fewer before it, so they share all but as many words.
        run = places_per_cut(least_words)
        core = stretches(words, least_words, least_words - run + 1)
        begin, end = (np.searchsorted(text, text[first], side) for side in ("left", "right"))
        low, high = np.maximum(first - ROLLED - run + 1, begin), np.minimum(first - ROLLED, end - least_words)
        some = high >= low
        first, begin, low, high = (x[some] for x in (first, begin, low, high))
        around = mixed((whole[low] * ODD + whole[high]) * ODD + ((first - low << 32) + high - low).astype(np.uint64))
        columns = [pa.array(core[first - ROLLED].view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc").take(pa.array(text[first]))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array((low - begin).astype(np.int32)), pa.array((high - low + 1).astype(np.int32))], ["chunk", "around", "doc", "word", "size"])


def _covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    return np.cumsum(np.bincount(begin, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0


def _open_stretches(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The stretches that begin in the ranges of ``open``."""
    for batch in blocks(batches, most_bytes=1 << 20):
        words, text = hashed_words(batch.column("text").to_pylist())
        whole, ranges = stretches(words, least_words), batch.column("open")
        word, size = (ranges.flatten().field(i).to_numpy() for i in range(2))
        begin = np.searchsorted(text, pc.list_parent_indices(ranges).to_numpy()) + word
        at = np.flatnonzero(_covered(begin, begin + size, len(whole)))
        columns = [pa.array(whole[at].view(np.int64)), batch.column("doc").take(pa.array(text[at])), pa.array((at - np.searchsorted(text, text[at])).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["hash", "doc", "word"])


def spans_of(text: str, words: np.ndarray, sizes: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Byte spans of the stretches of ``least_words`` that begin in runs of ``sizes`` words from ``words``, with the white space after them."""
    data = text.encode()
    byte = np.append(word_starts(np.frombuffer(data, np.uint8)), len(data))
    n = len(byte) - least_words
    begins = np.flatnonzero(_covered(words, np.minimum(words + sizes, n), n))
    new = np.flatnonzero(np.diff(begins) > least_words) + 1
    firsts, lasts = begins[np.append(0, new)], begins[np.append(new, len(begins)) - 1]
    return list(zip(byte[firsts].tolist(), byte[lasts + least_words].tolist()))


def _marked(documents: DataFrame, least_words: int) -> DataFrame:
    """``row``, a document, and ``marks``: ``size`` stretches of ``least_words`` from ``word`` on repeat an earlier document."""
    keyed = documents.select(F.struct("*").alias("row"), _document().alias("doc"))
    texts = keyed.select("doc", "row.text")
    chunks = texts.mapInArrow(lambda b: _chunks(b, least_words), f"chunk long, around long, doc {_DOC}, word int, size int")
    several = (F.min("around") < F.max("around")).alias("several")
    common = chunks.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"), several).where("n > 1").drop("n")
    chunks = saved(chunks.join(common, "chunk"), "chunks")
    firsts = chunks.groupBy("chunk", "around").agg(F.min("doc").alias("first"))
    chunks = chunks.join(firsts, ["chunk", "around"]).select("doc", "word", "size", (F.col("doc") > F.col("first")).alias("later"), "several")
    chunks = saved(chunks.where("later OR several"), "surroundings")
    later = chunks.where("later").select("doc", "word", "size")

    ranges = chunks.where("NOT later").groupBy("doc").agg(F.collect_set(F.struct("word", "size")).alias("open"))
    edges = saved(texts.join(ranges, "doc").mapInArrow(lambda b: _open_stretches(b, least_words), f"hash long, doc {_DOC}, word int"), "stretches")
    firsts = edges.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    single = edges.join(firsts, "hash").where("doc > first").select("doc", "word", F.lit(1).alias("size"))
    marks = later.union(single).groupBy("doc").agg(F.collect_set(F.struct("word", "size")).alias("marks"))

    return keyed.join(marks, "doc", "left").select("row", "marks")


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with the column ``spans``: what repeats an earlier document, as byte offsets (start, end).

    A passage has ``least_words`` (5 at the least) or more, whatever white space is between
    them, and stays in the document with the smallest doc_id that has it.
    Documents without a doc_id come last. Repeats within a document are left
    alone; rows with equal doc_id and text count as one document. Texts that
    are NULL, empty or shorter have no spans. A column named ``spans`` is replaced.
    """

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def spans(text: pd.Series, words: pd.Series, sizes: pd.Series) -> pd.Series:
        found = [spans_of(t, w, s, least_words) if t and w is not None else [] for t, w, s in zip(text, words, sizes)]
        return_memory()
        return pd.Series([[{"start": a, "end": b} for a, b in f] for f in found])

    # A deterministic function would run again, in a worker of its own, for every filter on its result.
    found = _marked(documents, least_words).withColumn("spans", spans.asNondeterministic()("row.text", "marks.word", "marks.size"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c != "spans"], "spans")


def without_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from ``text`` and ``n_chars`` set anew. Documents of nothing else go."""

    @F.pandas_udf("string")
    def cut(text: pd.Series, words: pd.Series, sizes: pd.Series) -> pd.Series:
        """What is left of each text; NULL if nothing repeats."""
        out = []
        for t, w, n in zip(text, words, sizes):
            own = spans_of(t, w, n, least_words) if t and w is not None else []
            if own:
                data = t.encode()
                starts, ends = zip(*own)
                out.append(b"".join(data[a:b] for a, b in zip((0, *ends), (*starts, len(data)))).decode())
            else:
                out.append(None)
        return_memory()
        return pd.Series(out, dtype=object)

    # As above: one pass in Python, whatever filters follow.
    found = _marked(documents, least_words).withColumn("_cut", cut.asNondeterministic()("row.text", "marks.word", "marks.size"))
    changed = F.col("_cut").isNotNull()
    cleaned = found.where(~changed | (F.trim(F.regexp_replace("_cut", r"\s+", " ")) != "")).select("row.*", "_cut")
    columns = {"text": F.coalesce("_cut", "text")} | ({"n_chars": F.when(changed, F.length("_cut")).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {})
    return cleaned.withColumns(columns).select(*documents.columns)
