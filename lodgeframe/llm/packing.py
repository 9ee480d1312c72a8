"""Packing documents into token sequences of a fixed length.

The packing is planned over the histogram of lengths, never over documents.
Lengths are placed from the longest down, each into the open sequences with
the least room that still takes it, for all documents of a length at once. The
plan has at most some ten thousand rows for any corpus. Documents then look up
the slot planned for their rank among the documents of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved
from lodgeframe.llm.tokens import blocks, word_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


@dataclass(frozen=True)
class Slots:
    """``sequences`` sequences from ``sequence`` on take ``each`` pieces of ``length`` tokens from ``offset`` on.

    They go to the pieces of this length with the ranks from ``rank`` on.
    """

    length: int
    rank: int
    sequences: int
    each: int
    sequence: int
    offset: int


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Best fit, longest first, over ``counts`` (pieces per length)."""
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, how many)
    rooms: list[int] = []
    plan: list[Slots] = []
    used = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((first, n))

    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        left, rank = counts[length], 0
        while left:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, n = open_[room].pop()
                if not open_[room]:
                    rooms.pop(i)
            else:
                room, first = capacity, used
                n = -(-left // (capacity // length))
                used += n
            each = room // length
            full = min(n, left // each)
            for sequences, k in ((full, each), (int(full < n and left - full * each > 0), left - full * each)):
                if sequences:
                    plan.append(Slots(length, rank, sequences, k, first, capacity - room))
                    leave(room - k * length, first, sequences)
                    first, n, rank, left = first + sequences, n - sequences, rank + sequences * k, left - sequences * k
            leave(room, first, n)
    return plan


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, numbered within task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in blocks(batches):
            ids, sizes = encoder.encode(batch.column("text"))
            rows, at = [], 0
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), sizes.tolist()):
                own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                at += n
                for piece, start in enumerate(range(0, n + 1, capacity)):
                    x = own[start : start + capacity]
                    rows.append((doc_id, piece, start, len(x), zlib.crc32(x.tobytes()), part, seen[len(x)]))
                    seen[len(x)] += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = [x.split()[0] for x in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place in a sequence of ``capacity`` tokens for every piece of every document.

    A document is its text's ids and ``end_id``. Only documents longer than a
    sequence are cut. A NULL or empty text is a document of one token; repeated
    rows and NULL ids are packed like any others, and no rows give no rows.
    Other columns of ``documents`` are ignored.

    Columns: doc_id, piece, start (the document's tokens before the piece),
    length, ids_crc32, sequence_id, offset.
    """
    pieces = saved(token_pieces(documents, tokenizer, capacity, end_id), "pieces")
    tallies = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tallies.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))

    # At most `capacity` rows reach the driver.
    counts = {r.length: r.n for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = sorted(plan_slots(counts, capacity), key=lambda s: (s.length, s.rank))
    keys = np.array([(s.length << 44) + s.rank for s in plan], np.int64)
    table = np.array([(s.rank, s.each, s.sequence, s.offset) for s in plan], np.int64).reshape(-1, 4)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            first, each, sequence, offset = table[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            places = (sequence + (rank - first) // each, offset + (rank - first) % each * length)
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, places)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(take, schema)
