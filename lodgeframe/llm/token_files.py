"""Token files: entropy-coded token ids that many tasks can write and read at once.

The ids are coded with a range asymmetric numeral system. One table of symbol
frequencies, counted over the whole corpus, serves all blocks. A block holds
whole documents and is coded by ``LANES`` interleaved coders, so a step handles
as many ids at once. It carries checkpoints (the coders' states and the place
in the code words), from which decoding may start in its middle, and a CRC-32
of everything it holds, which is checked before decoding.

A folder of token files has two Parquet tables, written and read by Spark
wherever the storage is: ``blocks``, in the order of ``part`` and ``block``, and
``frequencies``, the table that decodes them. Any session can read it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved, shared_folder
from lodgeframe.llm.tokens import blocks, word_encoder
from lodgeframe.plans.common import write_parquet

LANES = 512
#: Frequencies add up to this power of two.
PRECISION = 22
#: The coders' states stay at or above this bound; 32-bit code words are moved out and in.
LOW = np.uint64(1 << 31)
WORD_BITS, WORD_MASK = np.uint64(32), np.uint64(0xFFFFFFFF)
BLOCK_TOKENS = 1 << 18
#: Steps between checkpoints.
CHECKPOINT_STEPS = 128

IDS = "part int, nth long, doc_id long, n_tokens long, ids binary"
BLOCKS = "part int, block long, doc_ids array<long>, sizes array<long>, n_tokens long, code binary, states binary, positions array<long>, crc32 long"


@dataclass(frozen=True)
class Table:
    """Frequency and first slot of every id; the frequencies add up to ``1 << PRECISION``."""

    frequency: np.ndarray
    start: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Table:
        """Frequencies in proportion to ``counts``; an id that occurs has at least 1."""
        total, slots = max(int(counts.sum()), 1), 1 << PRECISION
        f = np.where(counts > 0, np.maximum(1, counts.astype(float) * slots // total), 0).astype(np.int64)
        while (excess := int(f.sum()) - slots) > 0:  # rare ids were raised to 1: frequent ones give way
            f -= np.where(f > 1, np.minimum(f - 1, -(-f * excess // slots)), 0)
        f[int(f.argmax())] += slots - int(f.sum())
        return cls(f.astype(np.uint64), (np.cumsum(f) - f).astype(np.uint64))


def encode(ids: np.ndarray, table: Table) -> tuple[bytes, np.ndarray, list[int]]:
    """Code words, the states at each checkpoint and the code words read before it."""
    states = np.full(LANES, LOW, np.uint64)
    precision, room = np.uint64(PRECISION), np.uint64(63 - PRECISION)
    frequency, start = table.frequency[ids], table.start[ids]
    out, marks = [], []
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):
        f, s = frequency[step * LANES : (step + 1) * LANES], start[step * LANES : (step + 1) * LANES]
        x = states[: len(f)]
        full = (x >> room) >= f
        out.append((x[full] & WORD_MASK).astype(np.uint32))
        x = np.where(full, x >> WORD_BITS, x)
        q = x // f
        states[: len(f)] = (q << precision) + (x - q * f) + s
        if step % CHECKPOINT_STEPS == 0:
            marks.append((states.copy(), sum(map(len, out))))
            out = [np.concatenate(out[::-1])]
    code = out[0] if out else np.empty(0, np.uint32)
    saved_states = np.concatenate([m[0] for m in marks[::-1]]) if marks else np.empty(0, np.uint64)
    return code.astype("<u4").tobytes(), saved_states, [len(code) - m[1] for m in marks[::-1]]


def decode(code: bytes, states: np.ndarray, positions: list[int], n: int, table: Table, symbols: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """The ids from ``checkpoint`` on; ``symbols`` gives the id of every slot."""
    words = np.frombuffer(code, "<u4").astype(np.uint64)
    precision, mask = np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)
    first = checkpoint * CHECKPOINT_STEPS * LANES
    out = np.empty(max(n - first, 0), np.uint32)
    if not len(out):
        return out
    x, at = states[checkpoint * LANES : (checkpoint + 1) * LANES].copy(), positions[checkpoint]
    for i in range(0, len(out), LANES):
        own = x[: min(LANES, len(out) - i)]
        slot = own & mask
        ids = symbols[slot]
        out[i : i + len(own)] = ids
        own[:] = table.frequency[ids] * (own >> precision) + slot - table.start[ids]
        empty = np.flatnonzero(own < LOW)
        own[empty] = (own[empty] << WORD_BITS) | words[at : at + len(empty)]
        at += len(empty)
    return out


def ordered_ids(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every document, numbered in ascending order of doc_id."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, nth = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in blocks(batches):
            ids, sizes = encoder.encode(batch.column("text"))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            ends = (np.append(0, ends + np.arange(1, len(sizes) + 1)) * 4).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            numbers = pa.array(np.arange(nth, nth + len(sizes)))
            nth += len(sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sizes), part, np.int32)), numbers, batch.column("doc_id"), pa.array(sizes + 1), column], [x.split()[0] for x in IDS.split(", ")])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The text's hash splits a doc_id that many different rows repeat.
    spread = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return spread.mapInArrow(tokenize, IDS)


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for i in range(0, len(batch), 1000):
            ids = np.frombuffer(b"".join(batch.column("ids").slice(i, 1000).to_pylist()), "<u4")
            own = np.bincount(ids, minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
    own = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[own])], ["id", "n"])


def frequency_table(ids: DataFrame) -> Table:
    """The table over all ids; a row for each id of the vocabulary reaches the driver."""
    rows = ids.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return Table.of_counts(counts)


def _checksum(doc_ids: list, sizes: list, positions: list, states: bytes, code: bytes) -> int:
    return zlib.crc32(code, zlib.crc32(states, zlib.crc32(repr((doc_ids, sizes, positions)).encode())))


def encoded_blocks(ids: DataFrame, table: Table) -> DataFrame:
    """Blocks of whole documents, about ``BLOCK_TOKENS`` ids each; a longer document has a block of its own."""

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        own = np.frombuffer(b"".join(r[4] for r in rows), "<u4")
        code, states, positions = encode(own, table)
        doc_ids, sizes, states = [r[2] for r in rows], [r[3] for r in rows], states.tobytes()
        check = _checksum(doc_ids, sizes, positions, states, code)
        columns = ([rows[0][0]], [rows[0][1]], [doc_ids], [sizes], [len(own)], [code], [states], [positions], [check])
        kinds = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in BLOCKS.split(", ")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, tokens = [], 0
        for batch in batches:
            for i in range(0, len(batch), 1000):
                for row in zip(*(c.to_pylist() for c in batch.slice(i, 1000).columns)):
                    follows = not rows or (row[0], row[1]) == (rows[-1][0], rows[-1][1] + 1)
                    if rows and (not follows or tokens + row[3] > BLOCK_TOKENS):
                        yield pack(rows)
                        rows, tokens = [], 0
                    rows.append(row)
                    tokens += row[3]
        if rows:
            yield pack(rows)

    return ids.select("part", "nth", "doc_id", "n_tokens", "ids").mapInArrow(write, BLOCKS)


def decoded_documents(files: DataFrame, table: Table) -> DataFrame:
    """Documents read back from token files, each with its start in the whole sequence of ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(len(table.frequency), dtype=np.uint32), table.frequency.astype(np.int64))
        for batch in batches:
            for i in range(len(batch)):
                b = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                if _checksum(b["doc_ids"], b["sizes"], b["positions"], b["states"], b["code"]) != b["crc32"]:
                    raise ValueError(f"damaged block {b['part']}/{b['block']}")
                ids = decode(b["code"], np.frombuffer(b["states"], np.uint64), b["positions"], b["n_tokens"], table, symbols).astype("<u4")
                sizes = np.array(b["sizes"], np.int64)
                ends = np.cumsum(sizes)
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(b["doc_ids"], pa.int64()), pa.array(b["start"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per part, and one per block within a part.
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", earlier.alias("before"))
    within = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("part", "block", within.alias("within")).join(offsets, "part").select("part", "block", (F.col("before") + F.col("within")).alias("start"))
    return files.join(starts, ["part", "block"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_token_files(ids: DataFrame, folder: str) -> None:
    """Write the ids that :func:`ordered_ids` gives to token files in the new folder ``folder``."""
    table = frequency_table(ids)
    used = np.flatnonzero(table.frequency)
    rows = list(zip(used.tolist(), table.frequency[used].tolist()))  # as many as the vocabulary has, at most
    write_parquet(ids.sparkSession.createDataFrame(rows, "id long, frequency long").coalesce(1), f"{folder}/frequencies")
    write_parquet(encoded_blocks(ids, table), f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start, n_tokens, ids_crc32."""
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    frequency = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.uint64)
    for r in rows:
        frequency[r["id"]] = r["frequency"]
    return decoded_documents(spark.read.parquet(f"{folder}/blocks"), Table(frequency, np.cumsum(frequency) - frequency))


def token_file_round_trip(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write all documents' ids to token files in ascending order of doc_id, and describe each document as read back.

    A document is its text's ids and ``end_id``; NULL and empty texts have only
    that. NULL ids come first. Rows that repeat a doc_id keep their own ids and
    follow each other in the order of their texts' hashes. Other columns are
    ignored, and no rows give no rows.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.
    """
    ids = saved(ordered_ids(documents, tokenizer, end_id), "token-ids")
    folder = f"{shared_folder(documents.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(ids, folder)
    return read_token_files(documents.sparkSession, folder)
