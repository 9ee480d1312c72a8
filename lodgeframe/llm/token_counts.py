"""Exact token counts per document without producing token ids.

A pre-token, here a word with the white space before it, always gives the same
pieces. Every block of documents is turned into postings: which documents hold
a pre-token, and how often. The postings are dealt out by pre-token, so that
each distinct one meets all its postings in one task and is tokenized there
once. A document's count is the sum over its pre-tokens.

Postings travel as packed arrays, a row for each block and group of pre-tokens.
A pre-token that every document holds costs a few bytes per document, and no
task ever holds more than one row's postings at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.tokens import blocks, led_words

#: Pre-tokens handed to the tokenizer in one call.
COUNTED_AT_ONCE = 20_000
#: Distinct pre-tokens whose counts a task keeps; beyond it, it starts anew.
KEPT_COUNTS = 2_000_000

# For each pre-token of a row: its text, its length in characters and its number of documents. For each of those
# documents: its place in the block and its number of occurrences. A row with group -1 holds the block's documents.
POSTINGS = "block long, group int, words string, lengths binary, spread binary, places binary, times binary, documents binary"
SUMS = "block long, places binary, tokens binary, documents binary"
COUNTS = "doc_id long, n_bytes long, n_tokens long"


def _stem(word: str) -> str:
    """The pre-token without a closing comma or full stop, which after a letter is a piece of its own."""
    return word[:-1] if word[-1] in ",." and word[-2:-1].isalpha() else word


def _stream(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _postings(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.string(), *[pa.binary()] * 5]
    schema = pa.schema([(c.split()[0], k) for c, k in zip(POSTINGS.split(", "), kinds)])
    block = TaskContext.get().partitionId() << 32
    for batch in blocks(batches, most_bytes=8 << 20):
        texts = batch.column("text").to_pylist()
        block += 1
        sizes = pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64())
        listed = pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes], ["doc_id", "n_bytes"])
        rows = [{"block": block, "group": -1, "documents": _stream(listed)}]

        split = [led_words(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        numbered = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        codes, distinct = numbered.indices.to_numpy(), np.array(numbered.dictionary.to_pylist(), dtype=object)
        if len(distinct):
            stems = np.empty(len(distinct), dtype=object)
            stems[:] = list(map(_stem, distinct))
            group = (pd.util.hash_array(stems, categorize=False) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            pairs, times = np.unique(rank[codes] * len(texts) + np.repeat(np.arange(len(texts)), sizes), return_counts=True)
            word, place = np.divmod(pairs, len(texts))
            spread = np.bincount(word, minlength=len(order)).astype(np.uint32)
            place, times = place.astype(np.uint16 if len(texts) <= 1 << 16 else np.uint32), times.astype(np.uint32)
            distinct, group = distinct[order], group[order]
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            ends = np.append(0, np.cumsum(spread, dtype=np.int64))
            for a, b in zip(cuts, cuts[1:]):
                own = distinct[a:b].tolist()
                x, y = ends[a], ends[b]
                rows.append({
                    "block": block, "group": int(group[a]), "words": "".join(own), "lengths": _small(np.fromiter(map(len, own), np.uint32, b - a)),
                    "spread": _small(spread[a:b]), "places": _small(place[x:y].astype(np.uint32)), "times": _small(times[x:y]),
                })
        yield pa.RecordBatch.from_pylist(rows, schema)


def _small(values: np.ndarray) -> bytes:
    """``values`` in the narrowest unsigned type that holds them, after a byte with its width."""
    top = int(values.max()) if len(values) else 0
    width = 1 if top < 1 << 8 else 2 if top < 1 << 16 else 4 if top < 1 << 32 else 8
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _wide(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def _documents(group: pa.Table) -> pa.Table:
    """The documents of one block from its list and its partial sums."""
    listed = pa.ipc.open_stream(group.filter(group.column("documents").is_valid()).column("documents")[0].as_buffer()).read_all()
    total = np.zeros(len(listed), np.int64)
    for places, tokens in zip(group.column("places").to_pylist(), group.column("tokens").to_pylist()):
        if places is not None:
            total[_wide(places)] += _wide(tokens)
    return listed.append_column("n_tokens", pa.array(total))


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Size in UTF-8 bytes and number of tokens of every document.

    ``tokenizer`` is a byte-level vocabulary file whose pre-tokenizer keeps one
    space with the word after it. Special strings inside a text count as the
    library reads them by default. NULL and empty texts have no tokens;
    repeated rows and NULL ids give a row each; other columns are ignored.

    Columns: doc_id, n_bytes, n_tokens.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer

        library, known = Tokenizer.from_file(tokenizer), {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["documents"] is not None:
                    out.append({"block": row["block"], "documents": row["documents"]})
                    continue
                ends, text = np.cumsum(_wide(row["lengths"])).tolist(), row["words"]
                words = [text[a:b] for a, b in zip([0, *ends], ends)]
                stems = list(map(_stem, words))
                if len(known) > KEPT_COUNTS:
                    known.clear()
                new = list({s for s in stems if s not in known})
                for i in range(0, len(new), COUNTED_AT_ONCE):
                    part = new[i : i + COUNTED_AT_ONCE]
                    known.update(zip(part, map(len, library.encode_batch_fast(part, add_special_tokens=False))))
                pieces = np.array([known[s] + (len(s) < len(w)) for s, w in zip(stems, words)], np.int64)
                tokens = np.bincount(_wide(row["places"]), _wide(row["times"]) * np.repeat(pieces, _wide(row["spread"]))).astype(np.int64)
                own = np.flatnonzero(tokens)
                out.append({"block": row["block"], "places": _small(own), "tokens": _small(tokens[own])})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("block", pa.int64()), ("places", pa.binary()), ("tokens", pa.binary()), ("documents", pa.binary())]))

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Twice as many groups as tasks even out what each task gets.
    postings = texts.mapInArrow(lambda batches: _postings(batches, 2 * partitions), POSTINGS)
    spread = postings.repartition(partitions, F.when(F.col("group") < 0, -F.col("block")).otherwise(F.col("group")))
    return spread.mapInArrow(sums, SUMS).groupBy("block").applyInArrow(_documents, COUNTS)
