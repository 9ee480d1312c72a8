"""Aligning the tokens of two tokenizers, to carry knowledge from one vocabulary to another.

Both tokenizers cut the same bytes. Wherever a token of the first and one of
the second end at the same byte, the two are linked, and the tokens between two
such places form a group. How often two ids are linked over a whole corpus says
how well one stands for the other.

Neither tokenizer joins a visible character and a space that follows it. A text
is therefore cut there, and each distinct piece of a block of documents is
tokenized and aligned once. The ends of all distinct pieces form two long
ascending lists. They are merged by merge path: binary searches along diagonals
find where the merge crosses them, which leaves stretches of equal work that
don't depend on each other. A link that a diagonal cuts apart is stitched.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved
from lodgeframe.llm.tokens import blocks

#: Text that is aligned at once, in bytes, and token ends that one stretch of a merge holds.
BLOCK_BYTES = 6 << 20
STRETCH = 1 << 16
ENCODED_AT_ONCE = 20_000

PIECE = re.compile(r" +[^ ]+(?: +\Z)?| +\Z")
# Where other white space stands before a space, that place is no boundary.
BREAK_BEFORE_SPACE = re.compile(r"[^\S ] ")
LONG_PIECE = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")

_PAIRS = "array<struct<first:int,second:int,n:long>>"
# A row for each document and one with the id pairs of its block. `links` are places in that list of pairs.
ALIGNED = f"block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<int>, times array<int>, pairs {_PAIRS}"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def pieces(text: str) -> list[str]:
    """A text that begins with a space, cut before spaces that follow a visible character."""
    return (LONG_PIECE if BREAK_BEFORE_SPACE.search(text) else PIECE).findall(text)


def merge_path(a: np.ndarray, b: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two strictly ascending arrays have in common.

    Merging them takes ``len(a) + len(b)`` steps. Every ``stretch`` steps, a
    binary search finds how many values of ``a`` have been taken by then.
    """
    steps = np.append(np.arange(0, len(a) + len(b), stretch), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        taken = a[middle] <= b[steps[open_] - 1 - middle]
        low[open_], high[open_] = np.where(taken, middle + 1, low[open_]), np.where(taken, high[open_], middle)
    found_a, found_b = [], []
    for i, j, to_i, to_j in zip(low, steps - low, low[1:], (steps - low)[1:]):
        if i and j < len(b) and a[i - 1] == b[j]:  # the step between the two values of a link ended the last stretch
            found_a.append([i - 1])
            found_b.append([j])
        own = b[j:to_j]
        at = np.searchsorted(own, a[i:to_i])
        hit = np.flatnonzero(own[np.minimum(at, len(own) - 1)] == a[i:to_i]) if len(own) else []
        found_a.append(i + np.asarray(hit, np.int64))
        found_b.append(j + at[hit])
    return np.concatenate([*found_a, []]).astype(np.int64), np.concatenate([*found_b, []]).astype(np.int64)


def _byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 for itself, then 256 on for the others."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level and a sentencepiece vocabulary, with the bytes of all their tokens."""

    def __init__(self, byte_level: str, sentence_pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True  # their strings inside texts are plain text
        alphabet = _byte_level_alphabet()
        self.first_bytes = {i: bytes(alphabet.get(c, 0) for c in t) for t, i in self.first.get_vocab(with_added_tokens=False).items()}
        self.second = SentencePieceProcessor(model_file=sentence_pieces)
        named = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = {
            i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(named)
        }
        #: Whether texts can be cut before spaces: no token holds a visible character and a space after it.
        self.separable = not any(re.search("[^▁]▁", p) for p in named)

    def encode(self, parts: list[str]) -> tuple[list[Sequence[int]], list[Sequence[int]], np.ndarray]:
        """Ids of every part by both tokenizers, and whether both give back its bytes. Parts that they don't have no ids."""
        a, b = [], []
        for i in range(0, len(parts), ENCODED_AT_ONCE):
            some = parts[i : i + ENCODED_AT_ONCE]
            a += [e.ids for e in self.first.encode_batch_fast(some, add_special_tokens=False)]
            b += self.second.encode([p[1:] for p in some], num_threads=1)  # it adds the leading space
        whole = np.ones(len(parts), bool)
        of_a, of_b = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        for k, part in enumerate(parts):
            own = part.encode()
            if b"".join(map(of_a, a[k])) != own or b"".join(map(of_b, b[k])) != own:
                whole[k], a[k], b[k] = False, (), ()
        return a, b, whole


_PAIRS_KEPT: dict[tuple[str, str], TokenizerPair] = {}


def tokenizer_pair(*paths: str) -> TokenizerPair:
    """One pair of tokenizers per worker process, kept between tasks."""
    if paths not in _PAIRS_KEPT:
        _PAIRS_KEPT[paths] = TokenizerPair(*paths)
    return _PAIRS_KEPT[paths]


def _flat(ids: list[Sequence[int]], size_of: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one array, how many each part has, and the byte at which each token ends."""
    n = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum()))
    sizes = np.zeros(max(size_of) + 1, np.int64)
    sizes[list(size_of)] = list(map(len, size_of.values()))
    return flat, n, np.cumsum(sizes[flat])


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _repeated(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``begins[k], begins[k] + 1, ...``, ``sizes[k]`` of them, for one k after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(sizes.sum())) + np.repeat(begins - (ends - sizes), sizes)


def aligned_texts(texts: Sequence[str | None], pair: TokenizerPair) -> tuple[dict, list[dict]]:
    """Columns of ``ALIGNED`` for each text, and the id pairs linked in them with their numbers of links."""
    split = [(pieces(" " + t) if pair.separable else [" " + t]) if t else [] for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    numbered = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
    del split
    codes, distinct = numbered.indices.to_numpy(), numbered.dictionary.to_pylist()
    ids_a, ids_b, whole = pair.encode(distinct)
    a, n_a, ends_a = _flat(ids_a, pair.first_bytes)
    b, n_b, ends_b = _flat(ids_b, pair.second_bytes)
    del ids_a, ids_b
    at_a, at_b = merge_path(ends_a, ends_b)
    of_part = np.repeat(np.arange(len(distinct)), n_a)[at_a]  # every part ends with a link, so no group spans two
    n_links = np.bincount(of_part, minlength=len(distinct))
    written_a, written_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
    cuts_a, cuts_b = [0, *(at_a + 1).tolist()], [0, *(at_b + 1).tolist()]
    groups = [",".join(written_a[i:k]) + "|" + ",".join(written_b[j:m]) for i, k, j, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
    links_from = _starts(n_links)
    written = [";".join(groups[i:k]) for i, k in zip(links_from.tolist(), links_from[1:].tolist())]
    del written_a, written_b, groups

    # A text with a part that doesn't come back has no tokens at all.
    owner = np.repeat(np.arange(len(texts)), sizes)
    broken = np.bincount(owner, ~whole[codes], minlength=len(texts)) > 0
    keep = ~broken[owner]
    codes, owner = codes[keep], owner[keep]
    sizes = np.where(broken, 0, sizes)
    from_part = _starts(sizes)

    def total(per_part: np.ndarray) -> list[int]:
        return np.diff(_starts(per_part[codes])[from_part]).tolist()

    linked, pair_of = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
    of_text = np.repeat(owner, n_links[codes])
    held, times = np.unique(of_text * max(len(linked), 1) + pair_of[_repeated(links_from[:-1][codes], n_links[codes])], return_counts=True)
    text, place = np.divmod(held, max(len(linked), 1))
    from_text = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    corpus = np.bincount(place, times, minlength=len(linked)).astype(np.int64)
    listed = codes.tolist()
    hashes = [
        hashlib.sha256(";".join(map(written.__getitem__, listed[i:k])).encode()).hexdigest() if k > i else ""
        for i, k in zip(from_part.tolist(), from_part[1:].tolist())
    ]
    columns = {
        "n_a": total(n_a), "n_b": total(n_b), "n_groups": total(n_links), "n_links": total(n_links), "groups_sha256": hashes,
        "links": pa.ListArray.from_arrays(from_text, place.astype(np.int32)),
        "times": pa.ListArray.from_arrays(from_text, times.astype(np.int32)),
    }
    return columns, [{"first": int(c >> 32), "second": int(c & 0xFFFFFFFF), "n": int(n)} for c, n in zip(linked.tolist(), corpus.tolist())]


def _aligned(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    pair_type = pa.list_(pa.struct([("first", pa.int32()), ("second", pa.int32()), ("n", pa.int64())]))
    kinds = [*[pa.int64()] * 6, pa.string(), *[pa.list_(pa.int32())] * 2, pair_type]
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times", "pairs"]
    schema = pa.schema(list(zip(names, kinds)))
    block = TaskContext.get().partitionId() << 32
    for batch in blocks(batches, most_bytes=BLOCK_BYTES):
        block += 1
        columns, pairs = aligned_texts(batch.column("text").to_pylist(), tokenizer_pair(*paths))
        n = batch.num_rows
        own = {"block": pa.array([block] * n, pa.int64()), "doc_id": batch.column("doc_id"), "pairs": pa.nulls(n, pair_type)} | columns
        yield pa.RecordBatch.from_arrays([pa.array(own[f.name], f.type) if isinstance(own[f.name], list) else own[f.name] for f in schema], schema=schema)
        yield pa.RecordBatch.from_pylist([{"block": block, "pairs": pairs}], schema)


def _counted(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one block with sums over their links."""
    size = pairs.num_rows
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    place = pairs.column("place").to_numpy()
    count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
    links, times = documents.column("links").combine_chunks(), documents.column("times").combine_chunks()
    sizes = links.value_lengths().to_numpy(zero_copy_only=False)
    held, times = links.flatten().to_numpy(), times.flatten().to_numpy()
    of_text = _starts(sizes)
    out = {f: documents.column(f) for f in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    out["n_best"] = pa.array(np.diff(_starts(best[held] * times)[of_text]))
    out["count_sum"] = pa.array(np.diff(_starts(count[held] * times)[of_text]))
    return pa.table(out | {"groups_sha256": documents.column("groups_sha256")})


def link_counts(aligned: DataFrame) -> DataFrame:
    """Links of every id pair in all documents: ``first, second, count, best``.

    ``best`` tells whether no other id of the first tokenizer is linked with
    the second's more often.
    """
    held = aligned.where("pairs IS NOT NULL").select(F.inline("pairs"))
    counts = held.groupBy("first", "second").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("second").agg(F.max("count").alias("_highest"))
    return counts.join(highest, "second").select("first", "second", "count", (F.col("count") == F.col("_highest")).alias("best"))


def token_alignment(documents: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers.

    ``byte_level`` is a file of the tokenizers library (A), ``sentence_pieces``
    one of sentencepiece (B). A space is put before every text. Texts that are
    NULL or empty, or that a tokenizer doesn't give back byte for byte, have no
    tokens: zeros and an empty ``groups_sha256``. Repeated rows and NULL ids
    give a row each; other columns are ignored.

    Columns: doc_id; n_a, n_b: tokens; n_groups: groups between common ends;
    n_links: pairs of tokens that end together; n_best: links whose id pair is
    the B id's most frequent one in all documents, ties included; count_sum:
    those frequencies added up over the links; groups_sha256: hash of the
    groups, written as ``a1,a2|b1;a3|b2,b3``.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Both the counts and the documents' links must come from one cutting into blocks.
    aligned = saved(texts.mapInArrow(lambda batches: _aligned(batches, (byte_level, sentence_pieces)), ALIGNED), "aligned")
    held = aligned.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
    held = held.select("block", "place", "pair.first", "pair.second")
    answers = held.join(link_counts(aligned), ["first", "second"]).select(F.col("block").alias("of_block"), "place", "count", F.col("best").cast("long").alias("best"))
    rows = aligned.where("pairs IS NULL").drop("pairs")
    return rows.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(_counted, COUNTED)
