"""Document quality from a conditional random field over lines.

Every line is good or bad. Its features describe its characters and words and
those of the lines beside it, and neighbouring lines tend to have one label.
The forward-backward algorithm gives each line's probability of being good; a
document's quality is their mean, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.shingles import mixed
from lodgeframe.llm.tokens import blocks, return_memory
from lodgeframe.llm.training import logistic, sigmoid

#: Labelled rows that the model is fitted on at most.
TRAINING_ROWS = 8_000

_BYTES = np.arange(256)
_KINDS = [np.isin(_BYTES, list(x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"#$%&*@^~+=<>_/\\", b"!", b"|{}[]")]
_SPACES = np.isin(_BYTES, [9, 11, 12, 13, 32])
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.multiply.accumulate(np.full(1 << 12, 0x5851F42D4C957F2D, np.uint64))


@dataclass(frozen=True)
class Model:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    #: Factors for a line's label (column) after the label before it (row); 0 is bad, 1 good.
    moves: np.ndarray
    #: Slope and intercept from the log-odds of the mean to the document's score.
    scale: np.ndarray


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length in bytes of all lines, and the number of lines of each text (at least one)."""
    data = np.frombuffer(b"".join((t or "").encode() + b"\n" for t in texts), np.uint8)
    breaks = np.flatnonzero(data == 10)
    starts = np.append(0, breaks[:-1] + 1)
    size = breaks - starts  # without the line break
    sizes = np.fromiter((1 + (t.count("\n") if t else 0) for t in texts), np.int64, len(texts))

    seen = ~_SPACES[data] & (data != 10)
    begins = np.flatnonzero(seen & ~np.append(False, seen[:-1]))
    line = np.searchsorted(starts, begins, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    counts = [np.add.reduceat(k[data], starts, dtype=np.int64) for k in _KINDS]
    again = np.zeros(len(starts), np.int64)
    if len(begins):
        within = np.arange(begins[0], len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
        word = np.add.reduceat(np.where(seen, _CODES[data], np.uint64(0))[begins[0] :] * _POWERS[within & 0xFFF], begins - begins[0])
        again = np.bincount(line[1:], (word[1:] == word[:-1]) & (line[1:] == line[:-1]), minlength=len(starts))
    letters, n = np.maximum(size, 1), np.maximum(words, 1)
    upper, digits, marks, symbols, shouts, bars = counts
    own = np.stack([upper / letters * 4, digits / letters * 4, marks / n, symbols / n, shouts / n, bars / n, again / n, np.log1p(words) / 4, np.minimum(size / n / 10, 4)], axis=1)
    edge = np.zeros((1, own.shape[1]))
    first = np.cumsum(sizes) - sizes
    before, after = np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])
    before[first] = after[first + sizes - 1] = 0
    return np.hstack([own, before, after]), size, sizes


def marginals(odds: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of moves between labels.

    ``odds`` are the lines' own log-odds. All texts advance together, line by line.
    """
    good = sigmoid(odds)
    own = np.stack([1 - good, good], axis=1)
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    forward, backward = own.copy(), np.ones_like(own)
    forward[first] /= forward[first].sum(axis=1, keepdims=True)
    for t, n in enumerate(active[1:].tolist(), 1):
        at = first[:n] + t
        x = (forward[at - 1] @ moves) * own[at]
        forward[at] = x / x.sum(axis=1, keepdims=True)
    moved = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        later = own[at] * backward[at]
        x = later @ moves.T
        backward[at - 1] = x / x.sum(axis=1, keepdims=True)
        pair = forward[at - 1][:, :, None] * moves * later[:, None, :]
        moved += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), moved


def document_odds(good: np.ndarray, length: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-odds of the mean of the lines' probabilities, weighted by length."""
    first, weight = np.cumsum(sizes) - sizes, length + 1.0
    mean = np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def fitted(sample: DataFrame) -> Model:
    """The model for a bounded ``sample`` of texts and labels (1: good).

    Labels are known for documents only. All lines of a good one are good. In
    a bad one the lines that look worst are bad, which is decided anew in each
    round with the model of the round before. Without documents of both labels,
    every text gets the share of good ones.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x, length, sizes = line_features(batch.column("text").to_pylist())
            ends = np.append(0, np.cumsum(sizes)).tolist()
            cut = lambda v, kind: pa.array([v[a:b].astype(kind).tobytes() for a, b in zip(ends, ends[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("label"), cut(x, np.float32), cut(length, np.int64)], ["label", "features", "lengths"])

    rows = sample.mapInArrow(describe, "label int, features binary, lengths binary").toPandas()
    label = rows["label"].to_numpy(np.int64)
    if len(set(label.tolist())) < 2:
        n, share = line_features([""])[0].shape[1], (label.sum() + 0.5) / (len(label) + 1)
        return Model(np.zeros(n), np.ones(n), np.zeros(n + 1), np.ones((2, 2)), np.log([1.0, share / (1 - share)]))
    length = np.frombuffer(b"".join(rows["lengths"]), np.int64)
    x = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(length), -1).astype(float)
    sizes = rows["lengths"].str.len().to_numpy(np.int64) // 8
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.clip((x - centre) / spread, -5, 5)

    of = np.repeat(np.arange(len(label)), sizes)
    good = label[of].astype(float)
    for _ in range(4):
        odds = np.hstack([x, np.ones((len(x), 1))]) @ (weights := logistic(x, good, penalty=1.0))
        worst = np.minimum.reduceat(odds, np.cumsum(sizes) - sizes)
        good = np.where(label[of] == 1, 1.0, (odds > 0) & (odds > worst[of])).astype(float)

    # The field's own fit: gradient steps on the labels' likelihood, from the independent model.
    moves, inner = np.zeros((2, 2)), np.diff(of) == 0
    seen = np.bincount((good[:-1] * 2 + good[1:])[inner].astype(int), minlength=4).reshape(2, 2)
    design = np.hstack([x, np.ones((len(x), 1))])
    for _ in range(60):
        p, expected = marginals(design @ weights, sizes, np.exp(moves))
        weights = weights + 2.0 * (design.T @ (good - p) / len(x) - 1e-4 * weights)
        moves = np.clip(moves + 2.0 * (seen - expected) / len(x), -4, 4)
    p, _ = marginals(design @ weights, sizes, np.exp(moves))
    scale = logistic(document_odds(p, length, sizes)[:, None], label.astype(float), penalty=0.01)
    return Model(centre, spread, weights, np.exp(moves), scale)


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``quality``, the probability that the whole text is good; a column of that name is replaced.

    A NULL or empty text is scored as one empty line.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        out = []
        for i in range(0, len(text), 500):
            x, length, sizes = line_features(text.iloc[i : i + 500].tolist())
            x = np.clip((x - model.centre) / model.spread, -5, 5)
            good, _ = marginals(x @ model.weights[:-1] + model.weights[-1], sizes, model.moves)
            out.append(sigmoid(document_odds(good, length, sizes) * model.scale[0] + model.scale[1]))
        return_memory()
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return documents.withColumn("quality", score("text"))
