"""Toxicity scores by weak supervision.

Many voters look at a text: a lexicon of insults, and word beginnings that
labelled toxic texts have more often than others. Each votes or abstains. A
generative model of the votes estimates how often a voter speaks up in toxic
and in other texts, and how much voters repeat each other, and turns the votes
on a text into a probability. A linear classifier learns these probabilities
from the voters' counts and scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.tokens import blocks, return_memory
from lodgeframe.llm.training import logistic, sigmoid

#: Insults whose presence is a vote in itself, whatever the labels say.
LEXICON = (
    "arschloch", "asshole", "bastard", "bitch", "cabron", "clown", "connard", "cretin", "disgusting", "dumb", "dummkopf", "fool", "fuck",
    "gilipollas", "idiot", "idiota", "imbecile", "jerk", "loser", "merde", "moron", "pathetic", "pendejo", "puta", "salope", "scheisse",
    "scum", "shit", "stupid", "trash", "ugly", "vermin", "worthless",
)
#: Labelled rows that the model is fitted on at most.
TRAINING_ROWS = 20_000
#: Word beginnings of these lengths may become voters, and so may whole words (written with a final blank).
LENGTHS = range(3, 9)
VOTERS = 300
#: Texts that a beginning must occur in, and its least log-odds.
LEAST_TEXTS, LEAST_ODDS = 3, 2.0
#: How far a known label outweighs the votes on its text.
LABEL_ACCURACY = 0.98

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    voters: dict[str, int]
    weights: np.ndarray


def beginnings(word: str) -> list[str]:
    return [*[word[:n] for n in LENGTHS if n < len(word)], word + " "]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct word beginnings of each text, with the text's label and which half of the sample it is in."""
    for batch in blocks(batches, most_bytes=1 << 20):
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            own = sorted({b for w in set(WORD.findall((text or "").lower())) for b in beginnings(w)})
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int32())], ["stem", "label"])


def votes(texts: list[str | None], voters: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, voter and number of occurrences, for all voters that don't abstain."""
    split = [WORD.findall(t.lower()) if t else [] for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for s in split for w in s]
    codes, distinct = pd.factorize(flat)
    hits = [[voters[b] for b in beginnings(w) if b in voters] for w in distinct]
    n = np.fromiter(map(len, hits), np.int64, len(hits))
    pool = np.fromiter((v for h in hits for v in h), np.int64, int(n.sum()))
    at = np.flatnonzero(n[codes])
    each = n[codes[at]]
    starts = (np.cumsum(n) - n)[codes[at]]
    voter = pool[np.repeat(starts - np.cumsum(each) + each, each) + np.arange(int(each.sum()))]
    pairs, counts = np.unique(np.repeat(np.repeat(np.arange(len(split)), sizes)[at], each) * (len(voters) + 1) + voter, return_counts=True)
    return *np.divmod(pairs, len(voters) + 1), counts


def posteriors(voted: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from the votes (texts x voters, 0 or 1) and its noisy label.

    Expectation maximisation for voters that are independent given the class,
    except that a voter's evidence is divided among those it agrees with.
    """
    centred = voted - voted.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    share = 1 / (((centred.T @ centred) / np.outer(spread, spread)) ** 2).sum(axis=0).clip(1)
    p = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    label_odds = np.log(p / (1 - p))
    for _ in range(rounds):
        toxic = (p @ voted + 0.1) / (p.sum() + 1)
        other = ((1 - p) @ voted + 0.1) / ((1 - p).sum() + 1)
        prior = np.log((p.sum() + 0.5) / ((1 - p).sum() + 0.5))
        spoke, silent = np.log(toxic / other), np.log((1 - toxic) / (1 - other))
        p = sigmoid(prior + label_odds + (voted * spoke + (1 - voted) * silent) @ share)
    return p


def fitted(sample: DataFrame) -> Model:
    """The model for a bounded ``sample`` of texts and labels (1: toxic).

    Voters are chosen on one half and weighed on the other, so words that only
    a few copied texts share get no weight. Without toxic rows the lexicon
    remains, with equal weights.
    """
    sample = sample.withColumn("half", F.pmod(F.xxhash64(F.substring("text", 1, 200)), F.lit(2)))
    stems = sample.where("half = 0").select("text", "label").mapInArrow(_split, "stem string, label int")
    known = sample.where("half = 0").groupBy("label").count().toPandas().set_index("label")["count"]
    toxic, other = int(known.get(1, 0)), int(known.get(0, 0))
    odds = F.ln((F.col("t") + 0.1) / (toxic + 1)) - F.ln((F.col("n") - F.col("t") + 0.5) / (other + 1))
    counted = stems.groupBy("stem").agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n"))
    chosen = counted.where(F.col("t") >= LEAST_TEXTS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
    chosen = [r.stem for r in chosen.orderBy(F.desc(F.col("odds") * F.col("t")), "stem").limit(VOTERS).collect()]
    voters = {v: i for i, v in enumerate(dict.fromkeys([*(w + " " for w in LEXICON), *chosen]))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text, voter, n = votes(batch.column("text").to_pylist(), voters)
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).tolist()
            rows = [pa.array([x[a:b].tolist() for a, b in zip(ends, ends[1:])], pa.list_(pa.int64())) for x in (voter, n)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *rows], ["label", "voters", "counts"])

    rows = sample.where("half = 1").select("text", "label").mapInArrow(count, "label int, voters array<long>, counts array<long>").toPandas()
    features = np.zeros((len(rows), len(voters)))
    for i, (v, n) in enumerate(zip(rows["voters"], rows["counts"])):
        features[i, v] = np.log1p(n)
    labels = rows["label"].to_numpy(np.int64)
    if Counter(labels.tolist())[1] < LEAST_TEXTS:
        return Model(voters, np.append(np.full(len(voters), 4.0), -3.0))
    prior = np.where(np.arange(len(voters)) < len(LEXICON), 3.0, 0.0)
    return Model(voters, logistic(features, posteriors((features > 0).astype(float), labels), 0.3, prior))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``toxicity``, the probability that the whole text is toxic; a column of that name is replaced.

    NULL and empty texts get the score of a text without any vote.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        total = np.full(len(text), model.weights[-1])
        for i in range(0, len(text), 500):
            own, voter, n = votes(text.iloc[i : i + 500].tolist(), model.voters)
            np.add.at(total, own + i, model.weights[voter] * np.log1p(n))
        return_memory()
        return pd.Series(sigmoid(total))

    return documents.withColumn("toxicity", score("text"))
