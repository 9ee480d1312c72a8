"""Language identification with a sparse linear model over character n-grams.

A text's features are the relative frequencies of its n-grams, weighted by how
few documents hold them (TF-IDF). Follow-the-regularised-leader fits a
multinomial logistic regression row by row with an elastic-net penalty, which
leaves weights at zero unless they help. Rows it hasn't learned from then set a
temperature, so that a score of 0.9 is right nine times out of ten.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved
from lodgeframe.llm.tokens import blocks

#: Rows of each language that the model is fitted on, at most. They are drawn by a hash of doc_id.
ROWS_PER_LANGUAGE = 2_000
#: Languages that the model can tell apart, the most frequent ones.
MOST_LANGUAGES = 200
#: One row in this many sets the temperature instead.
CALIBRATED = 5
PASSES = 3

#: N-grams of up to this many characters are hashed into 2 ** FEATURE_BITS features.
LONGEST = 3
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
CHARACTERS_AT_ONCE = 1 << 20

# Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.05, 0.01
#: Brings relative frequencies to the size of ordinary features.
SCALE = 20.0

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Features of all n-grams in the lower-case text, with a space for whatever is no letter."""
    clean = " " + NOT_LETTERS.sub(" ", text.lower()) + " "
    for start in range(0, len(clean), CHARACTERS_AT_ONCE):
        part = clean[start : start + CHARACTERS_AT_ONCE + LONGEST - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        mixed = np.zeros(len(codes), np.uint32)
        for n in range(LONGEST):
            begins = min(CHARACTERS_AT_ONCE, len(codes) - n)
            mixed = mixed[:begins] * np.uint32(0x01000193) + codes[n : n + begins] + np.uint32(n + 1)
            yield (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each feature, and how many texts there are as feature -1."""
    total, rows = np.zeros(FEATURES, np.int64), 0
    for batch in blocks(batches):
        for text in batch.column("text").to_pylist():
            seen = np.zeros(FEATURES, bool)
            for features in ngrams(text):
                seen[features] = True
            total += seen
            rows += 1
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"feature": np.append(held, -1).astype(np.int32), "n": np.append(total[held], rows)})


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Weight of every feature, from all texts; 2 ** FEATURE_BITS rows reach the driver."""
    counts = np.zeros(FEATURES + 1)
    for row in texts.mapInArrow(_holding, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        counts[row["feature"]] = row["n"]
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text and their shares, as packed arrays."""
    for batch in blocks(batches):
        features, shares = [], []
        for text in batch.column("text").to_pylist():
            times = sum(np.bincount(f, minlength=FEATURES) for f in ngrams(text))
            own = np.flatnonzero(times)
            features.append(own.astype(np.int32).tobytes())
            shares.append((times[own] / times.sum()).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(features), pa.array(shares)], ["lang", "place", "features", "shares"])


class FollowTheLeader:
    """Multinomial logistic regression that learns from one sparse row at a time (FTRL-Proximal)."""

    def __init__(self, classes: int):
        self.pull = np.zeros((FEATURES, classes))  # gradients so far, less what the weights already made up for
        self.squares = np.zeros((FEATURES, classes))

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, rate = self.pull[rows], (BETA + np.sqrt(self.squares[rows])) / ALPHA
        return np.where(np.abs(pull) > L1, (np.sign(pull) * L1 - pull) / (rate + L2), 0.0)

    def learn(self, features: np.ndarray, values: np.ndarray, target: int) -> None:
        weights = self.weights(features)
        error = softmax(values @ weights)
        error[target] -= 1
        gradient = np.outer(values, error)
        squares = self.squares[features]
        grown = squares + gradient**2
        self.pull[features] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / ALPHA * weights
        self.squares[features] = grown


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the scores that fits the true classes best; 1 without any rows.

    One row more than those tried is taken to be wrong, so rows that are all
    right don't make the model certain.
    """
    if not len(targets):
        return 1.0
    wrong = 1 / (len(targets) + 2)
    wanted = np.full(scores.shape, wrong / max(scores.shape[1] - 1, 1))
    wanted[np.arange(len(targets)), targets] = 1 - wrong

    def loss(log_t: float) -> float:
        return -(wanted * np.log(softmax(scores / math.exp(log_t)) + 1e-300)).sum()

    low, high = math.log(0.05), math.log(20)
    for _ in range(40):  # the loss has one lowest point
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return math.exp((low + high) / 2)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds for each feature what an occurrence adds to each language's score."""

    languages: list[str]
    table: np.ndarray

    def scores(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for features in ngrams(text):
            total += self.table[features].sum(axis=0, dtype=np.float64)
            n += len(features)
        return total / n


def fitted(documents: DataFrame, learn: Column) -> LanguageModel:
    """A model of the values of ``lang`` among the documents for which ``learn`` holds.

    N-gram weights come from all of these documents. Rows without a text or a
    language teach nothing; without any others the model knows no language.
    """
    usable = documents.where(learn).where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    rarity = inverse_frequencies(usable.select("text"))
    known = usable.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.broadcast(known.orderBy(F.desc("_rows"), "_lang").limit(MOST_LANGUAGES))  # so texts aren't shuffled by language
    place = F.xxhash64("doc_id", F.lit("language"))
    share = F.pmod(place, F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = usable.join(known, F.col("lang") == F.col("_lang")).where(share * F.col("_rows") < ROWS_PER_LANGUAGE)
    rows = saved(drawn.select("lang", "text", place.alias("place")).mapInArrow(_frequencies, "lang string, place long, features binary, shares binary"), "language-rows")
    languages = [r["lang"] for r in rows.select("lang").distinct().orderBy("lang").collect()]
    number = {lang: i for i, lang in enumerate(languages)}
    model = FollowTheLeader(len(languages))

    def examples(chosen: Column) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        for r in rows.where(chosen).orderBy("place").toLocalIterator():  # the driver holds one partition of rows at a time
            features = np.frombuffer(r["features"], np.int32)
            yield features, SCALE * rarity[features] * np.frombuffer(r["shares"], np.float32), number[r["lang"]]

    kept = F.pmod(F.shiftright("place", 20), F.lit(CALIBRATED)) == 0
    for _ in range(PASSES):
        for features, values, target in examples(~kept):
            model.learn(features, values, target)
    weights = model.weights()
    tried = [(values @ weights[features], target) for features, values, target in examples(kept)]
    divisor = temperature(np.array([s for s, _ in tried]), np.array([t for _, t in tried], int))
    return LanguageModel(languages, (SCALE / divisor * rarity[:, None] * weights).astype(np.float32))


def _predicted(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, sure = [], []
            for text, letters in zip(batch.column("text").to_pylist(), batch.column("letters").to_pylist()):
                if not letters or not model.languages:
                    found.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                chances = softmax(model.scores(text))
                found.append(model.languages[int(chances.argmax())])
                sure.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(sure, pa.float64())], ["doc_id", "lang_pred", "score"])

    return predict


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every document and its probability: ``doc_id, lang_pred, score``.

    A text that is NULL or has no letter is ``und`` with a score of 0, and so
    is every text if the model knows no language. Repeated rows and NULL ids
    give a row each; other columns are ignored.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters.alias("letters"))
    return texts.mapInArrow(_predicted(model), "doc_id long, lang_pred string, score double")
