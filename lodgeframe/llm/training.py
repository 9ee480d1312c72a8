"""Labelled training rows, and the linear model that the scorers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, most_rows: int) -> DataFrame:
    """``text, label`` of at most ``most_rows`` labelled documents for which ``learn`` holds.

    Rows are drawn by a hash of doc_id. Labels other than 0 and 1 are left out.
    """
    usable = labels.where(learn & F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, most_rows / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(most_rows)
    # `most_rows` bounds this side.
    return documents.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def logistic(features: np.ndarray, target: np.ndarray, penalty: float, prior: np.ndarray | float = 0.0, steps: int = 30) -> np.ndarray:
    """Weights, the intercept last, that fit probabilities to ``target`` (0 to 1); Newton's method.

    ``penalty`` draws the weights towards ``prior``, so a feature that never occurs keeps its prior weight.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    towards = np.append(np.broadcast_to(prior, features.shape[1]), 0.0)
    w = towards.copy()
    for _ in range(steps):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * (w - towards))
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return w
