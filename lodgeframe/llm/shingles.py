"""Hashes of words and of word sequences, the same in every process."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose results look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], edges: str = "") -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the number of words of each text.

    Words are runs of visible characters in lower case. Characters of ``edges``
    are removed from both ends, unless nothing would be left.
    """
    split = [t.lower().split() if t else [] for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for s in split for w in s]
    codes, distinct = pd.factorize(flat)
    if edges:
        distinct[:] = [w.strip(edges) or w for w in distinct]
    return pd.util.hash_array(distinct, categorize=False)[codes] if len(codes) else np.empty(0, np.uint64), sizes


def windows(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """For every position, a hash of the words at ``offsets`` from it; positions near the end are left out."""
    n = len(hashes) - offsets[-1]
    total = np.zeros(max(n, 0), np.uint64)
    for o in offsets:
        total = (total + hashes[o : o + len(total)]) * ODD
    return mixed(total)


def text_key(text: str = "text") -> Column:
    """A 128-bit digest; NULL and empty texts have the same."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
