"""Nearest vectors by cosine, as a join of matrix blocks.

Vectors are scaled to 8-bit integers. A tile of queries and candidates is one
integer matrix product, and the rounding errors, known for every vector, bound
how far each product is from the cosine. Only candidates that may still be
among the nearest are computed anew from the original vectors, in double
precision. The nearest of all tiles are merged per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved

QUERIES_PER_BLOCK = 1024
ROWS_PER_BLOCK = 8192
#: Covers the rounding of the bounds themselves, which are computed in floating point.
SLACK = 1e-6


def quantized(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of length 1 as 8-bit integers (held as floats, whose products are exact), their scales, and the length of what rounding took."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines row by row in double precision; equal rows give equal results wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` to each query: query id, id, cosine."""
    q, q_scale, q_lost = quantized(queries)
    v, v_scale, v_lost = quantized(vectors)
    for start in range(0, len(q), 128):
        own = slice(start, start + 128)
        near = (q[own] @ v.T).astype(np.float64) * q_scale[own, None] * v_scale
        error = q_lost[own, None] + v_lost + q_lost[own, None] * v_lost + SLACK
        low, high = near - error, near + error
        itself = query_ids[own, None] == ids
        low[itself] = high[itself] = -np.inf
        floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        for i, (bound, top) in enumerate(zip(floor, high)):
            at = np.flatnonzero((top >= bound) & (top > -np.inf))
            exact = np.concatenate([cosines(queries[start + i][None], vectors[at[j : j + 4096]]) for j in range(0, len(at), 4096)] or [[]])
            for score, other in heapq.nsmallest(k, zip(-exact, ids[at].tolist())):
                yield int(query_ids[start + i]), other, float(-score)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows nearest to every row that ``is_query`` selects, by cosine.

    A row is never its own neighbour, and equal cosines go to the smaller id.
    Rows without an id, or whose vector is NULL, zero or not finite, take no
    part. Of rows that repeat an id and a vector, one takes part. Vectors must
    have one length; a query with fewer than ``k`` candidates gets them all.

    Columns: query_id, rank (from 1), id, score.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = saved(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id", "vector"]), "vectors")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("q")).first()
    across, down = -(-counts.n // ROWS_PER_BLOCK) or 1, -(-counts.q // QUERIES_PER_BLOCK) or 1

    # Every block of queries meets every block of candidates; neither grows with the data.
    tile = lambda own, n: F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n)).cast("int")
    queries = rows.where("query").select("id", "vector", tile(1, down).alias("down"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"))
    others = rows.select("id", "vector", tile(2, across).alias("across"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"))

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            a, b = (np.array(t.column("vector").combine_chunks().flatten()).reshape(len(t), -1) for t in (left, right))
            found = list(nearest_in_tile(left.column("id").to_numpy(), a, right.column("id").to_numpy(), b, k))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    near = queries.groupBy("across", "down").cogroup(others.groupBy("across", "down")).applyInArrow(join, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
