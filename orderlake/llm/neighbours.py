"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt over a grid of tiles. In a tile, products of int8
codes give every inner product up to a known quantisation error. Only candidates
whose upper bound reaches the k-th best lower bound can be among the k nearest;
their products are computed anew from the original vectors, and the tiles' results
are merged by one heap per query. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_TILE = 2048
ROWS_PER_TILE = 16384
QUERIES_AT_ONCE = 128


def _usable(vector: Column) -> Column:
    """Holds for vectors with a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scales, and the norms of what they stand for and of what they miss."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    codes = np.rint(x / scale).astype(np.int8)
    coded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(coded, axis=1), np.linalg.norm(x - coded, axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` candidates with the largest inner product for each query: query, candidate, product."""
    codes, scales, norms, missed = _quantised(rows)
    # Products of int8 codes are sums of integers below 2^24 for up to 1,000 dimensions: exact in float32.
    codes = codes.T.astype(np.float32 if rows.shape[1] <= 1000 else np.float64)
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at:at + QUERIES_AT_ONCE]
        q_codes, q_scales, q_norms, q_missed = _quantised(some)
        about = (q_codes.astype(codes.dtype) @ codes) * q_scales[:, None] * scales
        bound = q_missed[:, None] * (norms + missed) + q_norms[:, None] * missed
        bound += 1e-9 * (q_norms + q_missed)[:, None] * (norms + missed)  # rounding of the floats themselves
        for i, query in enumerate(some):
            query_id = query_ids[at + i]
            low = np.where(ids == query_id, -np.inf, about[i] - bound[i])
            least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
            left = np.flatnonzero((about[i] + bound[i] >= least) & (ids != query_id))
            exact = (rows[left] * query).sum(axis=1)
            for j in np.lexsort((ids[left], -exact))[:k]:
                yield query_id, ids[left[j]], exact[j]


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` rows of largest inner product.

    Both tables have ``vec_id, embedding``; other columns are ignored. Products are
    taken in double precision over the original vectors; equal ones rank by smaller
    ``vec_id``. A row with the query's own id is no candidate. Vectors that are null,
    zero, or hold a null or non-finite component take no part, and vectors are compared
    only with those of as many dimensions. With fewer candidates than ``k``, all are
    returned. Identical rows count once.
    """
    def prepared(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))) \
            .distinct().withColumn("dims", F.size("vector"))

    queries, rows = prepared(queries), prepared(rows)
    across = max(1, -(-queries.count() // QUERIES_PER_TILE))
    down = max(1, -(-rows.count() // ROWS_PER_TILE))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("x", place(across)).withColumn("y", every(down))
    right = rows.withColumn("y", place(down)).withColumn("x", every(across))

    def tile(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        found = nearest_in_tile(q.vec_id.to_numpy(), np.stack(q.vector), r.vec_id.to_numpy(), np.stack(r.vector), k) \
            if len(q) and len(r) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query_id, vec_id, score in zip(*(c.to_pylist() for c in batch.columns)):
                heap = heaps.setdefault(query_id, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
        found = [(q, rank, -minus_id, score) for q, heap in heaps.items()
                 for rank, (score, minus_id) in enumerate(sorted(heap, reverse=True), 1)]
        columns = zip(*found) if found else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
            ["query_id", "rank", "vec_id", "score"])

    grid = ["dims", "x", "y"]
    return (
        left.groupBy(*grid).cogroup(right.groupBy(*grid))
        .applyInPandas(tile, "query_id long, vec_id long, score double")
        .repartition("query_id").mapInArrow(merged, "query_id long, rank int, vec_id long, score double")
    )
