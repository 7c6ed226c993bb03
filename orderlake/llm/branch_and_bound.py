"""Exact search for the largest integer inner products, one block of dimensions after another.

Vectors lie in tiles of one column per dimension. For each query a tile's products are
summed over a few dimensions at a time. What the remaining dimensions can still add or
take away is bounded by the lengths of the vectors' remaining parts. A candidate whose
upper bound is below the k-th best lower bound is dropped at once, so later dimensions are
read for ever fewer candidates; the sums of those left at the end are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import new_work_dir

BYTES_PER_TILE = 4_000_000
DIMENSIONS_AT_ONCE = 16
QUERIES_AT_ONCE = 64
LONGEST = 2.0**31  # of two such vectors, the product still fits a long


def _finite(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def in_tiles(rows: DataFrame, scale: int) -> DataFrame:
    """``ids, columns``: the usable vectors of ``rows``, scaled, rounded down and packed.

    ``ids`` and ``columns`` are the bytes of an int64 vector and of an int32 matrix with a row for each dimension.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def tile(dims: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*waiting.pop(dims)))
            values = [pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors.T)]
            return pa.RecordBatch.from_arrays(values, ["ids", "columns"])

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for dims in np.unique(lengths).tolist():
                most = max(1, BYTES_PER_TILE // (4 * dims))
                chosen = np.flatnonzero(lengths == dims)
                for at in range(0, len(chosen), most):
                    some = chosen[at:at + most]
                    scaled = np.floor(scale * values[starts[some, None] + np.arange(dims)])
                    if len(some) and np.linalg.norm(scaled, axis=1).max() >= LONGEST:
                        raise ValueError(f"a vector is longer than {LONGEST / scale:.0f}")
                    waiting.setdefault(dims, []).append((ids[some], scaled.astype(np.int32)))
                    if sum(len(x) for x, _ in waiting[dims]) >= most:
                        yield tile(dims)
        for dims in list(waiting):
            yield tile(dims)

    vector = F.col("embedding").cast("array<double>")
    usable = rows.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & _finite(F.col("vector")))
    return usable.distinct().mapInArrow(packed, "ids binary, columns binary")


def _lengths_from(columns: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the length of every vector's part from there on; then zeros."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), DIMENSIONS_AT_ONCE), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(columns.shape[1])]))


def search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int,
                best: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Merge the tile's best candidates of each query into ``best``, its highest scores and their ids so far.

    ``queries`` and ``columns`` have a row for each dimension.
    """
    # Doubles are exact while no partial sum reaches 2^53; beyond, sums are taken in integers.
    number = np.float64 if np.linalg.norm(queries.astype(float), axis=0).max() * \
        np.linalg.norm(columns.astype(float), axis=0).max() < 2.0**52 else np.int64
    # The dimensions with the largest values come first, so the rest can change little.
    order = np.argsort(-np.square(columns.astype(float)).sum(axis=1), kind="stable")
    columns, queries = columns[order].astype(number), queries[order].astype(number)
    # Rounding must never make a bound too tight.
    rest, query_rest = (_lengths_from(x.astype(float)) * (1 + 1e-9) for x in (columns, queries))
    blocks = [slice(at, at + DIMENSIONS_AT_ONCE) for at in range(0, len(columns), DIMENSIONS_AT_ONCE)]
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        some = queries[:, at:at + QUERIES_AT_ONCE]
        begun = some[blocks[0]].T @ columns[blocks[0]]
        for i, sums in enumerate(begun, at):
            scores, found = best[i]
            left = np.flatnonzero(ids != query_ids[i])
            sums = sums[left]
            for done, block in enumerate(blocks, 1):
                slack = query_rest[done, i] * rest[done, left]
                floor = scores[-1] if len(scores) == k else -np.inf
                if len(left) > k:
                    floor = max(floor, np.partition(sums - slack, len(left) - k)[len(left) - k])
                stays = sums + slack >= floor
                left, sums = left[stays], sums[stays]
                if done < len(blocks) and len(left):
                    sums = sums + queries[blocks[done], i] @ columns[blocks[done]][:, left]
            scores, found = np.append(scores, sums.astype(np.int64)), np.append(found, ids[left])
            top = np.lexsort((found, -scores))[:k]
            best[i] = scores[top], found[top]


def largest_products(queries: DataFrame, rows: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` rows with the largest integer inner product.

    Both tables have ``vec_id, embedding``; other columns are ignored. Each component ``x``
    counts as ``floor(scale * x)``. Equal scores rank by smaller ``vec_id``. A row with the
    query's own id is no candidate. Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do rows without an id; vectors are compared only with those
    of as many dimensions. With fewer candidates than ``k``, all are returned. Identical
    rows count once. Vectors longer than 2^31 after scaling fail the job.

    Every tile of queries meets every tile of rows, since each query is asked of the whole
    table. Only packed tiles are paired, never rows, and nothing is copied to disk for it.
    """
    spark = rows.sparkSession
    tiles = []
    for name, df in (("queries", queries), ("rows", rows)):
        path = f"{new_work_dir(spark, 'largest-products')}/{name}"
        in_tiles(df, scale).write.parquet(path)
        tiles.append(spark.read.schema("ids binary, columns binary").parquet(path))
    asked, stored = tiles
    asked = asked.select(F.col("ids").alias("query_ids"), F.col("columns").alias("queries"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}
        matrix = lambda value, n: np.frombuffer(value, np.int32).reshape(-1, n)
        for batch in batches:
            for query_ids, queries, ids, columns in zip(*(c.to_pylist() for c in batch.columns)):
                wanted, there = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                asked, stored = matrix(queries, len(wanted)), matrix(columns, len(there))
                if len(asked) == len(stored):
                    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
                    search_tile(wanted, asked, there, stored, k, best.setdefault(query_ids, [nothing] * len(wanted)))
        for query_ids, found in best.items():
            sizes = [len(scores) for scores, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.frombuffer(query_ids, np.int64), sizes)),
                 *(pa.array(np.concatenate(x)) for x in list(zip(*found))[::-1])], ["query_id", "vec_id", "score"])

    pairs = asked.crossJoin(stored).select("query_ids", "queries", "ids", "columns")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.mapInArrow(searched, "query_id long, vec_id long, score long") \
        .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
