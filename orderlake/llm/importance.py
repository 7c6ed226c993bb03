"""Importance resampling: draw documents as if they came from a target distribution.

A document's features are its runs of one and two words, hashed into buckets. How much
more frequent a bucket is in the target than in the documents, as a logarithm, is its
gain; a document weighs the mean gain of its features. Adding Gumbel noise to the
weights and taking the highest scores draws without replacement, each document with a
chance that follows its weight.

The highest scores are found by parallel sorting with regular sampling. Each partition
sorts its rows, equally spaced rows of these runs give splitters, rows move to the segment
between two splitters and are sorted there, and the sizes of the segments before it turn
a row's place in its segment into its rank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.text import cut_lineage

# The bytes of ASCII digits and letters in lower case, and of all characters beyond ASCII.
FOLDED_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MOST_SEGMENTS = 500
POSITION_BITS = 33  # monotonically_increasing_id has the place within the partition in its low bits
LAST_ID = 2**63 - 1


def feature_buckets(text: bytes, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 ``text``, and the bucket of each run of up to ``longest`` words."""
    words = FOLDED_WORD.findall(text.lower())  # folds A-Z only
    following = [b" " + w for w in words]
    hashes = [list(map(crc32, words))]
    for n in range(1, min(longest, len(words))):
        hashes.append(list(map(crc32, following[n:], hashes[-1])))  # goes on from the shorter run's CRC
    return len(words), np.fromiter(chain(*hashes), np.int64, sum(map(len, hashes))) % buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts(text)`` fall into each bucket. One number per bucket reaches the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                totals += np.bincount(feature_buckets(text, buckets, longest)[1], minlength=buckets)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select(F.col("text").cast("string")).mapInArrow(counted, "bucket long, n long") \
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much likelier each bucket is in the target, smoothed by one, rounded down."""
    buckets = len(documents)
    ratio = (target + 1.0) * (documents.sum() + float(buckets)) / ((documents + 1.0) * (target.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs(doc_id, text)``."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch.column(1)):
                n_words, found = feature_buckets(text, len(gains), longest)
                rows.append((n_words, len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
            numbers = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long")


def segments_of(scores: np.ndarray, ids: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """How many ``splitters(-score, id)``, in order, are at or before each row."""
    low, high = (np.searchsorted(splitters[:, 0], -scores, side) for side in ("left", "right"))
    out = low.astype(np.int64)
    for start, end in set(zip(low[low < high].tolist(), high[low < high].tolist())):
        tied = (low == start) & (high == end)
        out[tied] += np.searchsorted(splitters[start:end, 1], ids[tied], "right")
    return out


def rank_highest(rows: DataFrame, n: int, total: int, segments: int | None = None) -> DataFrame:
    """``rows(doc_id, score, ...)`` with ``rank`` 1 to ``n`` by falling score, then ``doc_id``; null for all others.

    ``total`` is the number of rows. There are as many ``segments`` as shuffle partitions, 500 at most, and
    none gets more than about twice its share of the rows. At most the square of their number of sampled
    rows reaches the driver. ``rows`` is read several times and must be stored.
    """
    segments = segments or min(MOST_SEGMENTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    known_id = F.coalesce("doc_id", F.lit(LAST_ID))
    order = [F.desc("score"), known_id, *(F.col(c) for c in rows.columns if c not in ("doc_id", "score"))]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**POSITION_BITS - 1))
    apart = total // segments**2 + 1
    samples = rows.coalesce(segments).sortWithinPartitions(*order).withColumn("_place", place) \
        .where(F.col("_place") % apart == apart // 2).select((-F.col("score")).alias("key"), known_id.alias("id"))
    sampled = np.array([tuple(r) for r in samples.collect()], np.int64).reshape(-1, 2)
    sampled = sampled[np.lexsort((sampled[:, 1], sampled[:, 0]))]
    splitters = sampled[[len(sampled) * i // segments for i in range(1, segments)]] if len(sampled) else sampled

    @F.pandas_udf("long")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(segments_of(score.to_numpy(), doc_id.to_numpy(), splitters))

    dealt = rows.withColumn("_segment", segment("score", known_id))
    sizes = np.zeros(segments, np.int64)
    for row in dealt.groupBy("_segment").count().collect():
        sizes[row["_segment"]] = row["count"]
    before = np.cumsum(sizes) - sizes
    needed = int((before < n).sum())  # later segments have no rank to give and stay where they are
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    first = F.element_at(F.array(*[F.lit(int(b)) for b in before]), F.col("_segment").cast("int") + 1)
    ranked = dealt.where(F.col("_segment") < needed).withColumn("rank", (first + within).cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return ranked.unionByName(dealt.where(F.col("_segment") >= needed).withColumn("rank", F.lit(None).cast("long"))) \
        .drop("_segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = 10_000, longest: int = 2) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs(doc_id, text)``.

    ``rank`` counts the drawn documents from 1: ``percent`` of those with ``least_words`` or more, rounded
    down, by falling ``score``, then ``doc_id``; it is null for all others. ``target(text)`` shows what the
    drawn documents should resemble. Ids are whole numbers. The noise depends on ``seed`` and ``doc_id`` only,
    so a rerun draws the same documents; rows that share an id and a text follow each other.

    A null text is empty. A text without words has no features and weight 0. A null id ranks
    last among equal scores. An empty ``docs`` gives no rows; with an empty ``target`` every
    bucket's target count is 0. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = cut_lineage(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise))
    long_enough = F.col("n_words") >= least_words
    total = scored.where(long_enough).count()
    ranked = rank_highest(scored.where(long_enough), percent * total // 100, total)
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).drop("n_words")
