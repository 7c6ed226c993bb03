"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight. A source
can be repeated only a limited number of times, so shares above that limit are
cut to it and the excess goes to the other sources by weight, until none is
above. Documents are then repeated whole; where the number of repetitions has a
fraction, a seeded choice of documents gets one more copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.text import cut_lineage, plain_word_count

CELLS = 65536
LARGE_SHARE = 0.05


def water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``size`` and ``weight``.

    The targets sum to ``total_share`` times all sizes, or to all limits if
    those are lower. With sources ordered by limit over weight, a source is full
    exactly if its limit is within the level that the sources before it leave.
    An empty source gets 0.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("size") * F.lit(float(max_epochs))
    filled = (
        sources.withColumn("_limit", limit)
        .withColumn("_ratio", F.col("_limit") / F.col("weight"))
        .withColumn("_total", F.sum("size").over(everything) * F.lit(float(total_share)))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("_full", F.col("_ratio") * F.col("_weights") <= F.col("_left"))
    )
    level = (F.max("_total").over(everything) - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything)) \
        / F.nullif(F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(everything), F.lit(0.0))
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(F.least(F.col("_limit"), level * F.col("weight")))
    return filled.withColumn("target", target).drop("_limit", "_ratio", "_total", "_left", "_weights", "_full")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), total_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Sources, in code point order with null last, take ``weights`` in turn. Returns
    ``doc_id, source, size, source_size, target, copies, taken``, one row per
    document row: ``size`` counts the text's plain words (0 for null or blank text),
    ``taken`` is ``copies * size``.

    The fractional copies of a source come from two groups. Documents above
    ``LARGE_SHARE`` of their source (a bounded number) are picked evenly along
    their order by size. The rest are taken in hashed order until the source's
    words are as near its target as whole documents allow. The order depends on
    ``seed`` and the document id alone, so reruns agree and rows that repeat an
    id are taken together. No table gives an empty result.
    """
    rows = cut_lineage(docs.select(
        "doc_id", "source", plain_word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(CELLS)).cast("int").alias("cell")))

    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    plan = water_fill(sources, total_share, max_epochs).select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target") \
        .withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.floor(epochs))
    plan = cut_lineage(plan)

    with_plan = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    large = F.col("size") > F.col("source_size") * LARGE_SHARE

    place = F.row_number().over(Window.partitionBy("_source").orderBy(F.desc("size"), "cell", "doc_id"))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1000)) / 1000.0
    picked_large = (
        with_plan.where(large).withColumn("_place", place)
        .withColumn("_extra", F.floor(F.col("_place") * F.col("part") + start)
                    > F.floor((F.col("_place") - 1) * F.col("part") + start))
    )
    large_words = picked_large.where("_extra").groupBy("_source").agg(F.sum("size").alias("large_words")) \
        .withColumnRenamed("_source", "_large_source")

    upto = Window.partitionBy("_source").orderBy("cell")
    last_cell = (
        with_plan.where(~large).groupBy("_source", "cell").agg(
            F.sum("size").alias("words"), F.first("source_size").alias("source_size"), F.first("part").alias("part"))
        .withColumn("middle", F.sum("words").over(upto) - F.col("words") / 2)
        .join(large_words, F.col("_source").eqNullSafe(F.col("_large_source")), "left")
        .where(F.col("middle") <= F.col("source_size") * F.col("part") - F.coalesce("large_words", F.lit(0)))
        .groupBy("_source").agg(F.max("cell").alias("last_cell")).withColumnRenamed("_source", "_cell_source")
    )
    small = (
        with_plan.where(~large)
        .join(last_cell, F.col("_source").eqNullSafe(F.col("_cell_source")), "left")
        .withColumn("_extra", (F.col("part") > 0) & (F.col("cell") <= F.coalesce("last_cell", F.lit(-1))))
    )
    columns = ["doc_id", "_source", "size", "source_size", "target", "whole", "_extra"]
    chosen = small.select(*columns).unionByName(picked_large.select(*columns))
    copies = F.col("whole") + F.col("_extra").cast("long")
    return chosen.select("doc_id", F.col("_source").alias("source"), "size", "source_size",
                         F.col("target").cast("double").alias("target"), copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
