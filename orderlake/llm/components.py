"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import cut_lineage


def _stars(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``only_larger`` links the neighbours above the node; otherwise those below it,
    and the node itself. The edges keep the same components either way.
    """
    if only_larger:
        near = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = near.join(lowest, "a")
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.select("a", F.col("low").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; the root is the smallest node reachable.

    Alternates the two kinds of stars until nothing changes, which takes a number of
    rounds that grows with the logarithm of the nodes. Edges are deduplicated and
    minima are taken before rows are shuffled, so a node with very many neighbours
    is no large group. Loops are ignored; no edges give no rows.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = cut_lineage(_stars(_stars(edges, True), False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
