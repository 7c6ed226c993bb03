"""Benchmark passages inside training documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document can
contain a window only if it contains the window's rarest word, so that one word
is the prefix to join on: frequent words never take part. A match gives the only
place where the window could lie; bounds on length and position discard places
that do not fit, and the exact words decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.text import alphanumeric_words, cut_lineage, fold_ascii, text_hash

BROADCAST_BYTES = 32_000_000


def _in_parts(table: DataFrame, bytes_per_row) -> list[DataFrame]:
    """``table`` as parts that are each small enough to send to every executor."""
    size = table.agg(F.sum(bytes_per_row).alias("bytes")).first()["bytes"] or 0
    parts = int(size // BROADCAST_BYTES) + 1
    if parts == 1:
        return [table]
    # Hashed parts differ in size; half as much again leaves room for that.
    parts = parts * 3 // 2 + 1
    return [table.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == i) for i in range(parts)]


def _document_words(docs: DataFrame) -> DataFrame:
    """One row per word of each document, next to the word list it comes from."""
    lists = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                        alphanumeric_words(F.col("text")).alias("words"))
    return lists.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("place", "word")) \
        .withColumn("word", F.lower("word"))


def benchmark_windows(benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The distinct windows of ``benchmark(item_id, text)``: ``window, n, item_ids``.

    An item shorter than ``width`` words is one window; an item without words or
    with a null text has none. ``window`` holds the words joined by blanks.
    """
    words = benchmark.select("item_id", alphanumeric_words(fold_ascii(F.col("text"))).alias("words")) \
        .where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("start")) \
        .select("item_id", F.slice("words", F.col("start"), width).alias("list")) \
        .groupBy(F.array_join("list", " ").alias("window")) \
        .agg(F.size(F.first("list")).alias("n"), F.collect_set("item_id").alias("item_ids"))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur in documents: ``doc_id, text_hash, start, n, window``.

    ``start`` counts words from 0. Rows that repeat a document give one set of hits.
    """
    # Keys in full lower case, which joins a superset; the exact words decide below.
    spelled = windows.select("window", "n", F.posexplode(F.split("window", " ")).alias("offset", "word")) \
        .withColumn("word", F.lower("word"))
    vocabulary = spelled.groupBy("word").agg(F.min("window").alias("window"))
    counts = reduce(DataFrame.unionByName, [
        _document_words(docs).select("word").join(F.broadcast(part.select("word")), "word").groupBy("word").count()
        for part in _in_parts(vocabulary, F.length("word") + 32)])
    rarest_first = Window.partitionBy("window").orderBy(F.col("count"), "word", "offset")
    # A word that no document holds rules its window out.
    prefixes = cut_lineage(
        spelled.join(counts, "word", "left").withColumn("rank", F.row_number().over(rarest_first))
        .where("rank = 1 AND count IS NOT NULL").select("word", "offset", "n", "window"))

    found = []
    for part in _in_parts(prefixes, F.length("window") + 64):
        start = F.col("place") - F.col("offset")
        fits = (start >= 0) & (start + F.col("n") <= F.size("words"))
        held = fold_ascii(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n")), " "))
        found.append(_document_words(docs).join(F.broadcast(part), "word").where(fits & (held == F.col("window")))
                     .select("doc_id", "text_hash", start.alias("start"), "n", "window"))
    return reduce(DataFrame.unionByName, found).distinct()


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = 13, one_in: int = 20) -> DataFrame:
    """Judge every document by how many of its words lie in benchmark windows.

    Returns one row per row of ``docs(doc_id, text)``: ``doc_id, text_hash, n_words,
    n_hit, item_ids`` (sorted by their text) and ``contaminated``, which holds if some
    word is hit and at least one word in ``one_in`` is. Null and empty texts
    have no words and are clean. Other columns are ignored.
    """
    windows = cut_lineage(benchmark_windows(benchmark, width))
    hits = cut_lineage(window_hits(docs, windows))
    key = ["doc_id", "text_hash"]
    seen = Window.partitionBy(*key).orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    fresh = F.greatest(end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(seen), F.lit(0))), F.lit(0))
    covered = hits.select(*key, "start", "n").distinct().withColumn("fresh", fresh) \
        .groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    items = hits.select(*key, "window").distinct().join(windows.select("window", "item_ids"), "window") \
        .select(*key, F.explode(F.col("item_ids").cast("array<string>")).alias("item_id")).distinct() \
        .groupBy(*key).agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    found = covered.join(items, (covered.doc_id.eqNullSafe(items.doc_id)) & (covered.text_hash == items.text_hash)) \
        .select(covered.doc_id.alias("_doc_id"), covered.text_hash.alias("_text_hash"), "n_hit", "item_ids")
    judged = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                         F.size(alphanumeric_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("long")
    return judged.join(found, judged.doc_id.eqNullSafe(F.col("_doc_id")) & (judged.text_hash == F.col("_text_hash")), "left") \
        .select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))
