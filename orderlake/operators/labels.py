"""One spelling for labels that differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spelling(label: Column) -> Column:
    """The label without white space at its ends and with single blanks inside; any Unicode white space counts."""
    return F.trim(F.regexp_replace(label, r"\p{IsWhite_Space}+", " "))


def standard_labels(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, original, standard, row_count`` for every label stored in ``columns``.

    Alike labels get the spelling that most of their rows have, ties the first by code point. NULL is no label.
    """
    stored = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("original")) for c in columns]))
    labels = rows.select(stored).where(F.col("original").isNotNull()).groupBy("column_name", "original") \
        .agg(F.count(F.lit(1)).alias("row_count")) \
        .withColumn("spelling", spelling(F.col("original"))).withColumn("alike", F.lower("spelling"))
    best = labels.groupBy("column_name", "alike", "spelling").agg(F.sum("row_count").alias("rows")) \
        .groupBy("column_name", "alike").agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("standard"))
    return labels.join(best, ["column_name", "alike"]).select("column_name", "original", "standard", "row_count")


def with_standard_labels(rows: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the standard of each label in ``columns``; all else is unchanged.

    Only labels that change are joined, a small part of all.
    """
    out = rows
    for c in columns:
        changed = labels.where((F.col("column_name") == c) & (F.col("original") != F.col("standard"))) \
            .select(F.col("original").alias(c), F.col("standard").alias("_standard"))
        out = out.join(changed, c, "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return out.select(*rows.columns)
