"""Words, tables and row keys shared by the text operators.

Two kinds of words occur. Plain words are maximal runs of characters other than
blank, tab and the line breaks up to carriage return. Alphanumeric words are
maximal runs of ASCII letters, digits and non-ASCII characters, so punctuation
never changes them. Case folding touches A-Z only, in every language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

PLAIN_WORD = r"[^\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<table>.parquet`` datasets."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def plain_word_count(text: Column) -> Column:
    """Number of plain words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0)).cast("long")


def alphanumeric_words(text: Column) -> Column:
    """The alphanumeric words of ``text`` in order, in their original case; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_ALPHANUMERIC), "")


def text_hash(text: Column) -> Column:
    """Tells rows that share a document id apart by their text."""
    return F.xxhash64(text)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
