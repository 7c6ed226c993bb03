"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, source_dir) that returns a DataFrame. ``run`` writes
what a stage returns as Parquet in the shared checkpoint folder and reads it back for the next,
so a lost executor costs at most the stage at work. All stages but the last return the columns
of ``documents``; the last adds how often each document enters the mix. Columns may have any names. No
documents give an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontaminate import contaminated_documents
from orderlake.llm.language import UNDETERMINED, fit_languages, identify_languages
from orderlake.llm.mixing import mix_sources
from orderlake.llm.personal_data import fit_random_field, redact
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.text import read_table, text_hash
from orderlake.session import new_work_dir


def _row_key(hashed: Column | None = None) -> Column:
    """Tells rows apart that share an id, or have none, by their text; ordered by id, with null last."""
    hashed = text_hash(F.col("text")) if hashed is None else hashed
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), hashed.alias("text_hash"))


def _unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_" * (1 + max(map(len, docs.columns))) + "key"


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row keys are not in ``rejected(doc_id)``."""
    key = _unused_name(docs)
    rejected = rejected.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(rejected, _row_key() == F.col(key), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = fit_languages(docs)
    if not model.languages:  # no document is labelled
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.withColumn("doc_id", _row_key()), model)
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Documents without an id come last. Null and empty texts are near duplicates of each other; of rows that
    repeat id and text, one stays.
    """
    groups = near_duplicates(docs.withColumn("doc_id", _row_key()), words_per_shingle=4, max_bits=4)
    kept = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))
    key = _unused_name(docs)
    return kept.withColumn(key, _row_key()).dropDuplicates([key]).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Null and empty texts hold none and stay. Rows that repeat id and text are judged alike.
    """
    judged = contaminated_documents(docs, read_table(spark, source_dir, "benchmark"))
    return _without(docs, judged.where("contaminated").select(_row_key(hashed=F.col("text_hash")).alias("doc_id")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return redact(docs, fit_random_field(docs))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with their number of ``copies``, in place of any column of that name.

    Null and blank texts have no size and are taken like others of their source. A null source is a source of
    its own. Rows that repeat id and text are taken alike.
    """
    key = _unused_name(docs)
    # Texts without an id may have become equal by redaction; they are taken alike.
    taken = mix_sources(docs.withColumn("doc_id", _row_key())).where("copies > 0") \
        .groupBy(F.struct("doc_id", "source").alias(key)).agg(F.max("copies").alias("copies"))
    kept = docs.select([c for c in docs.columns if c != "copies"])
    return kept.join(taken, F.struct(_row_key().alias("doc_id"), "source") == F.col(key)).drop(key)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, source_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
