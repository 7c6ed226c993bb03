"""One ready-made report per text operator, over a folder of source tables.

Each function takes a session and the folder with ``documents``, ``pages``, ``benchmark`` and
``embeddings``, runs the operator over the whole table and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.branch_and_bound import largest_products
from orderlake.llm.decontaminate import contaminated_documents
from orderlake.llm.importance import resample
from orderlake.llm.language import fit_languages, identify_languages
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.main_text import extract_main_text
from orderlake.llm.mixing import mix_sources
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.personal_data import find_personal_data, fit_random_field
from orderlake.llm.repeated_text import remove_repeats
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.suffix_tree import grow_tree, score_texts
from orderlake.llm.text import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is to a suffix tree of six sevenths of them, beside a unigram model."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", held_out(7, 2).alias("held_out"))
    tree = grow_tree(docs.where("NOT held_out"))
    return score_texts(docs, tree).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return extract_main_text(read_table(spark, source_dir, "pages")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main language of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)))
    return identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, source_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    judged = contaminated_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    return near_duplicates(read_table(spark, source_dir, "documents")) \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers."""
    docs = read_table(spark, source_dir, "documents")
    return find_personal_data(docs, fit_random_field(docs)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    rows = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(rows.where("vec_id % 20 = 0"), rows)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which license notices each document holds, and where."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, source_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def largest_integer_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 other vectors with the largest integer product for every fiftieth one."""
    rows = read_table(spark, source_dir, "embeddings")
    return largest_products(rows.where("vec_id % 50 = 0"), rows)


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn by how much their words resemble the benchmark's."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
