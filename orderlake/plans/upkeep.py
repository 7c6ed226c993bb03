"""Upkeep of a lake: erasing customers, merging small files, following the source and cleaning labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import order_date
from orderlake.operators.compare import differing_days, orders_on
from orderlake.operators.labels import standard_labels, with_standard_labels
from orderlake.plans import jobs as J
from orderlake.schemas import ORDER_BATCHES, ORDER_COLUMNS, RAW_ORDERS
from orderlake.sources.lake import CURRENT, Lake, discard, partition_overwrite, read_dataset, snapshot_overwrite, stage

STAGED_COPIES = ("upsert", "enrich-days", "replay-days", "replay-batches", "stream-batches", "erase", "compact", "sync")
BYTES_PER_FILE = 128 * 1024**2
DIMENSION_LABELS = {"customer": ["country", "job"], "campaign": ["campaign_type", "platform"],
                    "product": ["product_name", "product_category"]}
_DAYS = T.StructType([T.StructField("order_date", T.DateType())])


# --- erasure ----------------------------------------------------------------------

def _named(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, rows.customer_id == ids.erased_id, "left_semi")


def _forget(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with NULL in place of the erased customers' ids."""
    unnamed = F.when(F.col("erased_id").isNull(), F.col("customer_id")).alias("customer_id")
    return rows.join(ids, rows.customer_id == ids.erased_id, "left") \
        .select(*[unnamed if c == "customer_id" else F.col(c) for c in rows.columns])


def erase_customers(spark: SparkSession, lake: Lake, customer_ids: DataFrame) -> list[dt.date]:
    """Erase the customers that ``customer_ids`` names in its only column from every layer of the lake.

    Their rows leave the customer snapshot. Their orders stay, without a customer, in the order store, the raw
    layer, the wide table and the marts; so do quarantined batch rows. Only days with such orders are
    rewritten, and staged copies are emptied. Repeated, unknown and NULL ids do no harm. A run that was
    stopped is finished by running it again. Returns the days that were rewritten.
    """
    ids = customer_ids.toDF("erased_id").where(F.col("erased_id").isNotNull()).distinct()
    J.finish_changes(spark, lake)
    customers = J.read_dimension(spark, lake, "customer")
    known = customers.join(ids, customers.id == ids.erased_id, "left_semi").limit(1).count()
    if known:
        snapshot_overwrite(customers.join(ids, customers.id == ids.erased_id, "left_anti"), lake.raw_dimension("customer"))
    rewritten: set[dt.date] = set()
    for dataset in (lake.source_orders, lake.raw_orders):
        orders = read_dataset(spark, dataset, RAW_ORDERS)
        days = [r.order_date for r in _named(orders, ids).select("order_date").distinct().collect()]
        if days:
            copy = lake.staging("erase")
            stage(_forget(orders.where(F.col("order_date").isin(days)), ids), copy)
            J.commit_change(spark, lake, dataset, copy, days)
        rewritten.update(days)
    # Asked of the wide table itself: a stopped run may have cleaned the raw orders only.
    stale = [r.order_date for r in _named(J.read_wide(spark, lake), ids).select("order_date").distinct().collect()]
    J.enrich_listed_days(spark, lake, stale)
    held = read_dataset(spark, lake.quarantine("batch_rows"), ORDER_BATCHES)
    batches = _named(held, ids).select("batch_id").distinct()
    if batches.limit(1).count():
        partition_overwrite(_forget(held.join(batches, "batch_id", "left_semi"), ids), lake.quarantine("batch_rows"), "batch_id")
    if known or stale or _marts_name(spark, lake, ids):
        J.build_marts(spark, lake)
    for purpose in STAGED_COPIES:
        discard(spark, lake.staging(purpose))
    return sorted(rewritten.union(stale))


def _marts_name(spark: SparkSession, lake: Lake, ids: DataFrame) -> bool:
    """Whether the customer mart still names an erased customer."""
    return bool(_named(J.read_mart(spark, lake, "customer_purchase_behavior"), ids).limit(1).count())


# --- compaction -------------------------------------------------------------------

def raw_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """``order_date, files, bytes`` of the raw layer's days with orders."""
    stored = spark.read.schema(RAW_ORDERS).parquet(lake.raw_orders)
    files = stored.select("order_date", "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("order_date").agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def compact_raw_orders(spark: SparkSession, lake: Lake, bytes_per_file: int = BYTES_PER_FILE) -> list[dt.date]:
    """Merge each day's files into as few as ``bytes_per_file`` allows; no row changes.

    The merged days are staged and committed as one change before any old file goes. If the job stops
    at any point, ``read_raw_orders`` gives every row once, and the next job finishes the swap. Days that
    need no merging are left alone. Returns the days that were merged.
    """
    J.finish_changes(spark, lake)
    merged: set[dt.date] = set()
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / bytes_per_file)).cast("int")
    # Merged files can take less room than the old ones, and so allow for fewer still.
    while many := raw_files(spark, lake).withColumn("needed", needed).where("files > needed").collect():
        files = {r.order_date: r.needed for r in many}
        copy = lake.staging("compact")
        stage(J.read_raw_orders(spark, lake).where(F.col("order_date").isin(list(files))), copy)
        J.commit_change(spark, lake, lake.raw_orders, copy, list(files), files_per_day=files)
        merged.update(files)
    return sorted(merged)


# --- following the source ---------------------------------------------------------

def sync_with_source(spark: SparkSession, orders: DataFrame, lake: Lake) -> DataFrame:
    """Run those days again on which the raw layer doesn't hold exactly the source's orders.

    The days are replaced in the raw layer, enriched again, and emptied where the source has no orders left;
    then the marts are rebuilt. Other days keep their files. The days are noted before anything changes, so
    the next run also finishes those that a stopped one had only brought as far as the raw layer.
    Returns what differed before: ``order_date, source_rows, raw_rows, missing_rows, surplus_rows``.
    """
    J.finish_changes(spark, lake)
    found = differing_days(orders, J.read_raw_orders(spark, lake))
    report = found.collect()
    noted = lake.path("ledger", "sync", CURRENT)
    days = sorted({r.order_date for r in report} | {r.order_date for r in read_dataset(spark, noted, _DAYS).collect()})
    if days:
        snapshot_overwrite(spark.createDataFrame([(d,) for d in days], _DAYS).coalesce(1), noted)
        copy = lake.staging("sync")
        stage(orders_on(orders, days).select(*ORDER_COLUMNS, order_date("order_datetime").alias("order_date")), copy)
        J.commit_change(spark, lake, lake.raw_orders, copy, days)
        J.enrich_listed_days(spark, lake, days)
        J.build_marts(spark, lake)
        snapshot_overwrite(spark.createDataFrame([], _DAYS), noted)
    return spark.createDataFrame(report, found.schema)


# --- labels -----------------------------------------------------------------------

def standardize_dimensions(spark: SparkSession, dims: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Replace the raw dimension snapshots by ``dims`` with one spelling for alike labels.

    Returns every label with its standard, as stored in ``refine/standard_labels``:
    ``column_name, original, standard, row_count``.
    """
    path = lake.mart("standard_labels")
    found = [standard_labels(dims[name], columns) for name, columns in DIMENSION_LABELS.items()]
    labels = found[0].unionByName(found[1]).unionByName(found[2])
    snapshot_overwrite(labels, path)
    stored = spark.read.schema(labels.schema).parquet(path)
    J.ingest_dimensions(spark, {name: with_standard_labels(dims[name], stored, columns)
                                for name, columns in DIMENSION_LABELS.items()}, lake)
    return stored
