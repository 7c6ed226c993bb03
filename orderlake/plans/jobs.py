"""Lake jobs: upsert, extract, snapshot, enrich, aggregate and publish.

Each job reads its inputs as DataFrames or from the lake, writes through the
staged writers of ``orderlake.sources.lake`` and returns what it wrote, read
back. All of them run in one session; files are the hand-over between steps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import date_range_filter, order_date, parse_window
from orderlake.operators import enrich as E
from orderlake.operators import marts as M
from orderlake.operators import merge as G
from orderlake.operators.quality import with_batch_validity
from orderlake.schemas import (CAMPAIGNS, CUSTOMERS, ENRICHED, MART_NAMES, MART_SERVING_TYPES, ORDER_BATCHES,
                               ORDER_COLUMNS, ORDERS, PRODUCTS, RAW_ORDERS, SERVING_DECIMAL)
from orderlake.session import checkpoint_root
from orderlake.sources.lake import (CURRENT, Lake, discard, lies_by, partition_overwrite, read_dataset, replace_partitions,
                                    snapshot_overwrite, stage, truncate_partitions, write_few_files)

DIMENSION_SCHEMAS = {"customer": CUSTOMERS, "campaign": CAMPAIGNS, "product": PRODUCTS}
_WIDE_DATA = T.StructType([f for f in ENRICHED.fields if f.name != "order_date"])


# --- the operational order table ---------------------------------------------

def load_order_store(orders: DataFrame, lake: Lake) -> None:
    """Load an order table into the lake's order store, one folder per day,
    and record its largest id."""
    dated = orders.select(*ORDER_COLUMNS).withColumn("order_date", order_date("order_datetime"))
    partition_overwrite(dated, lake.source_orders, gathered=lies_by(dated), sort_by=("id",))
    spark = orders.sparkSession
    record_max_id(spark, lake, read_order_store(spark, lake).agg(F.max("id")).first()[0] or 0)


_MAX_ID = T.StructType([T.StructField("max_id", T.LongType())])


def record_max_id(spark: SparkSession, lake: Lake, value: int) -> None:
    """Record the order store's largest id next to it, after a commit."""
    spark.createDataFrame([(int(value),)], _MAX_ID).coalesce(1).write.mode("overwrite").parquet(
        lake.ledger("max_id"))


def stored_max_id(spark: SparkSession, lake: Lake) -> int:
    """The order store's largest id: the recorded value when there is one,
    so an upsert need not scan every id of the store; else a scan."""
    recorded = read_dataset(spark, lake.ledger("max_id"), _MAX_ID).first()
    if recorded is not None and recorded["max_id"] is not None:
        return int(recorded["max_id"])
    return read_dataset(spark, lake.source_orders, RAW_ORDERS).agg(F.max("id")).first()[0] or 0


BATCH_LEDGER = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("contents", T.StringType())])
_LOGGED = T.StructType([*ORDER_BATCHES.fields, BATCH_LEDGER["contents"]])
_CHANGE = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("days", T.ArrayType(T.DateType())), T.StructField("files_per_day", T.MapType(T.DateType(), T.IntegerType())),
    T.StructField("max_id", T.LongType()), T.StructField("batches", T.StringType())])


def _change_ledger(lake: Lake) -> str:
    return lake.path("ledger", "change", CURRENT)


def commit_change(spark: SparkSession, lake: Lake, dataset: str, content: str | None, days: list[dt.date],
                  max_id: int | None = None, batches: str | None = None, files_per_day: dict[dt.date, int] | None = None) -> None:
    """Make the ``days`` of an order dataset hold the rows staged in ``content``, or log staged batches, as one change.

    Recording the change in the ledger commits it. The day folders, the order store's largest id and the
    ledger of batches follow, and the log of batches in ``batches`` is emptied; if the job stops among these steps,
    readers take the days from the staged copy, and the next job that writes finishes the steps.
    """
    snapshot_overwrite(spark.createDataFrame([(dataset, content, days, files_per_day, max_id, batches)], _CHANGE).coalesce(1),
                       _change_ledger(lake))
    _finish_change(spark, lake)


def pending_change(spark: SparkSession, lake: Lake) -> Row | None:
    return read_dataset(spark, _change_ledger(lake), _CHANGE).first()


def finish_changes(spark: SparkSession, lake: Lake) -> None:
    """Bring the day folders up to date: finish the change that a stopped job left, apply the logged batches."""
    _finish_change(spark, lake)
    _apply_logged_batches(spark, lake)


def _finish_change(spark: SparkSession, lake: Lake) -> None:
    """Carry out a committed change that a stopped job left unfinished.

    Every step replaces whole days or values, so repeating one does no harm.
    """
    change = pending_change(spark, lake)
    if change is None:
        return
    if change.dataset == _batch_log(lake):
        rows = spark.read.schema(_LOGGED).parquet(change.content)
        snapshot_overwrite(rows, f"{change.dataset}/first_batch={rows.agg(F.min('batch_id')).first()[0]}")
    elif change.days:
        rows = spark.read.schema(RAW_ORDERS).parquet(change.content).select(*RAW_ORDERS.fieldNames()) \
            .where(F.col("order_date").isin(change.days))
        if change.files_per_day:
            write_few_files(rows, change.dataset, change.files_per_day)
        else:
            replace_partitions(rows, change.dataset, ORDERS, change.days)
    if change.max_id is not None:
        record_max_id(spark, lake, change.max_id)
    if change.batches:
        snapshot_overwrite(committed_batches(spark, lake).coalesce(1), _batch_ledger(lake))
        # Before the change is closed, so that no batch is applied again.
        discard(spark, change.batches)
    snapshot_overwrite(spark.createDataFrame([], _CHANGE), _change_ledger(lake))
    if change.content:
        discard(spark, change.content)


def _batch_ledger(lake: Lake) -> str:
    return lake.path("ledger", "batches", CURRENT)


def _batch_log(lake: Lake) -> str:
    return lake.path("source", "batch_log")


def committed_batches(spark: SparkSession, lake: Lake) -> DataFrame:
    """``batch_id, contents`` of every batch that the order store has taken, in its days or still in the log."""
    applied = read_dataset(spark, _batch_ledger(lake), BATCH_LEDGER)
    return applied.unionByName(read_dataset(spark, _batch_log(lake), BATCH_LEDGER)).distinct()


def read_order_store(spark: SparkSession, lake: Lake) -> DataFrame:
    """The order store with its day column ``order_date``, after finishing what a stopped job left."""
    finish_changes(spark, lake)
    return read_dataset(spark, lake.source_orders, RAW_ORDERS)


def read_raw_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """The raw order layer. Days that a stopped job had begun to replace come from its staged copy."""
    stored = read_dataset(spark, lake.raw_orders, RAW_ORDERS)
    change = pending_change(spark, lake)
    if change is None or change.dataset != lake.raw_orders:
        return stored
    begun = F.col("order_date").isin(change.days)
    return stored.where(~begun).unionByName(spark.read.schema(RAW_ORDERS).parquet(change.content).where(begun))


@dataclass
class UpsertResult:
    table: DataFrame
    touched_days: list[dt.date]
    quarantined: DataFrame


def upsert_order_store(spark: SparkSession, lake: Lake, batch: G.Batch) -> UpsertResult:
    """Apply one batch to the order store, rewriting only the days it changes.

    Invalid batch rows go to ``quarantine/batch_rows``. The new content of the
    window is staged first and then committed as one change, so a stopped job
    leaves either the old table or the new one. Only days
    that lose, gain or change a row are rewritten; a day whose last order
    moved to another day is emptied. Applying the same batch again changes
    nothing.
    """
    store = read_order_store(spark, lake)
    start_after = stored_max_id(spark, lake)
    invalid = G.invalid_rows(batch)
    partition_overwrite(invalid, lake.quarantine("batch_rows"), "batch_id")

    in_days = store.where(F.col("order_date").between(F.lit(batch.start), F.lit(batch.end)))
    window_rows = in_days.select(*ORDER_COLUMNS, F.col("order_date").alias("_old_day"))
    updated = G.update_window_rows(window_rows, batch)
    new = (G.inserts(batch, window_rows.select(*ORDER_COLUMNS), start_after)
           .withColumn("_old_day", F.lit(None).cast("date")).withColumn("_matched", F.lit(True)))
    content = lake.staging("upsert")
    staged = stage(updated.unionByName(new).withColumn("order_date", order_date("order_datetime")), content)
    touched = staged.where("_matched").select("_old_day", "order_date").distinct().collect()
    days = sorted({d for r in touched for d in (r._old_day, r.order_date) if d is not None})
    if days:
        commit_change(spark, lake, lake.source_orders, content, days,
                      max(start_after, staged.agg(F.max("id")).first()[0] or 0))
    return UpsertResult(read_order_store(spark, lake), days, invalid)


# --- extract --------------------------------------------------------------------

def ingest_orders(spark: SparkSession, orders: DataFrame, lake: Lake, start: str | dt.date | None = None,
                  end: str | dt.date | None = None) -> DataFrame:
    """Land the orders of an inclusive date window in ``raw/order``.

    Only the window's days are replaced; other days keep their files, and a
    day without source rows keeps its old files. A rerun, also after a stop
    part-way, leaves the same layer: uncommitted files of a stopped attempt
    never become visible, and every day present is rewritten whole.
    """
    finish_changes(spark, lake)
    _land(orders, lake, *parse_window(start, end))
    return read_raw_orders(spark, lake)


def _land(orders: DataFrame, lake: Lake, start: dt.date, end: dt.date) -> None:
    dated = _dated_window(orders, start, end)
    partition_overwrite(dated, lake.raw_orders, gathered=lies_by(dated), sort_by=("id",))


def _dated_window(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return date_range_filter(orders.select(*ORDER_COLUMNS), "order_datetime", start, end) \
        .withColumn("order_date", order_date("order_datetime"))


def reingest_orders(spark: SparkSession, orders: DataFrame, lake: Lake, start: str | dt.date, end: str | dt.date) -> None:
    """Make the raw layer hold exactly the source's orders of an inclusive date window.

    Unlike ``ingest_orders`` it also empties days that have no source rows left, so an order that moved to
    another day is not counted on both.
    """
    finish_changes(spark, lake)
    s, e = parse_window(start, end)
    landed = raw_window(spark, lake, s, e).select("order_date").distinct().collect()
    replace_partitions(_dated_window(orders, s, e), lake.raw_orders, ORDERS, [r.order_date for r in landed])


def raw_window(spark: SparkSession, lake: Lake, start: str | dt.date | None = None,
               end: str | dt.date | None = None) -> DataFrame:
    """Rows of ``raw/order`` in an inclusive window. The filter names both the
    day folder and the timestamp, so only the window's folders are listed."""
    s, e = parse_window(start, end)
    return date_range_filter(read_raw_orders(spark, lake), "order_datetime", s, e, date_col="order_date")


def key_report(df: DataFrame, name: str) -> DataFrame:
    """``dimension, rows_written, repeated_ids, null_ids`` of one snapshot."""
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.lit(name).alias("dimension"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("n") > 1), 1)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"))


def ingest_dimensions(spark: SparkSession, dims: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Replace the three raw dimension snapshots; no history is kept.

    Repeated and NULL keys are counted before anything is written, since a
    repeated key multiplies the orders that join to it.
    """
    parts = [key_report(dims[name], name) for name in DIMENSION_SCHEMAS]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = report.collect()
    for name, schema in DIMENSION_SCHEMAS.items():
        snapshot_overwrite(dims[name].select(*schema.fieldNames()), lake.raw_dimension(name))
    return spark.createDataFrame(rows, report.schema)


def read_dimension(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return read_dataset(spark, lake.raw_dimension(name), DIMENSION_SCHEMAS[name])


# --- enrich -----------------------------------------------------------------------

# Rows of a dimension that may be sent to every task: up to some 300 MB.
SMALL_CATALOGUE = 1_000_000
SMALL_CUSTOMERS = 3_000_000


def _write_wide(spark: SparkSession, lake: Lake, raw: DataFrame) -> None:
    """Replace the days of ``raw``, rows of the raw layer, in the wide table.

    All ways give the same rows. Where every dimension is small, the orders stay in the tasks that read them
    from their day. With more customers, orders move to their customer and back to their day; a small
    catalogue's texts are then joined last, so that they needn't be moved.
    """
    dims = [read_dimension(spark, lake, name) for name in DIMENSION_SCHEMAS]
    customers, *catalogue = [dim.count() for dim in dims]
    small = max(catalogue) <= SMALL_CATALOGUE
    if small and customers <= SMALL_CUSTOMERS:
        wide = E.enrich_orders(raw, *map(F.broadcast, dims))
    elif small:
        wide = E.enrich_orders_by_day(raw, *dims).sortWithinPartitions("order_date", "order_id")
    else:
        wide = E.enrich_orders(raw, *dims)
    partition_overwrite(wide, lake.wide_orders, gathered=small, sort_by=("order_id",))


def read_wide(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_dataset(spark, lake.wide_orders, ENRICHED)


def enrich_all(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild ``transform/order`` for all days against the current snapshots.

    Every day is replaced, so a changed dimension attribute restates history.
    The old days stay readable until all new ones are written.
    """
    raw = read_raw_orders(spark, lake)
    _write_wide(spark, lake, raw)
    # Enrichment keeps every order, so only days without raw orders are left over.
    days = lambda df: df.select("order_date").distinct()
    gone = days(read_wide(spark, lake)).join(days(raw), "order_date", "left_anti").collect()
    truncate_partitions(spark, lake.wide_orders, _WIDE_DATA, "order_date", [r.order_date for r in gone])
    return read_wide(spark, lake)


def enrich_days(spark: SparkSession, lake: Lake, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Re-enrich only the days of an inclusive window; other days are untouched.

    A substitute for a full rebuild only while the dimensions are unchanged.
    Returns the window's rows of ``transform/order``.
    """
    s, e = parse_window(start, end)
    _write_wide(spark, lake, raw_window(spark, lake, s, e))
    return read_wide(spark, lake).where(F.col("order_date").between(F.lit(s), F.lit(e)))


def refresh_raw_days(spark: SparkSession, lake: Lake, days: list[dt.date]) -> None:
    """Copy the listed days from the order store to ``raw/order``; days without orders are emptied."""
    fresh = read_order_store(spark, lake).where(F.col("order_date").isin(days)).select(*RAW_ORDERS.fieldNames())
    replace_partitions(fresh, lake.raw_orders, ORDERS, days)


def enrich_listed_days(spark: SparkSession, lake: Lake, days: list[dt.date]) -> None:
    """Re-enrich the listed days; days whose raw rows are gone are emptied."""
    if not days:
        return
    raw = read_raw_orders(spark, lake).where(F.col("order_date").isin(days))
    _write_wide(spark, lake, raw)
    present = {r.order_date for r in raw.select("order_date").distinct().collect()}
    truncate_partitions(spark, lake.wide_orders, _WIDE_DATA, "order_date", [d for d in days if d not in present])


# --- marts ------------------------------------------------------------------------

def _stored_mart(name: str, df: DataFrame) -> DataFrame:
    if name == "customer_purchase_behavior":
        # Stored with the serving precision: 9 decimals, rounded half up.
        return df.withColumn("avg_order_value", F.round("avg_order_value", 9).cast(SERVING_DECIMAL))
    return df


_NET_COLUMN = {"customer_purchase_behavior": "total_spent"}


def read_mart(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return spark.read.parquet(lake.mart(name))


def customer_mart_with_exact_average(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored customer mart with the average to all 20 decimals instead of the 9 it is served with."""
    average = M.average_order_value(F.col("total_spent"), F.col("total_orders"))
    return read_mart(spark, lake, "customer_purchase_behavior").withColumn("avg_order_value", average)


def build_marts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Recompute the four marts over all of ``transform/order`` and replace them.

    Each mart reads its columns of the wide table and adds them up before
    anything is moved. Returns ``mart, rows, total_net_revenue`` read back from
    the written files.
    """
    wide = read_wide(spark, lake)
    marts = {
        "sales_by_product": M.sales_by_product_of(wide),
        "sales_by_campaign": M.sales_by_campaign_of(wide),
        "customer_purchase_behavior": M.customer_purchase_behavior_of(wide),
        "daily_sales_summary": M.daily_sales_summary_of(wide),
    }
    for name, df in marts.items():
        snapshot_overwrite(_stored_mart(name, df), lake.mart(name))
    return mart_report(spark, lake)


def mart_report(spark: SparkSession, lake: Lake) -> DataFrame:
    out = None
    for name in MART_NAMES:
        col = _NET_COLUMN.get(name, "total_net_revenue")
        part = read_mart(spark, lake, name).agg(
            F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows"),
            F.sum(col).cast("decimal(20,2)").alias("total_net_revenue"))
        out = part if out is None else out.unionByName(part)
    return out


def refresh_daily_summary(spark: SparkSession, lake: Lake, days: list[dt.date]) -> DataFrame:
    """Recompute the daily mart's rows of the listed days only.

    Rows of other days are carried over unchanged; the recomputation reads
    only the listed days' folders of the wide table.
    """
    labels = [d.isoformat() for d in days]
    old = read_mart(spark, lake, "daily_sales_summary")
    fresh = M.daily_sales_summary_of(read_wide(spark, lake).where(F.col("order_date").isin(days)))
    merged = old.where(~F.col("order_date").isin(labels)).unionByName(fresh)
    snapshot_overwrite(merged.coalesce(1), lake.mart("daily_sales_summary"))
    return read_mart(spark, lake, "daily_sales_summary")


# --- publish ----------------------------------------------------------------------

def publish_marts(spark: SparkSession, lake: Lake, database: str = "order_analytic") -> DataFrame:
    """Expose the four marts as typed SQL tables under ``database``.

    Each table is dropped and created again over its files, so publishing is
    repeatable. Integers are served as ``bigint`` and decimals as
    ``decimal(38,9)``; the Parquet reader widens the stored types. Returns
    one row per table column: ``table_name, column_name, position, data_type``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake.path('catalog', database)}'")
    rows = []
    for name in MART_NAMES:
        cols = MART_SERVING_TYPES[name]
        ddl = ", ".join(f"`{c}` {t}" for c, t in cols)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet LOCATION '{lake.mart(name)}'")
        for pos, field in enumerate(spark.table(f"{database}.{name}").schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


# --- whole runs -------------------------------------------------------------------

def run_window(spark: SparkSession, lake: Lake, batch: G.Batch | None, dims: dict[str, DataFrame],
               database: str = "order_analytic", start: str | dt.date | None = None,
               end: str | dt.date | None = None) -> DataFrame:
    """One run: upsert the batch into the order store, extract its window,
    snapshot the dimensions, enrich all raw days, rebuild and publish the
    marts. Without a batch, the dates from ``start`` to ``end`` are run again,
    whatever an earlier run committed for them.
    Returns the published daily mart with the mart's own types."""
    touched = upsert_order_store(spark, lake, batch).touched_days if batch else []
    start, end = (batch.start, batch.end) if batch else parse_window(start, end)
    reingest_orders(spark, read_order_store(spark, lake), lake, start, end)
    if touched:
        # An order may have left a day outside the batch's window.
        refresh_raw_days(spark, lake, touched)
    ingest_dimensions(spark, dims, lake)
    enrich_all(spark, lake)
    build_marts(spark, lake)
    publish_marts(spark, lake, database)
    table = spark.table(f"{database}.daily_sales_summary")
    mart = M.daily_sales_summary_of(spark.createDataFrame([], ENRICHED))
    return table.select(*[F.col(f.name).cast(f.dataType) for f in mart.schema.fields])


def weekly_windows(start: dt.date, end: dt.date, days: int = 7) -> list[tuple[dt.date, dt.date]]:
    """Consecutive, non-overlapping windows of ``days`` days covering
    ``[start, end]``; the last one may be shorter."""
    out = []
    cur = start
    while cur <= end:
        last = min(cur + dt.timedelta(days=days - 1), end)
        out.append((cur, last))
        cur = last + dt.timedelta(days=1)
    return out


def committed_windows(spark: SparkSession, lake: Lake, name: str) -> set[tuple[dt.date, dt.date]]:
    path = lake.ledger(name)
    done = read_dataset(spark, path, T.StructType([T.StructField("start", T.DateType()),
                                                   T.StructField("end", T.DateType())]))
    return {(r.start, r.end) for r in done.collect()}


def commit_window(spark: SparkSession, lake: Lake, name: str, start: dt.date, end: dt.date) -> None:
    spark.createDataFrame([(start, end)], "start date, end date").coalesce(1).write.mode("append").parquet(
        lake.ledger(name))


def backfill(spark: SparkSession, orders: DataFrame, dims: dict[str, DataFrame], lake: Lake,
             start: dt.date, end: dt.date, days: int = 7, redo: bool = False) -> DataFrame:
    """Ingest ``[start, end]`` as consecutive windows, committing each, then
    snapshot, enrich and rebuild the marts once. Windows already committed by
    an earlier attempt are skipped; ``redo`` runs them again, so that corrected
    orders arrive. Returns the daily mart."""
    finish_changes(spark, lake)
    done = set() if redo else committed_windows(spark, lake, "backfill")
    for s, e in weekly_windows(start, end, days):
        if (s, e) in done:
            continue
        if redo:
            reingest_orders(spark, orders, lake, s, e)
        else:
            _land(orders, lake, s, e)
        commit_window(spark, lake, "backfill", s, e)
    return refresh_from_raw(spark, lake, dims)


def refresh_from_raw(spark: SparkSession, lake: Lake, dims: dict[str, DataFrame]) -> DataFrame:
    """Snapshot the dimensions, enrich all raw days and replace the marts. Returns the daily mart."""
    ingest_dimensions(spark, dims, lake)
    enrich_all(spark, lake)
    build_marts(spark, lake)
    return read_mart(spark, lake, "daily_sales_summary")


def rerun_dates(spark: SparkSession, orders: DataFrame, dims: dict[str, DataFrame], lake: Lake,
                start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Run an inclusive date window again, so that late and corrected orders reach the lake and the marts.

    The window's days become exactly what ``orders`` holds for them; running them once more changes nothing.
    Returns the daily mart.
    """
    reingest_orders(spark, orders, lake, start, end)
    return refresh_from_raw(spark, lake, dims)


def order_span(orders: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last calendar day of the orders."""
    r = orders.agg(F.min(order_date("order_datetime")).alias("s"),
                   F.max(order_date("order_datetime")).alias("e")).first()
    return r.s, r.e


def _batch_contents(batches: DataFrame) -> DataFrame:
    """``batch_id, contents``: a digest of each batch's rows, whatever their order."""
    row = F.xxhash64(*sorted(batches.columns))
    return batches.groupBy("batch_id").agg(
        F.concat_ws(":", F.count("*"), F.sum(row.cast("decimal(20,0)"))).alias("contents"))


def log_batches(spark: SparkSession, lake: Lake, batches: DataFrame, per_commit: int = 500) -> None:
    """Commit every batch not yet committed to the order store's log, in batch order.

    A commit writes only the rows of its ``per_commit`` batches, together with their ids, so its cost doesn't grow
    with the stored orders. The batches are read twice, however many commits they take. Whoever next reads or changes the order store applies the logged batches first. A rerun
    after a stop resumes with the first uncommitted batch and never takes one twice. A committed batch that comes
    with other rows than before, such as a part that arrived late, fails the job before anything is written.
    """
    _finish_change(spark, lake)
    # Digests are needed below to compare, to list and to log the batches: a checkpoint works them out once.
    checkpoint_root(spark)
    done, contents = committed_batches(spark, lake), _batch_contents(batches).checkpoint()
    changed = contents.join(done.withColumnRenamed("contents", "_committed"), "batch_id") \
        .where(~F.col("contents").eqNullSafe(F.col("_committed"))).select("batch_id").take(5)
    if changed:
        raise ValueError(f"batches {sorted(r.batch_id for r in changed)} were committed with other rows")
    pending = contents.join(done, "batch_id", "left_anti")
    commits = sorted(r.batch_id for r in pending.select("batch_id").collect())[::per_commit]
    if not commits:
        return
    # One pass stages all commits, each in a folder named after its first batch.
    first = F.array_max(F.filter(F.lit(commits), lambda at: at <= F.col("batch_id"))).alias("first_batch")
    copy = lake.staging("replay-batches")
    discard(spark, copy)
    partition_overwrite(batches.join(pending.select("*", first), "batch_id").select(*_LOGGED.fieldNames(), "first_batch"),
                        copy, "first_batch", gathered=True)
    for at in commits:
        commit_change(spark, lake, _batch_log(lake), f"{copy}/first_batch={at}", [])


def replay_into_store(spark: SparkSession, lake: Lake, batches: DataFrame, per_commit: int = 500) -> DataFrame:
    """Apply every batch not yet committed to the order store, in batch order, and return the order table.

    The batches are committed to a log, ``per_commit`` at a time (see ``log_batches``), and then applied to the
    stored days together, so every day is rewritten once, however many commits there were. Invalid rows of each
    batch are quarantined.
    """
    log_batches(spark, lake, batches, per_commit)
    return read_order_store(spark, lake).select(*ORDER_COLUMNS)


def _in_batch_windows(batches: DataFrame) -> Column:
    """Whether ``order_date`` lies in the window of any batch row. Windows that overlap or follow each other are merged."""
    windows = batches.where("window_start <= window_end").select("window_start", "window_end").distinct().collect()
    spans: list[tuple[dt.date, dt.date]] = []
    for start, end in sorted(windows):
        if spans and (start - spans[-1][1]).days <= 1:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return reduce(Column.__or__, [F.col("order_date").between(*span) for span in spans], F.lit(False))


def _apply_logged_batches(spark: SparkSession, lake: Lake) -> None:
    """Apply the logged batches to the stored days, reading the days of their windows once.

    That pass stages the days' orders in two parts. Only the part whose keys the batches name is replayed, and the
    outcome takes its place. Orders outside every window can't be changed by a batch and aren't read.
    """
    batches = read_dataset(spark, _batch_log(lake), ORDER_BATCHES)
    if not batches.take(1):
        return
    # A folder for each batch: there the number of files takes the time, not their size.
    partition_overwrite(with_batch_validity(batches).where(~F.col("valid")).drop("valid"), lake.quarantine("batch_rows"),
                        "batch_id", tasks=int(spark.conf.get("spark.sql.shuffle.partitions")))
    store, start_after = read_dataset(spark, lake.source_orders, RAW_ORDERS), stored_max_id(spark, lake)
    keys = with_batch_validity(batches).where("valid").select("order_id", F.lit(True).alias("_named")).distinct()
    split = store.where(_in_batch_windows(batches)).join(keys, "order_id", "left").select(
        *RAW_ORDERS.fieldNames(), F.coalesce("_named", F.lit(False)).alias("named"))
    content = lake.staging("replay-days")
    named = f"{content}/named=true"
    # A stopped job may have left rows there, and a part that gets no rows isn't replaced.
    discard(spark, content)
    partition_overwrite(split, content, "named", gathered=True)
    replayed = G.replay_batches(read_dataset(spark, named, ORDERS), batches, start_after, True).withColumn(
        "order_date", order_date("order_datetime"))
    changed = replayed.where("_changed").agg(
        F.array_union(F.collect_set("_old_day"), F.collect_set("order_date")).alias("days"), F.max("id").alias("id")).first()
    snapshot_overwrite(replayed.select(*RAW_ORDERS.fieldNames()), named)
    commit_change(spark, lake, lake.source_orders, content, sorted(changed.days), max(start_after, changed.id or 0), _batch_log(lake))
