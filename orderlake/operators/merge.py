"""Applying upsert batches to the order table by business key.

A batch restates orders of a date window. Its valid rows (non-NULL key that
occurs once in the batch, dated inside the window) update every stored order
dated in the window with the same key, or are inserted with a new id when no
such order exists. Updates keep ``id``, ``order_id`` and ``customer_id``; a
NULL in the batch overwrites too. Nothing is ever deleted.

Single batches are plain joins against the window's rows. Many batches are
folded per key (a key's fate depends only on its own rows and the batches
that name it), after which inserted rows get their ids from per-batch
counts, exactly as if the batches had been applied one after another.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import in_window, order_date
from orderlake.operators.quality import with_batch_validity
from orderlake.operators.sequence import number_rows
from orderlake.session import checkpoint_root
from orderlake.schemas import ORDER_COLUMNS, ORDER_VALUE_COLUMNS, ORDERS, UPDATE_COLUMNS


@dataclass(frozen=True)
class Batch:
    """One upsert batch: its rows (without id) and its inclusive window."""

    rows: DataFrame
    start: dt.date
    end: dt.date
    batch_id: int | None = None


def first_batch(batches: DataFrame) -> Batch:
    """The batch with the smallest ``batch_id`` and its window."""
    head = batches.agg(F.min("batch_id").alias("b")).first()
    b = head["b"]
    rows = batches.where(F.col("batch_id") == F.lit(b))
    w = rows.agg(F.min("window_start").alias("s"), F.max("window_end").alias("e")).first()
    return Batch(rows, w["s"], w["e"], b)


def stored_keys(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct ``order_id`` of stored orders dated inside the window."""
    return orders.where(in_window("order_datetime", start, end)).select("order_id").distinct()


def classify_changes(batch: Batch, orders: DataFrame) -> DataFrame:
    """``order_id, status`` for every key of the batch or of the window:
    ``left_only`` (new), ``both`` (stored and restated), ``right_only``."""
    left = batch.rows.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "_l", F.lit(True))
    right = stored_keys(orders, batch.start, batch.end).withColumn("_r", F.lit(True))
    joined = left.join(right, "order_id", "full")
    status = (F.when(F.col("_l") & F.col("_r"), F.lit("both"))
              .when(F.col("_l"), F.lit("left_only")).otherwise(F.lit("right_only")))
    return joined.select("order_id", status.alias("status"))


def new_rows(batch: Batch, orders: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored in the window (NULL keys included)."""
    keys = stored_keys(orders, batch.start, batch.end)
    return batch.rows.join(keys, "order_id", "left_anti")


def matched_rows(batch: Batch, orders: DataFrame) -> DataFrame:
    """Batch rows whose key is stored in the window, each once."""
    keys = stored_keys(orders, batch.start, batch.end)
    return batch.rows.join(keys, "order_id", "left_semi")


def valid_rows(batch: Batch) -> DataFrame:
    """The batch rows that may be applied; see ``with_batch_validity``."""
    return with_batch_validity(batch.rows).where("valid").drop("valid")


def invalid_rows(batch: Batch) -> DataFrame:
    """The batch rows held back: NULL or repeated key, or dated outside the window."""
    return with_batch_validity(batch.rows).where(~F.col("valid")).drop("valid")


def _updates(batch: Batch) -> DataFrame:
    valid = valid_rows(batch)
    return valid.select("order_id", *[F.col(c).alias(f"_u_{c}") for c in UPDATE_COLUMNS],
                        F.col("window_start").alias("_u_ws"), F.col("window_end").alias("_u_we"),
                        F.lit(True).alias("_u_hit"))


def update_window_rows(window_rows: DataFrame, batch: Batch) -> DataFrame:
    """Stored rows of the window with matching valid batch rows applied.

    ``window_rows`` must hold only orders dated inside the batch window; its
    columns beyond the order columns are kept. Adds ``_matched``.
    """
    joined = window_rows.join(_updates(batch), "order_id", "left")
    # A batch row matches stored rows dated inside the window it states.
    day = order_date("order_datetime")
    hit = F.coalesce(F.col("_u_hit") & (day >= F.col("_u_ws")) & (day <= F.col("_u_we")), F.lit(False))
    cols = [F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in UPDATE_COLUMNS else F.col(c)
            for c in ORDER_COLUMNS]
    extra = [c for c in window_rows.columns if c not in ORDER_COLUMNS]
    return joined.select(*cols, *extra, hit.alias("_matched"))


def update_matched(orders: DataFrame, batch: Batch) -> DataFrame:
    """The whole order table with the batch's valid rows applied as updates.
    Nothing is inserted; rows outside the window pass through unchanged."""
    inside = in_window("order_datetime", batch.start, batch.end)
    updated = update_window_rows(orders.where(inside), batch).drop("_matched")
    return orders.where(~inside).select(*ORDER_COLUMNS).unionByName(updated)


def inserts(batch: Batch, window_rows: DataFrame, start_after: int) -> DataFrame:
    """Valid batch rows without a stored row of the same key dated in the
    row's window, with new ids after ``start_after`` in order of
    ``order_datetime``, then ``order_id``."""
    stored = window_rows.select(
        F.col("order_id").alias("_s_key"), order_date("order_datetime").alias("_s_day")).distinct()
    valid = valid_rows(batch)
    match = ((F.col("_s_key") == F.col("order_id")) & (F.col("_s_day") >= F.col("window_start"))
             & (F.col("_s_day") <= F.col("window_end")))
    fresh = valid.join(stored, match, "left_anti").select(*ORDER_VALUE_COLUMNS)
    numbered = number_rows(fresh, [], ["order_datetime", "order_id"], "_n")
    return numbered.select((F.lit(start_after) + F.col("_n")).cast("long").alias("id"), *ORDER_VALUE_COLUMNS)


# --- many batches at once -------------------------------------------------------

# A row of a key while its batches are applied: how many copies are stored, the day they were stored under, and, for
# a row that a batch inserted, that batch and the time it gave.
_REPLAYED = T.ArrayType(T.StructType([
    *ORDERS.fields, T.StructField("_copies", T.LongType()), T.StructField("_old_day", T.DateType()),
    T.StructField("_ins_batch", T.LongType()), T.StructField("_ins_time", T.TimestampNTZType()),
    T.StructField("_changed", T.BooleanType())]))


def _apply_change(rows: Column, change: Column) -> Column:
    """Apply one batch row to its key's rows: update those dated in its window or, without any, insert a row."""
    def inside(row: Column) -> Column:
        return order_date(row["order_datetime"]).between(change["window_start"], change["window_end"])

    def updated(row: Column) -> Column:
        fields = [change[f.name] if f.name in UPDATE_COLUMNS else F.lit(True) if f.name == "_changed" else row[f.name]
                  for f in _REPLAYED.elementType.fields]
        return F.when(inside(row), F.struct(*fields).cast(_REPLAYED.elementType)).otherwise(row)

    none = F.lit(None)
    new = F.struct(none, *[change[c] for c in ORDER_VALUE_COLUMNS], F.lit(1), none, change["batch_id"],
                   change["order_datetime"], F.lit(True)).cast(_REPLAYED.elementType)
    return F.when(F.exists(rows, inside), F.transform(rows, updated)).otherwise(F.concat(rows, F.array(new)))


def replay_batches(orders: DataFrame, batches: DataFrame, start_after: int | None = None, all_named: bool = False) -> DataFrame:
    """The order table after applying every batch in ``batches`` one after
    another, in increasing ``batch_id``, exactly as sequential upserts would.

    Only keys named by a valid batch row are replayed, grouped by key; all
    other rows pass through. Identical stored copies are collapsed to one row
    and a count before the replay and expanded afterwards, so many copies of
    one order do not make a hot group. Inserted rows then get ids: the
    stored maximum, plus their position by batch, time and key. Where ``all_named``
    says that ``orders`` holds no other rows, they aren't looked for.

    Returns the order columns plus ``_changed`` and ``_old_day`` (the stored
    day of a replayed row; NULL for inserted rows).
    """
    if start_after is None:
        start_after = orders.agg(F.max("id")).first()[0] or 0
    valid = with_batch_validity(batches).where("valid").drop("valid")
    if all_named:
        touched, untouched = orders, orders.where(F.lit(False))
    else:
        keys_b = valid.select("order_id").distinct()
        touched = orders.join(keys_b, "order_id", "left_semi")
        untouched = orders.join(keys_b, "order_id", "left_anti")

    none = F.lit(None)
    stored = touched.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).groupBy("order_id").agg(
        F.collect_list(F.struct(*ORDER_COLUMNS, "_copies", order_date("order_datetime"), none, none, F.lit(False)))
        .cast(_REPLAYED).alias("rows"))
    changes = valid.groupBy("order_id").agg(F.sort_array(F.collect_list(
        F.struct("batch_id", "window_start", "window_end", *ORDER_VALUE_COLUMNS))).alias("changes"))
    before = F.coalesce("rows", F.array().cast(_REPLAYED))
    folded = changes.join(stored, "order_id", "left").select(F.inline(F.aggregate("changes", before, _apply_change)))
    # The replayed keys are read several times below (ids, offsets, output):
    # a reliable checkpoint runs the replay once and cuts the lineage.
    checkpoint_root(orders.sparkSession)
    folded = folded.checkpoint()

    kept = (folded.where(F.col("_ins_batch").isNull())
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*ORDER_COLUMNS, "_changed", "_old_day"))
    ins = folded.where(F.col("_ins_batch").isNotNull())
    inserted = number_rows(ins, [], ["_ins_batch", "_ins_time", "order_id"], "_n").select(
        (F.lit(start_after) + F.col("_n")).cast("long").alias("id"), *ORDER_VALUE_COLUMNS, "_changed", "_old_day")
    passed = untouched.select(*ORDER_COLUMNS, F.lit(False).alias("_changed"),
                              order_date("order_datetime").alias("_old_day"))
    return passed.unionByName(kept).unionByName(inserted)
