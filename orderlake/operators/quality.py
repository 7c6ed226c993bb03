"""Integrity checks that the operational database enforced and Parquet does not.

Each check returns the offending rows rather than failing, so a run can report
or quarantine them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date
from orderlake.functions.money import discount_amount, gross_price, net_price
from orderlake.operators.enrich import lookup_projection
from orderlake.operators.joins import left_join_dimension
from orderlake.schemas import MAX_LENGTHS, NULLABLE_COLUMNS

FOREIGN_KEYS = [("customer_id", "customer"), ("campaign_id", "campaign"), ("product_id", "product")]


def column_breaches(df: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """One row per breach of a ``NOT NULL`` or maximum-length rule in ``df``:
    ``table_name, id, column_name, rule``. Lengths count characters."""
    checks: list[Column] = []
    for c in df.columns:
        if c not in NULLABLE_COLUMNS[table]:
            checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                              F.lit("not_null").alias("rule"))))
        limit = MAX_LENGTHS[table].get(c)
        if limit is not None:
            checks.append(F.when(F.char_length(F.col(c)) > limit, F.struct(
                F.lit(c).alias("column_name"), F.lit("max_length").alias("rule"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(id_col).cast("bigint").alias("id"), F.explode(found).alias("b"))
            .select(F.lit(table).alias("table_name"), "id", "b.column_name", "b.rule"))


def repeated_keys(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """``table_name, id, n`` for every key held by more than one row, and for
    NULL if any row lacks a key."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col(key).isNull()).select(
        F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("id"), "n")


def with_missing_references(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``_missing_<dimension>``: whether a non-NULL reference is no id of its dimension.

    ``dims`` maps ``customer``, ``campaign`` and ``product`` to their tables. The
    orders are read once, and each dimension joins as its distinct ids.
    """
    for fk, name in FOREIGN_KEYS:
        known = dims[name].select(F.col("id").alias(fk)).distinct().withColumn("_known", F.lit(True))
        orders = (left_join_dimension(orders, known, fk)
                  .withColumn(f"_missing_{name}", F.col(fk).isNotNull() & F.col("_known").isNull())
                  .drop("_known"))
    return orders


def foreign_key_breaches(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``id, column_name, missing_key`` for every order naming a missing key.

    A NULL reference passes; a repeated dimension id counts as present.
    """
    breaches = F.array(*[
        F.when(F.col(f"_missing_{name}"), F.struct(F.lit(fk).alias("column_name"), F.col(fk).alias("missing_key")))
        for fk, name in FOREIGN_KEYS])
    narrow = orders.select("id", *[fk for fk, _ in FOREIGN_KEYS])
    return (with_missing_references(narrow, dims)
            .select("id", F.explode(F.filter(breaches, lambda x: x.isNotNull())).alias("b"))
            .select("id", "b.column_name", "b.missing_key"))


def with_order_reasons(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons`` (sorted, distinct) and ``valid`` to every order row.

    Reasons: ``not_null`` for a NULL required column, ``max_length`` for an
    over-long ``order_id``, ``missing_customer``, ``missing_campaign`` and
    ``missing_product`` for a non-NULL reference absent from its dimension.
    """
    flags = [F.when(F.col(f"_missing_{name}"), F.lit(f"missing_{name}")) for _, name in FOREIGN_KEYS]
    required = [c for c in orders.columns if c not in NULLABLE_COLUMNS["orders"]]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    not_null = F.when(any_null, F.lit("not_null"))
    too_long = F.when(F.char_length("order_id") > MAX_LENGTHS["orders"]["order_id"], F.lit("max_length"))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(not_null, too_long, *flags),
                                                     lambda x: x.isNotNull())))
    return (with_missing_references(orders, dims).withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop(*[f"_missing_{name}" for _, name in FOREIGN_KEYS]))


# Rows that a task compares with each other; it holds the distinct ones in memory.
ROWS_COMPARED = 250_000


def dedupe_rows(df: DataFrame, rows_per_task: int = ROWS_COMPARED) -> DataFrame:
    """Each distinct row once.

    Rows are dealt over as many tasks as their number asks for, and only then compared, so a task's memory doesn't
    grow with the table. Copies of a row meet in one task, which holds one of them. The rows are counted first, so
    this is meant for stored rows, not for the outcome of a long computation.
    """
    return df.repartition(df.count() // rows_per_task + 1, *df.columns).dropDuplicates()


def price_mismatches(orders: DataFrame, products: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders whose stored amounts differ from current list price and campaign
    percentage, or from each other.

    Only orders whose product exists and whose campaign is NULL or exists are
    judged. ``mismatch`` lists the differing stored columns, sorted.
    """
    priced = orders.join(lookup_projection(products, "product_id", ["price"]), "product_id")
    camp = lookup_projection(campaigns, "campaign_id", ["discount"]).withColumnRenamed(
        "discount", "_pct").withColumn("_camp_found", F.lit(True))
    priced = left_join_dimension(priced, camp, "campaign_id").where(
        F.col("campaign_id").isNull() | F.col("_camp_found").isNotNull())
    pct = F.when(F.col("campaign_id").isNull(), F.lit(0)).otherwise(F.col("_pct"))
    exp = (priced.withColumn("expected_gross", gross_price("price", "quantity"))
           .withColumn("expected_discount", discount_amount("expected_gross", pct))
           .withColumn("expected_net", net_price("expected_gross", "expected_discount")))
    diffs = F.filter(F.array(
        F.when(~F.col("gross_price").eqNullSafe(F.col("expected_gross")), F.lit("gross")),
        F.when(~F.col("discount").eqNullSafe(F.col("expected_discount")), F.lit("discount")),
        F.when(~F.col("net_price").eqNullSafe(F.col("expected_net")), F.lit("net"))),
        lambda x: x.isNotNull())
    return (exp.withColumn("mismatch", F.array_sort(diffs))
            .where(F.size("mismatch") > 0)
            .select("id", "expected_gross", "expected_discount", "expected_net", "mismatch"))


# --- upsert batches ----------------------------------------------------------

def batch_key_counts(batches: DataFrame) -> DataFrame:
    """``batch_id, order_id, n``: how often each non-NULL key occurs in its batch."""
    return (batches.where(F.col("order_id").isNotNull())
            .groupBy("batch_id", "order_id").agg(F.count(F.lit(1)).alias("n")))


def batch_in_window() -> Column:
    d = order_date("order_datetime")
    return (d >= F.col("window_start")) & (d <= F.col("window_end"))


def with_batch_validity(batches: DataFrame) -> DataFrame:
    """Add ``valid``: the row's key is non-NULL, occurs once in its batch, and
    the row is dated inside its batch's window. Invalid rows are never applied."""
    repeated = batch_key_counts(batches).where(F.col("n") > 1).select(
        "batch_id", "order_id", F.lit(True).alias("_repeated"))
    flagged = batches.join(repeated, ["batch_id", "order_id"], "left")
    valid = F.col("order_id").isNotNull() & F.col("_repeated").isNull() & F.coalesce(batch_in_window(), F.lit(False))
    return flagged.withColumn("valid", valid).drop("_repeated").select(*batches.columns, "valid")


def batch_validation_report(batches: DataFrame) -> DataFrame:
    """Per batch: rows, NULL keys, repeated keys, rows outside the window and
    valid rows. Two aggregation levels, both partially aggregated map-side."""
    per_key = batches.groupBy("batch_id", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(batch_in_window(), 1).otherwise(0)).alias("inside"))
    key = F.col("order_id")
    return per_key.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(key.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_keys"),
        F.sum(F.when(key.isNotNull() & (F.col("n") > 1), 1).otherwise(0)).cast("bigint").alias("repeated_keys"),
        F.sum(F.col("n") - F.col("inside")).cast("bigint").alias("outside_window"),
        F.sum(F.when(key.isNotNull() & (F.col("n") == 1), F.col("inside")).otherwise(0)).cast("bigint")
        .alias("valid_rows"),
    )


def touched_days(batches: DataFrame) -> DataFrame:
    """``batch_id, day`` for each day among a batch's valid rows."""
    valid = with_batch_validity(batches).where("valid")
    return valid.select("batch_id", order_date("order_datetime").alias("day")).distinct()


# --- deletions ---------------------------------------------------------------

@dataclass
class DeletionResult:
    orders: DataFrame
    customers: DataFrame
    campaigns: DataFrame
    products: DataFrame
    refused: DataFrame


def apply_deletions(orders: DataFrame, customers: DataFrame, campaigns: DataFrame, products: DataFrame,
                    deletions: DataFrame) -> DeletionResult:
    """Apply deleted dimension keys the way the source database's constraints do.

    A deleted campaign is cleared from its orders (``ON DELETE SET NULL``). A
    customer or product still named by an order cannot be deleted: such a
    deletion is refused and reported, and changes nothing. Deleting a key twice
    is the same as once. Accepted deletions leave the dimension snapshots.
    """
    keys = deletions.select("dimension", "key_id").distinct()

    def deleted(name: str) -> DataFrame:
        return keys.where(F.col("dimension") == name).select("key_id")

    camp_del = deleted("campaign").select(F.col("key_id").alias("campaign_id"), F.lit(True).alias("_gone"))
    cleared = left_join_dimension(orders, camp_del, "campaign_id")
    new_orders = cleared.withColumn(
        "campaign_id", F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("campaign_id"))
    ).select(*orders.columns)

    refused = None
    accepted: dict[str, DataFrame] = {}
    for fk, name in (("customer_id", "customer"), ("product_id", "product")):
        asked = deleted(name)
        referenced = orders.select(F.col(fk).alias("key_id")).where(F.col("key_id").isNotNull()).distinct()
        ref = asked.join(referenced, "key_id", "left_semi")
        rep = ref.select(F.lit(name).alias("dimension"), "key_id")
        refused = rep if refused is None else refused.unionByName(rep)
        accepted[name] = asked.join(referenced, "key_id", "left_anti")
    accepted["campaign"] = deleted("campaign")

    def keep(dim: DataFrame, name: str) -> DataFrame:
        return dim.join(accepted[name].withColumnRenamed("key_id", "id"), "id", "left_anti")

    return DeletionResult(new_orders, keep(customers, "customer"), keep(campaigns, "campaign"),
                          keep(products, "product"), refused)
