"""Comparisons of two states of the order table."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_window, order_date
from orderlake.schemas import MONEY_SUM, ORDER_COLUMNS


def restated_revenue(orders: DataFrame, replayed: DataFrame) -> DataFrame:
    """How far batches changed each day's revenue, and whether through new or through corrected orders.

    ``replayed`` is what ``replay_batches`` makes of ``orders``. Only rows that a batch named are compared with
    what was stored; ids above the stored ones are new orders.
    """
    new = F.col("id") > F.lit(orders.agg(F.max("id")).first()[0] or 0)
    stored = orders.select(*[F.col(c).alias(f"_{c}") for c in ORDER_COLUMNS])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_COLUMNS if c != "id"])
    corrected = replayed.where(F.col("_changed") & ~new).join(stored, (F.col("id") == F.col("_id")) & same, "left_anti")

    def measured(rows: DataFrame, **measures: Column) -> DataFrame:
        names = ("revenue_before", "new_orders", "new_revenue", "corrected_orders", "revenue_after")
        return rows.select(order_date("order_datetime").alias("order_date"), *[
            measures.get(n, F.lit(0)).cast("long" if n.endswith("orders") else "decimal(10,2)").alias(n) for n in names])

    net = F.col("net_price")
    rows = measured(orders, revenue_before=net).unionByName(measured(corrected, corrected_orders=F.lit(1))).unionByName(
        measured(replayed, revenue_after=net, new_orders=F.when(new, 1).otherwise(0), new_revenue=F.when(new, net).otherwise(0)))
    days = rows.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in rows.columns[1:]])
    by_correction = F.col("revenue_after") - F.col("revenue_before") - F.col("new_revenue")
    money = lambda c: F.col(c).cast(MONEY_SUM).alias(c)
    return days.select("order_date", money("revenue_before"), "new_orders", money("new_revenue"), "corrected_orders",
                       by_correction.cast(MONEY_SUM).alias("corrected_revenue"), money("revenue_after"))


def orders_on(orders: DataFrame, days: list[dt.date]) -> DataFrame:
    """The orders of the given days. The scan skips what lies outside their span."""
    if not days:
        return orders.limit(0)
    return orders.where(in_window("order_datetime", min(days), max(days)) & order_date("order_datetime").isin(days))


def _sides(source: DataFrame, stored: DataFrame) -> DataFrame:
    in_source = source.select(order_date("order_datetime").alias("order_date"), *ORDER_COLUMNS, F.lit(1).alias("source"), F.lit(0).alias("raw"))
    return in_source.unionByName(stored.select("order_date", *ORDER_COLUMNS, F.lit(0).alias("source"), F.lit(1).alias("raw")))


def differing_days(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Days on which ``stored``, with its day column ``order_date``, doesn't hold exactly the rows of ``source``.

    Returns ``order_date, source_rows, raw_rows, missing_rows, surplus_rows``; each copy of a row matches one
    copy. Two 64-bit sums over each day's rows, which need no shuffle of rows, tell the days that differ; only
    their rows are matched one by one.
    """
    both = _sides(source, stored)
    # Hashes pass over NULLs, so the places of NULLs are hashed as well.
    values = [*map(F.col, ORDER_COLUMNS), *[F.col(c).isNull() for c in ORDER_COLUMNS]]
    sums = [F.sum((F.col("source") - F.col("raw")) * F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    found = both.groupBy("order_date").agg(F.sum(F.col("source") - F.col("raw")).alias("rows"), *[s.alias(f"s{i}") for i, s in enumerate(sums)]) \
        .where("rows != 0 OR s0 != 0 OR s1 != 0").select("order_date").collect()
    days = [r.order_date for r in found]
    on_days = _sides(orders_on(source, days), stored.where(F.col("order_date").isin(days)))
    copies = on_days.groupBy("order_date", *ORDER_COLUMNS).agg(F.sum("source").alias("source"), F.sum("raw").alias("raw"))
    beyond = lambda one, other: F.sum(F.greatest(F.col(one) - F.col(other), F.lit(0)))
    return copies.groupBy("order_date").agg(
        F.sum("source").alias("source_rows"), F.sum("raw").alias("raw_rows"),
        beyond("source", "raw").alias("missing_rows"), beyond("raw", "source").alias("surplus_rows"))
