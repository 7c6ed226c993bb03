"""The four sales marts.

Two forms are offered for each mart. The ``*_of`` functions aggregate an
already enriched (wide) table, as the refine step of the lake does. The
``*_from_sources`` functions compute the same rows straight from the source
tables without materialising the wide table: orders are aggregated by the
single key a mart needs before its labels are joined, so the shuffle carries
one row per key instead of every order. Dimension ids that occur more than
once multiply order rows in the wide table; the few such ids are looked up
first and applied as an exact integer weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import day_label
from orderlake.operators.enrich import lookup_projection
from orderlake.operators.joins import left_join_dimension, with_join_weight
from orderlake.schemas import AVG_EXACT, MONEY_SUM

PRODUCT_KEYS = ["product_category", "product_name"]
CAMPAIGN_KEYS = ["campaign_type", "platform"]
CUSTOMER_KEYS = ["customer_id", "country", "age", "job"]


def _money_sum(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY_SUM)


def average_order_value(total_spent: Column, total_orders: Column) -> Column:
    """Exact decimal quotient, half up at 20 decimals; NULL for zero orders."""
    return F.try_divide(total_spent, total_orders.cast("decimal(20,0)")).cast(AVG_EXACT)


# --- marts over the wide table ---------------------------------------------

def sales_by_product_of(enriched: DataFrame) -> DataFrame:
    """Quantity and revenue per product category and name."""
    return enriched.groupBy(*PRODUCT_KEYS).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        _money_sum("gross_price").alias("total_gross_revenue"),
        _money_sum("discount").alias("total_discount_given"),
        _money_sum("net_price").alias("total_net_revenue"),
    )


def sales_by_campaign_of(enriched: DataFrame) -> DataFrame:
    """Order count and revenue per campaign type and platform."""
    return enriched.groupBy(*CAMPAIGN_KEYS).agg(
        F.count("order_id").alias("total_orders"),
        _money_sum("gross_price").alias("total_gross_revenue"),
        _money_sum("discount").alias("total_discount"),
        _money_sum("net_price").alias("total_net_revenue"),
    )


def customer_purchase_behavior_of(enriched: DataFrame) -> DataFrame:
    """Order count, spend, average order value and latest order per customer."""
    agg = enriched.groupBy(*CUSTOMER_KEYS).agg(
        F.count("order_id").alias("total_orders"),
        _money_sum("net_price").alias("total_spent"),
        F.max("order_datetime").alias("last_order_date"),
    )
    return agg.select(*CUSTOMER_KEYS, "total_orders", "total_spent",
                      average_order_value(F.col("total_spent"), F.col("total_orders")).alias("avg_order_value"),
                      "last_order_date")


def daily_sales_summary_of(enriched: DataFrame) -> DataFrame:
    """Orders, quantity and revenue per calendar day, the day as text."""
    return enriched.groupBy(day_label("order_datetime").alias("order_date")).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        _money_sum("gross_price").alias("total_gross_revenue"),
        _money_sum("discount").alias("total_discount"),
        _money_sum("net_price").alias("total_net_revenue"),
    )


# --- the same marts straight from the source tables -------------------------

def _wsum(c: str) -> Column:
    return F.sum(F.col(c) * F.col("_w"))


def _wcount(c: str) -> Column:
    return F.sum(F.when(F.col(c).isNotNull(), F.col("_w")).otherwise(F.lit(0)))


def sales_by_product_from_sources(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """``sales_by_product_of(enrich_orders(...))`` without the wide table."""
    o = orders.select("customer_id", "campaign_id", "product_id", "quantity", "gross_price", "discount",
                      "net_price")
    per_product = with_join_weight(
        o, [(customers, "customer_id", "id"), (campaigns, "campaign_id", "id")]).groupBy("product_id").agg(
        _wsum("quantity").alias("q"), _wsum("gross_price").alias("g"),
        _wsum("discount").alias("d"), _wsum("net_price").alias("n"))
    labelled = left_join_dimension(per_product, lookup_projection(products, "product_id", PRODUCT_KEYS),
                                   "product_id")
    return labelled.groupBy(*PRODUCT_KEYS).agg(
        F.sum("q").cast("bigint").alias("total_quantity_sold"),
        _money_sum("g").alias("total_gross_revenue"),
        _money_sum("d").alias("total_discount_given"),
        _money_sum("n").alias("total_net_revenue"),
    )


def sales_by_campaign_from_sources(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """``sales_by_campaign_of(enrich_orders(...))`` without the wide table."""
    o = orders.select("order_id", "customer_id", "campaign_id", "product_id", "gross_price", "discount",
                      "net_price")
    per_campaign = with_join_weight(
        o, [(customers, "customer_id", "id"), (products, "product_id", "id")]).groupBy("campaign_id").agg(
        _wcount("order_id").alias("c"), _wsum("gross_price").alias("g"),
        _wsum("discount").alias("d"), _wsum("net_price").alias("n"))
    labelled = left_join_dimension(per_campaign, lookup_projection(campaigns, "campaign_id", CAMPAIGN_KEYS),
                                   "campaign_id")
    return labelled.groupBy(*CAMPAIGN_KEYS).agg(
        F.sum("c").cast("bigint").alias("total_orders"),
        _money_sum("g").alias("total_gross_revenue"),
        _money_sum("d").alias("total_discount"),
        _money_sum("n").alias("total_net_revenue"),
    )


def customer_purchase_behavior_from_sources(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                                            products: DataFrame) -> DataFrame:
    """``customer_purchase_behavior_of(enrich_orders(...))`` without the wide
    table. Orders collapse to one row per customer id before the customer
    join, so a customer holding a large share of orders is no hot spot."""
    o = orders.select("order_id", "order_datetime", "customer_id", "campaign_id", "product_id", "net_price")
    per_customer = with_join_weight(
        o, [(campaigns, "campaign_id", "id"), (products, "product_id", "id")]).groupBy("customer_id").agg(
        _wcount("order_id").alias("c"), _wsum("net_price").alias("n"),
        F.max("order_datetime").alias("t"))
    labelled = left_join_dimension(per_customer,
                                   lookup_projection(customers, "customer_id", CUSTOMER_KEYS[1:]),
                                   "customer_id")
    agg = labelled.groupBy(*CUSTOMER_KEYS).agg(
        F.sum("c").cast("bigint").alias("total_orders"),
        _money_sum("n").alias("total_spent"),
        F.max("t").alias("last_order_date"),
    )
    return agg.select(*CUSTOMER_KEYS, "total_orders", "total_spent",
                      average_order_value(F.col("total_spent"), F.col("total_orders")).alias("avg_order_value"),
                      "last_order_date")


def daily_sales_summary_from_sources(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                                     products: DataFrame) -> DataFrame:
    """``daily_sales_summary_of(enrich_orders(...))`` without the wide table."""
    o = orders.select("order_id", "order_datetime", "customer_id", "campaign_id", "product_id", "quantity",
                      "gross_price", "discount", "net_price")
    w = with_join_weight(o, [(customers, "customer_id", "id"), (campaigns, "campaign_id", "id"),
                             (products, "product_id", "id")])
    return w.groupBy(day_label("order_datetime").alias("order_date")).agg(
        _wcount("order_id").cast("bigint").alias("total_orders"),
        _wsum("quantity").cast("bigint").alias("total_quantity_sold"),
        _money_sum(_wsum_expr("gross_price")).alias("total_gross_revenue"),
        _money_sum(_wsum_expr("discount")).alias("total_discount"),
        _money_sum(_wsum_expr("net_price")).alias("total_net_revenue"),
    )


def _wsum_expr(c: str) -> Column:
    return F.col(c) * F.col("_w")


# --- serving types and checks ----------------------------------------------

def serving_customer_mart(mart: DataFrame) -> DataFrame:
    """The customer mart cast to the types its SQL table serves.

    Integers widen to ``bigint`` and money to ``decimal(38,9)``; the average is
    recomputed from the exact totals and rounded half up to 9 decimals, so it
    never depends on an earlier rounding.
    """
    return mart.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "country",
        F.col("age").cast("bigint").alias("age"),
        "job",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_spent").cast("decimal(38,9)").alias("total_spent"),
        F.round(F.try_divide(F.col("total_spent"), F.col("total_orders").cast("decimal(20,0)")), 9)
        .cast("decimal(38,9)").alias("avg_order_value"),
        "last_order_date",
    )


def reconcile_totals(enriched_net: DataFrame, product: DataFrame, campaign: DataFrame, customer: DataFrame,
                     daily: DataFrame) -> DataFrame:
    """One row comparing net revenue of the wide table with each mart."""
    parts = [(enriched_net, "net_price", "enriched_net"), (product, "total_net_revenue", "product_net"),
             (campaign, "total_net_revenue", "campaign_net"), (customer, "total_spent", "customer_net"),
             (daily, "total_net_revenue", "daily_net")]
    stacked = None
    for df, col, name in parts:
        part = df.agg(_money_sum(col).alias("net")).select(F.lit(name).alias("source"), "net")
        stacked = part if stacked is None else stacked.unionByName(part)
    zero = F.lit(0).cast(MONEY_SUM)
    row = stacked.agg(*[
        F.coalesce(F.max(F.when(F.col("source") == name, F.col("net"))), zero).alias(name)
        for _, _, name in parts])
    e = F.col("enriched_net")
    agree = ((e == F.col("product_net")) & (e == F.col("campaign_net")) & (e == F.col("customer_net"))
             & (e == F.col("daily_net")))
    return row.withColumn("agree", agree)
