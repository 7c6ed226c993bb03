"""Approximate answers for dashboards over very large order history.

All three use mergeable sketches or sampling, so each task summarises its own
rows and only small summaries cross the network, however skewed the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date
from orderlake.operators.enrich import lookup_projection
from orderlake.operators.joins import left_join_dimension, with_join_weight
from orderlake.operators.marts import PRODUCT_KEYS


def distinct_customers_per_day(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL customers per calendar day.

    A HyperLogLog++ sketch per day; the relative standard error is
    ``relative_error``. Days whose customer ids are all NULL give 0.
    """
    return orders.groupBy(order_date("order_datetime").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("customers"))


def order_value_quantiles(orders: DataFrame, customers: DataFrame, campaigns: DataFrame, products: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of net order value per product
    category, over the enriched rows (an order joined to a repeated
    dimension id counts once per matching row).

    A quantile sketch per category; the rank error is at most
    ``1 / accuracy`` of the category's row count.
    """
    o = orders.select("customer_id", "campaign_id", "product_id", "net_price")
    weighted = with_join_weight(o, [(customers, "customer_id", "id"), (campaigns, "campaign_id", "id")])
    # Repeated dimension ids are rare: copying those few rows keeps the
    # quantiles exact in multiplicity without touching the rest.
    copies = weighted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_w"))))
    labelled = left_join_dimension(copies, lookup_projection(products, "product_id", ["product_category"]),
                                   "product_id")
    q = F.percentile_approx(F.col("net_price").cast("double"), [0.5, 0.9], accuracy)
    return labelled.groupBy("product_category").agg(q.alias("_q")).select(
        "product_category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sampled_sales_by_product(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                             products: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Product mart estimated from a Bernoulli sample of orders.

    Each order is kept with probability ``fraction``; sums over the sample,
    divided by ``fraction``, are unbiased estimates of the full sums. The
    standard error of the net revenue estimate, sqrt((1 - f) * sum(x^2)) / f
    over the sampled orders' contributions x, tells a dashboard how far to trust each row.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    sample = orders.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "customer_id", "campaign_id", "product_id", "quantity", "gross_price", "discount", "net_price")
    weighted = with_join_weight(sample, [(customers, "customer_id", "id"), (campaigns, "campaign_id", "id")])
    w = F.col("_w")
    per_product = weighted.groupBy("product_id").agg(
        F.sum(F.col("quantity") * w).alias("q"), F.sum(F.col("gross_price") * w).alias("g"),
        F.sum(F.col("discount") * w).alias("d"), F.sum(F.col("net_price") * w).alias("n"),
        F.sum(F.pow(F.col("net_price").cast("double") * w, 2)).alias("n2"),
        F.count("*").alias("k"))
    labelled = left_join_dimension(per_product, lookup_projection(products, "product_id", PRODUCT_KEYS),
                                   "product_id")
    mart = labelled.groupBy(*PRODUCT_KEYS).agg(*[F.sum(c).alias(c) for c in ("q", "g", "d", "n", "n2", "k")])
    scale = F.lit(1.0 / fraction)
    return mart.select(
        *PRODUCT_KEYS,
        F.round(F.col("q") * scale).cast("bigint").alias("est_total_quantity_sold"),
        (F.col("g") * scale).cast("decimal(20,2)").alias("est_total_gross_revenue"),
        (F.col("d") * scale).cast("decimal(20,2)").alias("est_total_discount_given"),
        (F.col("n") * scale).cast("decimal(20,2)").alias("est_total_net_revenue"),
        (F.sqrt(F.lit(1.0 - fraction) * F.col("n2")) * scale).alias("se_total_net_revenue"),
        F.col("k").cast("bigint").alias("sampled_rows"),
        F.lit(fraction).alias("sample_fraction"))
