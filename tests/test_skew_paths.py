"""Joins and reports when no side may be broadcast and a key is hot."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.plans import checks, marts


@pytest.fixture()
def no_broadcast(spark):
    # Thresholds that make a few rows count as a skewed partition.
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16b",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16b"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = [
    (marts.join_customers, marts.JOIN_CUSTOMERS_SQL),
    (marts.enriched_rows, marts.ENRICHED_PROJECTION_SQL),
    (marts.sales_by_product, marts.SALES_BY_PRODUCT_SQL),
    (marts.customer_purchase_behavior, marts.CUSTOMER_PURCHASE_BEHAVIOR_SQL),
    (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_split_joins_are_exact(spark, no_broadcast, sf_odd, query, sql):
    assert_same_rows(rows_of(query(spark, sf_odd)), duck_rows(sql, sf_odd))


def test_adaptive_plan_spreads_the_hot_key(spark, no_broadcast, sf_odd):
    from pyspark.sql import functions as F

    from orderlake.operators.enrich import join_customers
    from orderlake.sources.tables import SourceTables

    s = SourceTables(spark, sf_odd)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined = join_customers(s.orders.repartition(8), s.customers)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    hot = joined.where(F.col("customer_id") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert hot > 1


def test_large_dimensions_do_not_shuffle_orders_for_weights(spark, sf_medium):
    from orderlake.plans import marts

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # below the customer file, above that of its repeated ids
    try:
        plan = marts.daily_sales_summary(spark, sf_medium)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1  # of the daily sums
