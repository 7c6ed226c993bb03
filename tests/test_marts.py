"""The marts and the enrichment joins against plain SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.plans import marts as P

CASES = [
    (P.sales_by_product, P.SALES_BY_PRODUCT_SQL),
    (P.sales_by_campaign, P.SALES_BY_CAMPAIGN_SQL),
    (P.customer_purchase_behavior, P.CUSTOMER_PURCHASE_BEHAVIOR_SQL),
    (P.daily_sales_summary, P.DAILY_SALES_SUMMARY_SQL),
    (P.enriched_rows, P.ENRICHED_PROJECTION_SQL),
    (P.join_customers, P.JOIN_CUSTOMERS_SQL),
    (P.join_campaigns, P.JOIN_CAMPAIGNS_SQL),
    (P.join_products, P.JOIN_PRODUCTS_SQL),
    (P.lookup_projection, P.LOOKUP_PROJECTION_SQL),
    (P.reconcile_mart_totals, P.RECONCILE_MART_TOTALS_SQL),
    (P.serving_schema_cast, P.SERVING_SCHEMA_CAST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, source_dir, query, sql):
    assert_same_rows(rows_of(query(spark, source_dir)), duck_rows(sql, source_dir))


def test_mart_schemas(spark, sf_small):
    assert P.sales_by_product(spark, sf_small).dtypes == [
        ("product_category", "string"), ("product_name", "string"), ("total_quantity_sold", "bigint"),
        ("total_gross_revenue", "decimal(20,2)"), ("total_discount_given", "decimal(20,2)"),
        ("total_net_revenue", "decimal(20,2)")]
    assert P.customer_purchase_behavior(spark, sf_small).dtypes == [
        ("customer_id", "bigint"), ("country", "string"), ("age", "int"), ("job", "string"),
        ("total_orders", "bigint"), ("total_spent", "decimal(20,2)"), ("avg_order_value", "decimal(38,20)"),
        ("last_order_date", "timestamp_ntz")]
    assert P.daily_sales_summary(spark, sf_small).dtypes[0] == ("order_date", "string")


def test_serving_cast_types(spark, sf_small):
    df = P.serving_schema_cast(spark, sf_small)
    assert dict(df.dtypes) == {
        "customer_id": "bigint", "country": "string", "age": "bigint", "job": "string",
        "total_orders": "bigint", "total_spent": "decimal(38,9)", "avg_order_value": "decimal(38,9)",
        "last_order_date": "timestamp_ntz"}
