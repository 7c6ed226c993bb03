"""Analyses and attribute histories against SQL over the source tables."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.operators.analysis import products_bought_together
from orderlake.plans import analysis as A

CASES = [
    (A.build_customer_history, A.BUILD_CUSTOMER_HISTORY_SQL),
    (A.customer_mart_by_id, A.CUSTOMER_MART_BY_ID_SQL),
    (A.enrich_orders_at_order_time, A.ENRICH_AT_ORDER_TIME_SQL),
    (A.score_customers, A.SCORE_CUSTOMERS_SQL),
    (A.customer_retention, A.CUSTOMER_RETENTION_SQL),
    (A.category_sales_trend, A.CATEGORY_SALES_TREND_SQL),
    (A.products_bought_together, A.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (A.sales_cube, A.SALES_CUBE_SQL),
    (A.campaign_acquisition, A.CAMPAIGN_ACQUISITION_SQL),
    (A.forecast_product_demand, A.FORECAST_PRODUCT_DEMAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, source_dir, query, sql):
    assert_same_rows(rows_of(query(spark, source_dir)), duck_rows(sql, source_dir))


def test_cube_counts_customers_without_a_row_for_each_subset(spark):
    from orderlake.operators.analysis import sales_cube

    wide = spark.createDataFrame(
        [(c, dt.datetime(2024, m, 1), country, "A", None, f"O{c}{m}", 1, decimal.Decimal(5))
         for c, country in ((1, "X"), (2, "X"), (None, None)) for m in (1, 2)],
        "customer_id long, order_datetime timestamp_ntz, country string, product_category string, platform string, "
        "order_id string, quantity int, net_price decimal(10,2)")
    cube = sales_cube(wide)
    assert "inline" not in cube._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.grouped_by, r.order_month, r.country): (r.total_orders, r.customers) for r in cube.collect()}
    assert found["", None, None] == (6, 2) and found["order_month", "2024-01", None] == (3, 2)
    assert found["country", None, "X"] == (4, 2) and found["country", None, None] == (2, 0)


def test_large_basket_pairs_every_product_once(spark):
    """Made-up baskets that are paired in several pieces, without comparing each product with all others."""
    rows = [(basket, product) for basket, size in ((1, 70), (2, 33), (3, 1)) for product in range(size)]
    orders = spark.createDataFrame([(c, p, dt.datetime(2024, 1, 1)) for c, p in rows * 2], "customer_id long, product_id long, order_datetime timestamp_ntz")
    found = products_bought_together(orders, most=100)
    assert "lambda" not in found._jdf.queryExecution().optimizedPlan().toString()
    shared = {(r.product_id, r.other_product_id): r.shared_baskets for r in found.collect()}
    assert shared == {(a, b): 1 + (a < 33 and b < 33) for a in range(70) for b in range(70) if a != b}
