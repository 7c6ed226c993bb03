"""Approximate reports against exact answers computed on DuckDB."""

from __future__ import annotations

import math

from conftest import duck_rows
from orderlake.plans import marts as P

ENRICHED = """
WITH e AS (
  SELECT o.*, p.product_category FROM shop_orders o
  LEFT JOIN shop_customers c ON o.customer_id = c.id
  LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
  LEFT JOIN shop_products p ON o.product_id = p.id)
"""


def test_distinct_customers_within_five_percent(spark, source_dir):
    exact = {day: n for day, n in duck_rows("SELECT CAST(order_datetime AS DATE), count(DISTINCT customer_id) "
                                            "FROM shop_orders GROUP BY 1", source_dir)}
    got = {r.order_date: r.customers for r in P.approx_distinct_customers_per_day(spark, source_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_quantiles_within_allowed_error(spark, source_dir):
    values = {}
    for cat, v in duck_rows(ENRICHED + "SELECT product_category, net_price FROM e", source_dir).elements():
        values.setdefault(cat, []).append(float(v))
    got = {r.product_category: (r.p50, r.p90) for r in P.approx_order_value_quantiles(spark, source_dir).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for p, est in zip((0.5, 0.9), got[cat]):
            rank = math.ceil(p * n)
            exact = vs[rank - 1]
            close = abs(est - exact) <= 0.05 * abs(exact)
            near_rank = any(vs[r - 1] == est for r in range(max(1, rank - max(1, n // 100)),
                                                            min(n, rank + max(1, n // 100)) + 1))
            assert close or near_rank, (cat, p, est, exact)


def test_sample_estimate_within_its_standard_error(spark, sf_medium):
    from pyspark.sql import functions as F

    est = P.approx_sales_by_product_sample(spark, sf_medium)
    full = P.sales_by_product(spark, sf_medium)
    row = est.agg(F.sum("est_total_net_revenue").alias("e"),
                  F.sqrt(F.sum(F.pow("se_total_net_revenue", 2))).alias("se")).first()
    f = full.agg(F.sum("total_net_revenue")).first()[0]
    # Four standard errors: a wrong estimator fails, sampling noise does not.
    assert abs(float(row.e) - float(f)) <= 4 * row.se
    assert row.se < 0.1 * float(f)


def test_full_sample_is_exact(spark, sf_small):
    from conftest import rows_of
    from orderlake.operators.approx import sampled_sales_by_product
    from orderlake.sources.tables import SourceTables

    s = SourceTables(spark, sf_small)
    est = sampled_sales_by_product(s.orders, s.customers, s.campaigns, s.products, 1.0).select(
        "product_category", "product_name", "est_total_quantity_sold", "est_total_gross_revenue",
        "est_total_discount_given", "est_total_net_revenue")
    assert rows_of(est) == rows_of(P.sales_by_product(spark, sf_small))
