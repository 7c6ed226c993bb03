"""Lake jobs and batch operations against SQL over the source tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.plans import checks as C
from orderlake.plans import marts as Ma
from orderlake.plans import workflows as W

CASES = [
    (W.classify_changes, W.CLASSIFY_CHANGES_SQL),
    (W.new_rows, W.NEW_ROWS_SQL),
    (W.matched_rows, W.MATCHED_ROWS_SQL),
    (W.update_matched, W.UPDATE_MATCHED_SQL),
    (W.upsert_orders, W.UPSERT_ORDERS_SQL),
    (W.incremental_daily_summary, W.INCREMENTAL_DAILY_SUMMARY_SQL),
    (W.run_order_window, W.RUN_ORDER_WINDOW_SQL),
    (W.ingest_orders, W.INGEST_ORDERS_SQL),
    (W.ingest_dimensions, W.INGEST_DIMENSIONS_SQL),
    (W.enrich_orders, Ma.ENRICHED_PROJECTION_SQL),
    (W.build_marts, W.BUILD_MARTS_SQL),
    (W.publish_mart_tables, W.PUBLISH_MART_TABLES_SQL),
    (W.backfill_windows, Ma.DAILY_SALES_SUMMARY_SQL),
    (W.parquet_scan, W.PARQUET_SCAN_SQL),
    (W.quarantine_invalid_orders, C.QUARANTINE_INVALID_ORDERS_SQL),
    (W.delete_set_null, W.DELETE_SET_NULL_SQL),
    (W.enrich_order_window, Ma.ENRICH_ORDER_WINDOW_SQL),
    (W.erase_customers, W.ERASE_CUSTOMERS_SQL),
]


def test_published_tables_serve_the_mart_rows(spark, sf_small):
    from orderlake.plans import jobs as J
    from orderlake.session import new_work_dir
    from orderlake.sources.lake import Lake
    from orderlake.sources.tables import SourceTables

    s = SourceTables(spark, sf_small)
    lake = Lake(new_work_dir(spark, "publish-test"))
    first, last = J.order_span(s.orders)
    J.ingest_orders(spark, s.orders, lake, first, last)
    J.ingest_dimensions(spark, {"customer": s.customers, "campaign": s.campaigns, "product": s.products}, lake)
    J.enrich_all(spark, lake)
    J.build_marts(spark, lake)
    J.publish_marts(spark, lake, "order_analytic_test")
    J.publish_marts(spark, lake, "order_analytic_test")
    for name, sql in (("sales_by_product", Ma.SALES_BY_PRODUCT_SQL),
                      ("customer_purchase_behavior", Ma.SERVING_SCHEMA_CAST_SQL),
                      ("daily_sales_summary", Ma.DAILY_SALES_SUMMARY_SQL)):
        assert_same_rows(rows_of(spark.table(f"order_analytic_test.{name}")), duck_rows(sql, sf_small))


def test_empty_or_missing_folder_reads_as_empty(spark, workdir):
    from orderlake.schemas import PRODUCTS
    from orderlake.sources.lake import read_dataset

    import os
    os.makedirs(f"{workdir}/empty", exist_ok=True)
    for path in (f"{workdir}/empty", f"{workdir}/missing"):
        df = read_dataset(spark, path, PRODUCTS)
        assert df.count() == 0 and df.schema == PRODUCTS


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, source_dir, query, sql):
    assert_same_rows(rows_of(query(spark, source_dir)), duck_rows(sql, source_dir))
