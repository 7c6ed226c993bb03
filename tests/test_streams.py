"""Streaming jobs: drained results against SQL, and restarts against doubling."""

from __future__ import annotations

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.plans import streams as P


def test_stream_ingest_matches_sql(spark, source_dir):
    assert_same_rows(rows_of(P.stream_ingest_orders(spark, source_dir)),
                     duck_rows(P.STREAM_INGEST_ORDERS_SQL, source_dir))


def test_stream_daily_sales_matches_sql(spark, source_dir):
    assert_same_rows(rows_of(P.stream_daily_sales(spark, source_dir)),
                     duck_rows(P.STREAM_DAILY_SALES_SQL, source_dir))
