"""Streaming runs over a source folder, each in a fresh lake.

The source table file is read as a stream of arriving files; every run
drains what is available and stops, leaving its checkpoint in the lake so a
later run continues where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake
from orderlake.streaming import orders as S

STREAM_INGEST_ORDERS_SQL = "SELECT *, CAST(order_datetime AS DATE) AS order_date FROM shop_orders"

STREAM_DAILY_SALES_SQL = """
SELECT strftime(CAST(order_datetime AS DATE), '%Y-%m-%d') AS order_date,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(gross_price) AS DECIMAL(20,2)) AS total_gross_revenue,
       CAST(sum(discount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS total_net_revenue
FROM shop_orders GROUP BY 1
"""


def table_files(source_dir: str, name: str) -> str:
    """A path pattern for one source table that the file stream source accepts.

    The stream source needs a folder or a glob; a one-character class turns
    the table's own path into a glob that matches just that file or folder.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def stream_ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw layer after streaming every order in, read back."""
    lake = Lake(new_work_dir(spark, "stream-ingest"))
    q = S.start_order_ingest(spark, table_files(source_dir, "shop_orders"), lake,
                             lake.path("checkpoints", "ingest"))
    q.awaitTermination()
    return S.read_streamed_raw(spark, lake)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streamed daily mart once the order stream is drained."""
    lake = Lake(new_work_dir(spark, "stream-daily"))
    mart = lake.mart("daily_sales_summary_stream")
    q = S.start_daily_sales(spark, table_files(source_dir, "shop_orders"), mart,
                            lake.path("checkpoints", "daily"))
    q.awaitTermination()
    return S.read_daily_mart(spark, mart)
