"""Runs of the lake jobs over a source folder, each in a fresh lake.

Every function takes a session and the folder holding the source tables,
creates a new lake under the session's shared checkpoint folder, runs the job
and returns what the job left behind, read back from the lake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date
from orderlake.operators import merge as G
from orderlake.operators import quality as Q
from orderlake.plans import jobs as J
from orderlake.plans.marts import CUSTOMER_PURCHASE_BEHAVIOR_SQL
from orderlake.plans.upkeep import erase_customers as erase
from orderlake.plans.upkeep import standardize_dimensions
from orderlake.schemas import MART_SERVING_TYPES, ORDER_COLUMNS, PRODUCTS, RAW_ORDERS
from orderlake.session import new_work_dir
from orderlake.sources.lake import Lake, read_dataset, snapshot_overwrite, stage
from orderlake.sources.tables import SourceTables

CLASSIFY_CHANGES_SQL = """
WITH b AS (SELECT * FROM order_batches WHERE batch_id = (SELECT min(batch_id) FROM order_batches)),
w AS (SELECT min(window_start) AS s, max(window_end) AS e FROM b),
l AS (SELECT DISTINCT order_id FROM b WHERE order_id IS NOT NULL),
r AS (SELECT DISTINCT order_id FROM shop_orders
      WHERE CAST(order_datetime AS DATE) BETWEEN (SELECT s FROM w) AND (SELECT e FROM w))
SELECT coalesce(l.order_id, r.order_id) AS order_id,
       CASE WHEN l.order_id IS NOT NULL AND r.order_id IS NOT NULL THEN 'both'
            WHEN l.order_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status
FROM l FULL OUTER JOIN r ON l.order_id = r.order_id
"""

_FIRST_BATCH_SQL = """
WITH b AS (SELECT * FROM order_batches WHERE batch_id = (SELECT min(batch_id) FROM order_batches)),
w AS (SELECT min(window_start) AS s, max(window_end) AS e FROM b),
k AS (SELECT DISTINCT order_id FROM shop_orders
      WHERE CAST(order_datetime AS DATE) BETWEEN (SELECT s FROM w) AND (SELECT e FROM w))"""

NEW_ROWS_SQL = _FIRST_BATCH_SQL + """
SELECT order_id, order_datetime, customer_id, campaign_id, product_id, quantity, gross_price, discount, net_price
FROM b WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM k)
"""

MATCHED_ROWS_SQL = _FIRST_BATCH_SQL + """
SELECT order_id, order_datetime, customer_id, campaign_id, product_id, quantity, gross_price, discount, net_price
FROM b WHERE order_id IN (SELECT order_id FROM k)
"""

_VALID_FIRST_BATCH_SQL = _FIRST_BATCH_SQL + """,
v AS (SELECT b.* FROM b
      WHERE order_id IS NOT NULL
        AND CAST(order_datetime AS DATE) BETWEEN window_start AND window_end
        AND order_id IN (SELECT order_id FROM b GROUP BY order_id HAVING count(*) = 1)),
upd AS (
  SELECT o.id, o.order_id,
         CASE WHEN v.order_id IS NULL THEN o.order_datetime ELSE v.order_datetime END AS order_datetime,
         o.customer_id,
         CASE WHEN v.order_id IS NULL THEN o.campaign_id ELSE v.campaign_id END AS campaign_id,
         CASE WHEN v.order_id IS NULL THEN o.product_id ELSE v.product_id END AS product_id,
         CASE WHEN v.order_id IS NULL THEN o.quantity ELSE v.quantity END AS quantity,
         CASE WHEN v.order_id IS NULL THEN o.gross_price ELSE v.gross_price END AS gross_price,
         CASE WHEN v.order_id IS NULL THEN o.discount ELSE v.discount END AS discount,
         CASE WHEN v.order_id IS NULL THEN o.net_price ELSE v.net_price END AS net_price
  FROM shop_orders o
  LEFT JOIN v ON o.order_id = v.order_id
   AND CAST(o.order_datetime AS DATE) BETWEEN v.window_start AND v.window_end
)"""

UPDATE_MATCHED_SQL = _VALID_FIRST_BATCH_SQL + "\nSELECT * FROM upd\n"

UPSERT_ORDERS_SQL = _VALID_FIRST_BATCH_SQL + """
SELECT * FROM upd
UNION ALL
SELECT (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY v.order_datetime, v.order_id) AS id,
       v.order_id, v.order_datetime, v.customer_id, v.campaign_id, v.product_id, v.quantity,
       v.gross_price, v.discount, v.net_price
FROM v WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = v.order_id
                         AND CAST(o.order_datetime AS DATE) BETWEEN v.window_start AND v.window_end)
"""


def _daily_over(orders_sql: str, extra_where: str = "") -> str:
    return f"""
WITH up AS ({orders_sql}),
e AS (SELECT up.* FROM up
      LEFT JOIN shop_customers c ON up.customer_id = c.id
      LEFT JOIN shop_campaigns k ON up.campaign_id = k.id
      LEFT JOIN shop_products p ON up.product_id = p.id {extra_where})
SELECT strftime(CAST(order_datetime AS DATE), '%Y-%m-%d') AS order_date,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(gross_price) AS DECIMAL(20,2)) AS total_gross_revenue,
       CAST(sum(discount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS total_net_revenue
FROM e GROUP BY 1
"""


# Daily mart over the order table after the first batch is upserted.
INCREMENTAL_DAILY_SUMMARY_SQL = _daily_over(UPSERT_ORDERS_SQL)

# Daily mart of one run: only the first batch's window days are in the lake.
RUN_ORDER_WINDOW_SQL = _daily_over(UPSERT_ORDERS_SQL, """
      WHERE CAST(up.order_datetime AS DATE) BETWEEN
            (SELECT min(window_start) FROM order_batches WHERE batch_id = (SELECT min(batch_id) FROM order_batches))
        AND (SELECT max(window_end) FROM order_batches WHERE batch_id = (SELECT min(batch_id) FROM order_batches))""")

INGEST_ORDERS_SQL = """
SELECT *, CAST(order_datetime AS DATE) AS order_date FROM shop_orders
WHERE order_datetime >= TIMESTAMP '2024-02-01 00:00:00' AND order_datetime < TIMESTAMP '2024-02-08 00:00:00'
"""

INGEST_DIMENSIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS dimension, CAST(count(*) AS BIGINT) AS rows_written,
       CAST((SELECT count(*) FROM (SELECT id FROM {table} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
            AS BIGINT) AS repeated_ids,
       CAST(count(*) - count(id) AS BIGINT) AS null_ids FROM {table}"""
    for name, table in (("customer", "shop_customers"), ("campaign", "shop_campaigns"),
                        ("product", "shop_products")))

PARQUET_SCAN_SQL = "SELECT id, product_name, product_category, price FROM shop_products"

BUILD_MARTS_SQL = """
WITH enriched AS (
  SELECT o.*, c.country, c.age, c.job, k.campaign_type, k.platform, p.product_name, p.product_category
  FROM shop_orders o
  LEFT JOIN shop_customers c ON o.customer_id = c.id
  LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
  LEFT JOIN shop_products p ON o.product_id = p.id
), total AS (SELECT CAST(sum(net_price) AS DECIMAL(20,2)) AS t FROM enriched)
SELECT 'sales_by_product' AS mart,
       (SELECT count(*) FROM (SELECT DISTINCT product_category, product_name FROM enriched)) AS rows,
       (SELECT t FROM total) AS total_net_revenue
UNION ALL SELECT 'sales_by_campaign',
       (SELECT count(*) FROM (SELECT DISTINCT campaign_type, platform FROM enriched)), (SELECT t FROM total)
UNION ALL SELECT 'customer_purchase_behavior',
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, country, age, job FROM enriched)), (SELECT t FROM total)
UNION ALL SELECT 'daily_sales_summary',
       (SELECT count(*) FROM (SELECT DISTINCT CAST(order_datetime AS DATE) FROM enriched)), (SELECT t FROM total)
"""

PUBLISH_MART_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {pos} AS position, '{dtype}' AS data_type"
    for table, cols in MART_SERVING_TYPES.items() for pos, (col, dtype) in enumerate(cols, start=1))

# The customer mart once deleted customers have left the orders and the customer snapshot.
ERASE_CUSTOMERS_SQL = CUSTOMER_PURCHASE_BEHAVIOR_SQL.replace("WITH enriched AS (", """
WITH erased AS (SELECT key_id FROM dim_deletions WHERE dimension = 'customer'),
kept_orders AS (SELECT * REPLACE (CASE WHEN customer_id NOT IN (FROM erased) THEN customer_id END AS customer_id)
                FROM shop_orders),
kept_customers AS (SELECT * FROM shop_customers WHERE id NOT IN (FROM erased)),
enriched AS (""").replace("FROM shop_orders o", "FROM kept_orders o").replace("JOIN shop_customers c", "JOIN kept_customers c")

STANDARDIZE_LABELS_SQL = """
WITH l AS (
  SELECT 'country' AS column_name, country AS original FROM shop_customers
  UNION ALL SELECT 'job', job FROM shop_customers
  UNION ALL SELECT 'campaign_type', campaign_type FROM shop_campaigns
  UNION ALL SELECT 'platform', platform FROM shop_campaigns
  UNION ALL SELECT 'product_name', product_name FROM shop_products
  UNION ALL SELECT 'product_category', product_category FROM shop_products
),
s AS (SELECT *, trim(regexp_replace(original, '[\\t-\\r\\x{85}\\p{Z}]+', ' ', 'g')) AS spelling FROM l WHERE original IS NOT NULL),
b AS (SELECT column_name, lower(spelling) AS alike, spelling AS standard FROM s GROUP BY column_name, lower(spelling), spelling
      QUALIFY row_number() OVER (PARTITION BY column_name, lower(spelling) ORDER BY count(*) DESC, spelling) = 1)
SELECT s.column_name, original, standard, count(*) AS row_count
FROM s JOIN b ON s.column_name = b.column_name AND lower(spelling) = alike GROUP BY ALL
"""

DELETE_SET_NULL_SQL = """
SELECT o.id, o.order_id, o.order_datetime, o.customer_id,
       CASE WHEN o.campaign_id IN (SELECT key_id FROM dim_deletions WHERE dimension = 'campaign')
            THEN NULL ELSE o.campaign_id END AS campaign_id,
       o.product_id, o.quantity, o.gross_price, o.discount, o.net_price
FROM shop_orders o
"""


def _s(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _lake(spark: SparkSession, purpose: str) -> Lake:
    return Lake(new_work_dir(spark, purpose))


def _dims(s: SourceTables) -> dict[str, DataFrame]:
    return {"customer": s.customers, "campaign": s.campaigns, "product": s.products}


# --- batch classification (pure) ----------------------------------------------

def classify_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of the first batch and of its window: new, existing or stored only."""
    s = _s(spark, source_dir)
    return G.classify_changes(G.first_batch(s.batches), s.orders)


def _batch_rows(batch: G.Batch) -> DataFrame:
    return batch.rows.select(*[c for c in ORDER_COLUMNS if c != "id"])


def new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the first batch whose key is not stored in its window."""
    s = _s(spark, source_dir)
    b = G.first_batch(s.batches)
    return _batch_rows(G.Batch(G.new_rows(b, s.orders), b.start, b.end, b.batch_id))


def matched_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the first batch whose key is stored in its window."""
    s = _s(spark, source_dir)
    b = G.first_batch(s.batches)
    return _batch_rows(G.Batch(G.matched_rows(b, s.orders), b.start, b.end, b.batch_id))


def update_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order table with the first batch's valid rows applied as updates."""
    s = _s(spark, source_dir)
    return G.update_matched(s.orders, G.first_batch(s.batches))


# --- order store jobs ---------------------------------------------------------------

def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order table after the first batch is upserted into the order store."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "upsert-orders")
    J.load_order_store(s.orders, lake)
    result = J.upsert_order_store(spark, lake, G.first_batch(s.batches))
    return result.table.select(*ORDER_COLUMNS)


def sequential_batch_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order table after every batch is applied in batch order."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "batch-replay")
    J.load_order_store(s.orders, lake)
    return J.replay_into_store(spark, lake, s.batches)


def incremental_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart after the first batch, refreshed only for touched days."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "incremental-daily")
    J.load_order_store(s.orders, lake)
    first, last = J.order_span(s.orders)
    store = J.read_order_store(spark, lake)
    J.ingest_orders(spark, store, lake, first, last)
    J.ingest_dimensions(spark, _dims(s), lake)
    J.enrich_all(spark, lake)
    J.build_marts(spark, lake)
    result = J.upsert_order_store(spark, lake, G.first_batch(s.batches))
    days = result.touched_days
    if days:
        J.refresh_raw_days(spark, lake, days)
        J.enrich_listed_days(spark, lake, days)
        return J.refresh_daily_summary(spark, lake, days)
    return J.read_mart(spark, lake, "daily_sales_summary")


# --- extract, enrich, aggregate, publish --------------------------------------------

def ingest_orders(spark: SparkSession, source_dir: str, start: str = "2024-02-01",
                  end: str = "2024-02-07") -> DataFrame:
    """The raw order layer after landing one date window."""
    return J.ingest_orders(spark, _s(spark, source_dir).orders, _lake(spark, "ingest-orders"), start, end)


def ingest_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key report of the three dimension snapshots, written to the raw layer."""
    return J.ingest_dimensions(spark, _dims(_s(spark, source_dir)), _lake(spark, "ingest-dimensions"))


def _lake_with_raw(spark: SparkSession, s: SourceTables, purpose: str) -> Lake:
    lake = _lake(spark, purpose)
    first, last = J.order_span(s.orders)
    J.ingest_orders(spark, s.orders, lake, first, last)
    J.ingest_dimensions(spark, _dims(s), lake)
    return lake


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table written to ``transform/order`` and read back."""
    s = _s(spark, source_dir)
    return J.enrich_all(spark, _lake_with_raw(spark, s, "enrich-orders"))


def enrich_order_window(spark: SparkSession, source_dir: str, start: str = "2024-02-01",
                        end: str = "2024-02-07") -> DataFrame:
    """The window's rows of the wide table after re-enriching only that window."""
    s = _s(spark, source_dir)
    lake = _lake_with_raw(spark, s, "enrich-window")
    J.enrich_all(spark, lake)
    return J.enrich_days(spark, lake, start, end)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and net revenue of each of the four marts as written."""
    s = _s(spark, source_dir)
    lake = _lake_with_raw(spark, s, "build-marts")
    J.enrich_all(spark, lake)
    return J.build_marts(spark, lake)


def publish_mart_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and serving types of the four published mart tables."""
    s = _s(spark, source_dir)
    lake = _lake_with_raw(spark, s, "publish")
    J.enrich_all(spark, lake)
    J.build_marts(spark, lake)
    J.publish_marts(spark, lake)
    return J.publish_marts(spark, lake)


def run_order_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published daily mart after one full run of the first batch's window."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "run-window")
    J.load_order_store(s.orders, lake)
    return J.run_window(spark, lake, G.first_batch(s.batches), _dims(s))


def backfill_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart after ingesting the whole span in weekly windows."""
    s = _s(spark, source_dir)
    first, last = J.order_span(s.orders)
    return J.backfill(spark, s.orders, _dims(s), _lake(spark, "backfill"), first, last, 7)


def parquet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product snapshot written to the raw layer and read with its schema."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "parquet-scan")
    snapshot_overwrite(s.products, lake.raw_dimension("product"))
    return read_dataset(spark, lake.raw_dimension("product"), PRODUCTS)


def quarantine_invalid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their rule breaches; valid rows are written onward and
    invalid ones to a quarantine folder with their reasons."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "quarantine")
    checked = stage(Q.with_order_reasons(s.orders, _dims(s)), lake.staging("checked-orders"))
    checked.where("valid").select(*ORDER_COLUMNS).write.mode("overwrite").parquet(lake.path("valid", "orders"))
    checked.where("NOT valid").select(*ORDER_COLUMNS, "reasons").write.mode("overwrite").parquet(
        lake.quarantine("orders"))
    valid = spark.read.parquet(lake.path("valid", "orders")).select(
        "id", "order_id", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid"))
    held = spark.read.parquet(lake.quarantine("orders")).select(
        "id", "order_id", "reasons", F.lit(False).alias("valid"))
    return valid.unionByName(held)


def delete_set_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders after applying dimension deletions; refused deletions and the
    reduced dimension snapshots are written to the lake."""
    s = _s(spark, source_dir)
    lake = _lake(spark, "deletions")
    res = Q.apply_deletions(s.orders, s.customers, s.campaigns, s.products, s.deletions)
    res.refused.write.mode("overwrite").parquet(lake.path("reports", "refused_deletions"))
    for name, df in (("customer", res.customers), ("campaign", res.campaigns), ("product", res.products)):
        snapshot_overwrite(df, lake.raw_dimension(name))
    res.orders.write.mode("overwrite").parquet(lake.path("source", "orders_after_deletions"))
    return spark.read.schema(s.orders.schema).parquet(lake.path("source", "orders_after_deletions"))


def erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart of a full lake after the deleted customers are erased from all its layers."""
    s = _s(spark, source_dir)
    lake = _lake_with_raw(spark, s, "erase")
    J.enrich_all(spark, lake)
    J.build_marts(spark, lake)
    erase(spark, lake, s.deletions.where("dimension = 'customer'").select("key_id"))
    return J.customer_mart_with_exact_average(spark, lake)


def raw_window_scan_of(spark: SparkSession, lake: Lake, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows of one window from an existing raw layer."""
    return J.raw_window(spark, lake, start, end).select(*RAW_ORDERS.fieldNames())


def standardize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dimension label with its standard spelling, once the snapshots are written with the standards."""
    return standardize_dimensions(spark, _dims(_s(spark, source_dir)), _lake(spark, "standard-labels"))
