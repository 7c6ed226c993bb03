"""Data quality reports over a source folder.

Each function takes a session and a source folder and returns a lazy
DataFrame. The SQL constants state the same results over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import quality as Q
from orderlake.sources.tables import SourceTables

_TABLES = (("customers", "shop_customers"), ("campaigns", "shop_campaigns"),
           ("products", "shop_products"), ("orders", "shop_orders"))


def _not_null_sql(table: str, src: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, id, '{column}' AS column_name, 'not_null' AS rule "
            f"FROM {src} WHERE {column} IS NULL")


def _length_sql(table: str, src: str, column: str, limit: int) -> str:
    return (f"SELECT '{table}', id, '{column}', 'max_length' FROM {src} WHERE length({column}) > {limit}")


CHECK_COLUMNS_SQL = "\nUNION ALL ".join(
    [_not_null_sql(t, s, c) for t, s, cols in (
        ("customers", "shop_customers", ["id", "country", "age", "job"]),
        ("campaigns", "shop_campaigns", ["id", "campaign_type", "discount", "platform"]),
        ("products", "shop_products", ["id", "product_name", "product_category", "price"]),
        ("orders", "shop_orders", ["id", "order_id", "order_datetime", "customer_id", "product_id", "quantity",
                                   "gross_price", "discount", "net_price"])) for c in cols]
    + [_length_sql(t, s, c, n) for t, s, c, n in (
        ("customers", "shop_customers", "country", 50), ("customers", "shop_customers", "job", 100),
        ("campaigns", "shop_campaigns", "campaign_type", 30), ("campaigns", "shop_campaigns", "platform", 30),
        ("products", "shop_products", "product_name", 100), ("products", "shop_products", "product_category", 30),
        ("orders", "shop_orders", "order_id", 20))])

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS n FROM {s} GROUP BY id HAVING count(*) > 1 OR id IS NULL"
    for t, s in _TABLES)

CHECK_FOREIGN_KEYS_SQL = """
SELECT id, 'customer_id' AS column_name, customer_id AS missing_key FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'campaign_id', campaign_id FROM shop_orders
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM shop_campaigns WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'product_id', product_id FROM shop_orders
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
"""

QUARANTINE_INVALID_ORDERS_SQL = """
WITH r AS (
  SELECT id, order_id, list_filter([
    CASE WHEN id IS NULL OR order_id IS NULL OR order_datetime IS NULL OR customer_id IS NULL
              OR product_id IS NULL OR quantity IS NULL OR gross_price IS NULL OR discount IS NULL
              OR net_price IS NULL THEN 'not_null' END,
    CASE WHEN length(order_id) > 20 THEN 'max_length' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)
         THEN 'missing_customer' END,
    CASE WHEN campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT id FROM shop_campaigns WHERE id IS NOT NULL)
         THEN 'missing_campaign' END,
    CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
         THEN 'missing_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM shop_orders
)
SELECT id, order_id, list_sort(reasons) AS reasons, len(reasons) = 0 AS valid FROM r
"""

DEDUPE_RAW_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders"

PRICE_CONSISTENCY_CHECK_SQL = """
WITH e AS (
  SELECT o.*, CAST(p.price * o.quantity AS DECIMAL(10,2)) AS expected_gross,
         CAST(CAST((CAST(round(p.price * o.quantity * 100) AS BIGINT)
                    * (CASE WHEN o.campaign_id IS NULL THEN 0 ELSE k.discount END) + 50) // 100 AS DECIMAL(18,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS expected_discount
  FROM shop_orders o JOIN shop_products p ON o.product_id = p.id
  LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
  WHERE o.campaign_id IS NULL OR k.id IS NOT NULL
), m AS (
  SELECT id, expected_gross, expected_discount,
         CAST(expected_gross - expected_discount AS DECIMAL(10,2)) AS expected_net,
         list_sort(list_filter([
           CASE WHEN gross_price IS DISTINCT FROM expected_gross THEN 'gross' END,
           CASE WHEN discount IS DISTINCT FROM expected_discount THEN 'discount' END,
           CASE WHEN net_price IS DISTINCT FROM CAST(expected_gross - expected_discount AS DECIMAL(10,2))
                THEN 'net' END], lambda x: x IS NOT NULL)) AS mismatch
  FROM e
)
SELECT * FROM m WHERE len(mismatch) > 0
"""

VALIDATE_BATCHES_SQL = """
WITH k AS (
  SELECT batch_id, order_id, count(*) AS n,
         sum(CASE WHEN CAST(order_datetime AS DATE) BETWEEN window_start AND window_end THEN 1 ELSE 0 END) AS inside
  FROM order_batches GROUP BY batch_id, order_id
)
SELECT batch_id,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN order_id IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_keys,
       CAST(sum(CASE WHEN order_id IS NOT NULL AND n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_keys,
       CAST(sum(n - inside) AS BIGINT) AS outside_window,
       CAST(sum(CASE WHEN order_id IS NOT NULL AND n = 1 THEN inside ELSE 0 END) AS BIGINT) AS valid_rows
FROM k GROUP BY batch_id
"""

TOUCHED_DAYS_PER_BATCH_SQL = """
SELECT DISTINCT b.batch_id, CAST(b.order_datetime AS DATE) AS day
FROM order_batches b
JOIN (SELECT batch_id, order_id FROM order_batches WHERE order_id IS NOT NULL
      GROUP BY batch_id, order_id HAVING count(*) = 1) u
  ON b.batch_id = u.batch_id AND b.order_id = u.order_id
WHERE CAST(b.order_datetime AS DATE) BETWEEN b.window_start AND b.window_end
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


def _dims(s: SourceTables) -> dict[str, DataFrame]:
    return {"customer": s.customers, "campaign": s.campaigns, "product": s.products}


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every NOT NULL and maximum-length breach in the four source tables."""
    s = _s(spark, source_dir)
    out = None
    for table, name in _TABLES:
        part = Q.column_breaches(s.table(name), table)
        out = part if out is None else out.unionByName(part)
    return out


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL primary keys in the four source tables."""
    s = _s(spark, source_dir)
    out = None
    for table, name in _TABLES:
        part = Q.repeated_keys(s.table(name), table)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders naming a customer, campaign or product that does not exist."""
    s = _s(spark, source_dir)
    return Q.foreign_key_breaches(s.orders, _dims(s))


def order_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with the sorted list of rules it breaks and a validity flag."""
    s = _s(spark, source_dir)
    return Q.with_order_reasons(s.orders, _dims(s)).select("id", "order_id", "reasons", "valid")


def dedupe_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order row once."""
    return Q.dedupe_rows(_s(spark, source_dir).orders)


def price_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose amounts disagree with list price, campaign or each other."""
    s = _s(spark, source_dir)
    return Q.price_mismatches(s.orders, s.products, s.campaigns)


def validate_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and defect counts per upsert batch."""
    return Q.batch_validation_report(_s(spark, source_dir).batches)


def touched_days_per_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days each upsert batch changes."""
    return Q.touched_days(_s(spark, source_dir).batches)


def orders_after_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with deleted campaigns cleared; other deletions change no order."""
    s = _s(spark, source_dir)
    return Q.apply_deletions(s.orders, s.customers, s.campaigns, s.products, s.deletions).orders


def refused_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product deletions refused because orders still name them."""
    s = _s(spark, source_dir)
    return Q.apply_deletions(s.orders, s.customers, s.campaigns, s.products, s.deletions).refused
