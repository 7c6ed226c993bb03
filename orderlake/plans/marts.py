"""Mart reports computed from a source folder.

Each function takes a session and the folder holding the source tables and
returns a lazy DataFrame. The SQL constants state the same results in plain
SQL over the source tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import approx as A
from orderlake.operators import enrich as E
from orderlake.operators import marts as M
from orderlake.sources.tables import SourceTables

# The wide table in SQL: every order left-joined to its three dimensions.
ENRICHED_ROWS_SQL = """
WITH enriched AS (
  SELECT o.id, o.order_id, o.order_datetime, o.customer_id, o.campaign_id, o.product_id,
         o.quantity, o.gross_price, o.discount, o.net_price,
         c.country, c.age, c.job, k.campaign_type, k.platform,
         p.product_name, p.product_category, p.price
  FROM shop_orders o
  LEFT JOIN shop_customers c ON o.customer_id = c.id
  LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
  LEFT JOIN shop_products p ON o.product_id = p.id
)"""

SALES_BY_PRODUCT_SQL = ENRICHED_ROWS_SQL + """
SELECT product_category, product_name,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(gross_price) AS DECIMAL(20,2)) AS total_gross_revenue,
       CAST(sum(discount) AS DECIMAL(20,2)) AS total_discount_given,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS total_net_revenue
FROM enriched GROUP BY product_category, product_name
"""

SALES_BY_CAMPAIGN_SQL = ENRICHED_ROWS_SQL + """
SELECT campaign_type, platform,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(gross_price) AS DECIMAL(20,2)) AS total_gross_revenue,
       CAST(sum(discount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS total_net_revenue
FROM enriched GROUP BY campaign_type, platform
"""

# avg_order_value is the exact quotient rounded half up at 20 decimals, built
# from integer cents so that no floating point is involved.
CUSTOMER_PURCHASE_BEHAVIOR_SQL = ENRICHED_ROWS_SQL + """,
grouped AS (
  SELECT customer_id, country, age, job,
         count(order_id) AS n,
         sum(net_price) AS spent,
         max(order_datetime) AS last_order_date
  FROM enriched GROUP BY customer_id, country, age, job
), scaled AS (
  SELECT *, CASE WHEN n > 0 THEN
           (CAST(round(spent * 100) AS HUGEINT) * 1000000000000000000::HUGEINT * 2 + n) // (2 * n)
         END AS q
  FROM grouped
)
SELECT customer_id, country, age, job,
       CAST(n AS BIGINT) AS total_orders,
       CAST(spent AS DECIMAL(20,2)) AS total_spent,
       CAST(CAST(q // 100000000000000000000::HUGEINT AS VARCHAR) || '.' ||
            lpad(CAST(q % 100000000000000000000::HUGEINT AS VARCHAR), 20, '0') AS DECIMAL(38,20))
         AS avg_order_value,
       last_order_date
FROM scaled
"""

DAILY_SALES_SUMMARY_SQL = ENRICHED_ROWS_SQL + """
SELECT strftime(CAST(order_datetime AS DATE), '%Y-%m-%d') AS order_date,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(gross_price) AS DECIMAL(20,2)) AS total_gross_revenue,
       CAST(sum(discount) AS DECIMAL(20,2)) AS total_discount,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS total_net_revenue
FROM enriched GROUP BY 1
"""

ENRICHED_PROJECTION_SQL = ENRICHED_ROWS_SQL + """
SELECT order_id, order_datetime, CAST(order_datetime AS DATE) AS order_date,
       strftime(order_datetime, '%H:%M:%S') AS order_time,
       quantity, gross_price, discount, net_price, customer_id, country, age, job,
       campaign_type, platform, product_name, product_category
FROM enriched
"""

JOIN_CUSTOMERS_SQL = """
SELECT o.*, c.country, c.age, c.job
FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.id
"""

JOIN_CAMPAIGNS_SQL = """
SELECT o.*, k.campaign_type, k.platform
FROM shop_orders o LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
"""

JOIN_PRODUCTS_SQL = """
SELECT o.*, p.product_name, p.product_category, p.price
FROM shop_orders o LEFT JOIN shop_products p ON o.product_id = p.id
"""

LOOKUP_PROJECTION_SQL = """
SELECT id AS campaign_id, campaign_type, platform FROM shop_campaigns
"""

# Serving types: integers as BIGINT, money as DECIMAL(38,9); the average is
# the exact quotient rounded half up at 9 decimals, from integer cents.
SERVING_SCHEMA_CAST_SQL = ENRICHED_ROWS_SQL + """,
grouped AS (
  SELECT customer_id, country, age, job, count(order_id) AS n, sum(net_price) AS spent,
         max(order_datetime) AS last_order_date
  FROM enriched GROUP BY customer_id, country, age, job
), scaled AS (
  SELECT *, CASE WHEN n > 0 THEN (CAST(round(spent * 100) AS HUGEINT) * 10000000 * 2 + n) // (2 * n) END AS q
  FROM grouped
)
SELECT CAST(customer_id AS BIGINT) AS customer_id, country, CAST(age AS BIGINT) AS age, job,
       CAST(n AS BIGINT) AS total_orders, CAST(spent AS DECIMAL(38,9)) AS total_spent,
       CAST(CAST(q // 1000000000 AS VARCHAR) || '.' || lpad(CAST(q % 1000000000 AS VARCHAR), 9, '0')
            AS DECIMAL(38,9)) AS avg_order_value,
       last_order_date
FROM scaled
"""

# The wide table's rows of one window.
ENRICH_ORDER_WINDOW_SQL = ENRICHED_PROJECTION_SQL.replace(
    "FROM enriched", "FROM enriched WHERE CAST(order_datetime AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'")

RECONCILE_MART_TOTALS_SQL = ENRICHED_ROWS_SQL + """
SELECT CAST(sum(net_price) AS DECIMAL(20,2)) AS enriched_net,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS product_net,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS campaign_net,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS customer_net,
       CAST(sum(net_price) AS DECIMAL(20,2)) AS daily_net,
       true AS agree
FROM enriched
"""


def _sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and revenue per product category and name over all orders."""
    s = _sources(spark, source_dir)
    return M.sales_by_product_from_sources(s.orders, s.customers, s.campaigns, s.products)


def sales_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and revenue per campaign type and platform over all orders."""
    s = _sources(spark, source_dir)
    return M.sales_by_campaign_from_sources(s.orders, s.customers, s.campaigns, s.products)


def customer_purchase_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer version: orders, spend, average order value, latest order."""
    s = _sources(spark, source_dir)
    return M.customer_purchase_behavior_from_sources(s.orders, s.customers, s.campaigns, s.products)


def daily_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and revenue per calendar day over all orders."""
    s = _sources(spark, source_dir)
    return M.daily_sales_summary_from_sources(s.orders, s.customers, s.campaigns, s.products)


def enriched_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide enriched order table, computed without writing it."""
    s = _sources(spark, source_dir)
    return E.enrich_orders(s.orders, s.customers, s.campaigns, s.products)


def join_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its customer's country, age and job."""
    s = _sources(spark, source_dir)
    return E.join_customers(s.orders, s.customers)


def join_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its campaign's type and platform."""
    s = _sources(spark, source_dir)
    return E.join_campaigns(s.orders, s.campaigns)


def join_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its product's name, category and list price."""
    s = _sources(spark, source_dir)
    return E.join_products(s.orders, s.products)


def lookup_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The campaign dimension narrowed to its join key and labels."""
    s = _sources(spark, source_dir)
    return E.lookup_projection(s.campaigns, "campaign_id", E.CAMPAIGN_ATTRIBUTES)


def reconcile_mart_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue of the wide table against each of the four marts."""
    s = _sources(spark, source_dir)
    args = (s.orders, s.customers, s.campaigns, s.products)
    wide = E.enrich_orders(*args)
    return M.reconcile_totals(wide, M.sales_by_product_from_sources(*args),
                              M.sales_by_campaign_from_sources(*args),
                              M.customer_purchase_behavior_from_sources(*args),
                              M.daily_sales_summary_from_sources(*args))


def serving_schema_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart in the types its SQL table serves."""
    return M.serving_customer_mart(customer_purchase_behavior(spark, source_dir))



def approx_distinct_customers_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers ordering on each day."""
    return A.distinct_customers_per_day(_sources(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of net order value per category."""
    s = _sources(spark, source_dir)
    return A.order_value_quantiles(s.orders, s.customers, s.campaigns, s.products)


def approx_sales_by_product_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product mart estimated from a 10% sample of orders."""
    s = _sources(spark, source_dir)
    return A.sampled_sales_by_product(s.orders, s.customers, s.campaigns, s.products, 0.1, 42)
