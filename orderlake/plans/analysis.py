"""Customer, basket and category analyses, and reports over the history of customer attributes.

Each function takes a session and the folder of source tables and returns a DataFrame. The SQL
constants state the same results over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import analysis as A
from orderlake.operators import history as H
from orderlake.operators.compare import restated_revenue
from orderlake.operators.enrich import enrich_orders
from orderlake.operators.forecast import forecast_product_demand as forecast
from orderlake.operators.merge import replay_batches
from orderlake.plans.jobs import SMALL_CATALOGUE
from orderlake.schemas import ENRICHED
from orderlake.session import new_work_dir
from orderlake.sources.generate import generate_orders as generate
from orderlake.sources.lake import Lake, partition_overwrite, read_dataset, snapshot_overwrite
from orderlake.sources.tables import SourceTables

BUILD_CUSTOMER_HISTORY_SQL = """
WITH v AS (
  SELECT customer_id, changed_at, country, age, job FROM customer_versions
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY version_id DESC) = 1
), s AS (
  SELECT *, lag(changed_at) OVER w AS before, lag(country) OVER w AS c, lag(age) OVER w AS a, lag(job) OVER w AS j
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT customer_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to, country, age, job
FROM s WHERE before IS NULL OR country IS DISTINCT FROM c OR age IS DISTINCT FROM a OR job IS DISTINCT FROM j
"""

CUSTOMER_MART_BY_ID_SQL = """
WITH v AS (
  SELECT customer_id, country, age, job FROM customer_versions
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, version_id DESC) = 1
), o AS (
  SELECT customer_id, count(*) AS n, sum(net_price) AS spent, max(order_datetime) AS last_order_date
  FROM shop_orders GROUP BY customer_id
)
SELECT o.customer_id, country, CAST(age AS BIGINT) AS age, job, n AS total_orders,
       CAST(spent AS DECIMAL(38,9)) AS total_spent,
       CAST((CAST(round(spent * 100) AS HUGEINT) * 20000000 + n) // (2 * n) AS DECIMAL(38,0))
         * CAST(0.000000001 AS DECIMAL(10,9)) AS avg_order_value, last_order_date
FROM o LEFT JOIN v ON o.customer_id = v.customer_id
"""

ENRICH_AT_ORDER_TIME_SQL = """
SELECT o.order_id, o.order_datetime, CAST(o.order_datetime AS DATE) AS order_date,
       strftime(o.order_datetime, '%H:%M:%S') AS order_time, o.quantity, o.gross_price, o.discount, o.net_price,
       o.customer_id, v.country, v.age, v.job, k.campaign_type, k.platform, p.product_name, p.product_category
FROM shop_orders o
ASOF LEFT JOIN (
  SELECT * FROM customer_versions
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY version_id DESC) = 1
) v ON o.customer_id = v.customer_id AND o.order_datetime >= v.changed_at
LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
LEFT JOIN shop_products p ON o.product_id = p.id
"""

SCORE_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_id,
         CAST((SELECT max(CAST(order_datetime AS DATE)) FROM shop_orders) - max(CAST(order_datetime AS DATE)) AS INT) AS days,
         count(*) AS n, sum(net_price) AS spent
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, days AS days_since_order, n AS total_orders, CAST(spent AS DECIMAL(20,2)) AS total_spent,
       1 + 5 * (rank() OVER (ORDER BY days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS spend_score
FROM c
"""

CUSTOMER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', order_datetime) AS DATE) AS week
  FROM shop_orders WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, min(week) AS cohort_week FROM a GROUP BY customer_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS customers,
       (SELECT count(*) FROM f g WHERE g.cohort_week = f.cohort_week) AS cohort_size,
       count(*) / (SELECT count(*) FROM f g WHERE g.cohort_week = f.cohort_week) AS retention
FROM a JOIN f USING (customer_id) GROUP BY cohort_week, week
"""

CATEGORY_SALES_TREND_SQL = """
WITH o AS (
  SELECT product_category AS c, CAST(order_datetime AS DATE) AS d, net_price
  FROM shop_orders LEFT JOIN shop_products p ON product_id = p.id
), days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM o),
g AS (
  SELECT k.c, days.d, coalesce(sum(net_price), 0) AS net
  FROM (SELECT DISTINCT c FROM o) k CROSS JOIN days LEFT JOIN o ON o.c IS NOT DISTINCT FROM k.c AND o.d = days.d
  GROUP BY k.c, days.d
)
SELECT c AS product_category, d AS order_date, CAST(net AS DECIMAL(20,2)) AS net_revenue,
       CAST(sum(net) OVER (w ROWS 6 PRECEDING) AS DOUBLE) / count(*) OVER (w ROWS 6 PRECEDING) AS avg_7_days,
       CAST(net AS DOUBLE) / nullif(CAST(lag(net, 7) OVER w AS DOUBLE), 0) AS week_ratio
FROM g WINDOW w AS (PARTITION BY c ORDER BY d)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, CAST(order_datetime AS DATE) AS d, product_id FROM shop_orders WHERE customer_id IS NOT NULL
), pairs AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared_baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.d = y.d AND x.product_id <> y.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_baskets DESC, other_product_id) AS INT) AS rank,
       other_product_id, shared_baskets, shared_baskets / (SELECT count(*) FROM b WHERE b.product_id = pairs.product_id) AS share
FROM pairs QUALIFY rank <= 10
"""

SALES_CUBE_SQL = """
WITH e AS (
  SELECT strftime(order_datetime, '%Y-%m') AS order_month, country, product_category, platform,
         order_id, quantity, net_price, customer_id
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.id
  LEFT JOIN shop_campaigns k ON o.campaign_id = k.id LEFT JOIN shop_products p ON o.product_id = p.id
)
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(platform) = 0 THEN 'platform' END) AS grouped_by,
       order_month, country, product_category, platform, count(order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(net_price) AS DECIMAL(20,2)) AS total_net_revenue,
       count(DISTINCT customer_id) AS customers
FROM e GROUP BY CUBE (order_month, country, product_category, platform)
"""

CAMPAIGN_ACQUISITION_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime, id) AS nth FROM o),
c AS (
  SELECT customer_id, max(CASE WHEN nth = 1 THEN campaign_id END) AS campaign_id, sum(net_price) FILTER (nth = 1) AS first,
         count(*) - 1 AS later, coalesce(sum(net_price) FILTER (nth > 1), 0) AS later_net
  FROM n GROUP BY customer_id
)
SELECT campaign_type, platform, count(*) AS new_customers, CAST(sum(first) AS DECIMAL(20,2)) AS first_revenue,
       count(*) FILTER (later > 0) AS returning_customers, CAST(sum(later) AS BIGINT) AS later_orders,
       CAST(sum(later_net) AS DECIMAL(20,2)) AS later_revenue
FROM c LEFT JOIN shop_campaigns k ON c.campaign_id = k.id GROUP BY campaign_type, platform
"""

FORECAST_PRODUCT_DEMAND_SQL = """
WITH o AS (SELECT DISTINCT id, product_id, quantity, CAST(order_datetime AS DATE) AS d FROM shop_orders),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM o),
y AS (
  SELECT p.product_id, days.d, days.d - (SELECT min(d) FROM o) AS t, coalesce(sum(quantity), 0) AS units
  FROM (SELECT DISTINCT product_id FROM o) p CROSS JOIN days
  LEFT JOIN o ON o.product_id = p.product_id AND o.d = days.d GROUP BY ALL
),
w AS (SELECT *, dayofweek(d) AS weekday, avg(t) OVER k AS mean_t, avg(units) OVER k AS mean_units
      FROM y WINDOW k AS (PARTITION BY product_id, dayofweek(d))),
s AS (SELECT product_id, sum((t - mean_t) * (units - mean_units)) / sum((t - mean_t) * (t - mean_t)) AS slope
      FROM w GROUP BY product_id HAVING count(*) > 7),
e AS (SELECT product_id, slope, avg(abs(units - mean_units - slope * (t - mean_t))) AS error
      FROM w JOIN s USING (product_id) GROUP BY ALL),
f AS (SELECT CAST(max(d) + CAST(n AS INT) AS DATE) AS d, max(d) + CAST(n AS INT) - min(d) AS t
      FROM o CROSS JOIN range(1, 15) r(n) GROUP BY n),
m AS (SELECT DISTINCT product_id, weekday, mean_t, mean_units FROM w),
x AS (SELECT product_id, f.d, mean_units + slope * (f.t - mean_t) AS units, error
      FROM f JOIN m ON m.weekday = dayofweek(f.d) JOIN e USING (product_id))
SELECT product_id, d AS forecast_date, CASE WHEN units < 0.000001 THEN 0 ELSE units END AS expected_units,
       CASE WHEN error < 0.000001 THEN 0 ELSE error END AS typical_error
FROM x
"""


def build_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which each customer's attributes stayed the same."""
    return H.customer_periods(SourceTables(spark, source_dir).customer_versions)


def customer_mart_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart with one row per customer id, written as a whole new dataset."""
    s = SourceTables(spark, source_dir)
    path = Lake(new_work_dir(spark, "customer-mart-by-id")).mart("customer_mart_by_id")
    mart = A.customer_mart_by_id(s.orders, s.customer_versions)
    snapshot_overwrite(mart, path)
    return spark.read.schema(mart.schema).parquet(path)


def enrich_orders_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide table with customer attributes as of each order, written by day and read back."""
    s = SourceTables(spark, source_dir)
    lake = Lake(new_work_dir(spark, "enrich-at-order-time"))
    small = all(dim.count() <= SMALL_CATALOGUE for dim in (s.campaigns, s.products))
    wide = H.enrich_orders_at_order_time(s.orders, s.customer_versions, s.campaigns, s.products, by_day=small)
    if small:
        wide = wide.sortWithinPartitions("order_date", "order_id")
    partition_overwrite(wide, lake.wide_orders, gathered=small, sort_by=("order_id",))
    return read_dataset(spark, lake.wide_orders, ENRICHED)


def score_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's recency, frequency and spend, each scored from 1 to 5."""
    return A.score_customers(SourceTables(spark, source_dir).orders)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each starting week's customers that order in later weeks."""
    return A.customer_retention(SourceTables(spark, source_dir).orders)


def category_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per category with its weekly average and comparison."""
    s = SourceTables(spark, source_dir)
    return A.category_sales_trend(s.orders, s.products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products most often in one basket with each product."""
    return A.products_bought_together(SourceTables(spark, source_dir).orders)


def generate_orders(spark: SparkSession, source_dir: str, start: str = "2024-04-01", end: str = "2024-04-30",
                    seed: int = 4) -> DataFrame:
    """Load-test orders over the given dimensions; each day has a tenth of the stored orders' number."""
    s = SourceTables(spark, source_dir)
    per_day = -(-s.orders.count() // 10)
    return generate(spark, s.customers, s.campaigns, s.products, start, end, per_day, seed).drop("id")


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and all subtotals by month, country, product category and platform."""
    s = SourceTables(spark, source_dir)
    return A.sales_cube(enrich_orders(s.orders, s.customers, s.campaigns, s.products))


def campaign_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers of each kind of campaign and their later orders."""
    s = SourceTables(spark, source_dir)
    return A.campaign_acquisition(s.orders, s.campaigns)


def forecast_product_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product expected on each of the next 14 days."""
    return forecast(SourceTables(spark, source_dir).orders)


def explain_restated_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's revenue before and after all batches, split into new and corrected orders."""
    s = SourceTables(spark, source_dir)
    return restated_revenue(s.orders, replay_batches(s.orders, s.batches))
