"""Order-level reports: derived columns, numbering, pricing and key bounds.

Each function takes a session and a source folder and returns a lazy
DataFrame. The SQL constants state the same results over the source tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import dates as D
from orderlake.functions import money as Mo
from orderlake.operators import prepare as Pr
from orderlake.operators import sequence as Sq
from orderlake.operators.enrich import lookup_projection
from orderlake.operators.joins import left_join_dimension
from orderlake.sources.tables import SourceTables

ORDER_DATE_SQL = "SELECT id, CAST(order_datetime AS DATE) AS order_date FROM shop_orders"

ORDER_TIME_SQL = "SELECT id, strftime(order_datetime, '%H:%M:%S') AS order_time FROM shop_orders"

DAY_LABEL_SQL = """
SELECT id, strftime(order_datetime, '%Y-%m-%d') AS day_label, strftime(order_datetime, '%Y%m%d') AS key_day
FROM shop_orders
"""

COMPOSE_TIMESTAMP_SQL = """
SELECT id, CAST(hour(order_datetime) AS INT) AS h, CAST(minute(order_datetime) AS INT) AS m,
       CAST(second(order_datetime) AS INT) AS s,
       CAST(CAST(order_datetime AS DATE) AS TIMESTAMP) + to_hours(hour(order_datetime))
         + to_minutes(minute(order_datetime)) + to_seconds(second(order_datetime)) AS composed
FROM shop_orders
"""

DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS day
FROM (SELECT min(CAST(order_datetime AS DATE)) AS lo, max(CAST(order_datetime AS DATE)) AS hi FROM shop_orders),
     LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d)
"""

DATE_RANGE_FILTER_SQL = """
SELECT * FROM shop_orders
WHERE order_datetime >= TIMESTAMP '2024-01-31 00:00:00' AND order_datetime < TIMESTAMP '2024-02-02 00:00:00'
"""

GROSS_PRICE_SQL = """
SELECT d.draft_id, CAST(p.price * d.quantity AS DECIMAL(10,2)) AS gross_price
FROM order_drafts d LEFT JOIN shop_products p ON d.product_id = p.id
"""

# Half-up rounding to the cent is done in integer cents: a decimal division in
# SQL engines may pass through floating point and lose exact half cents.
DISCOUNT_AMOUNT_SQL = """
SELECT o.id,
       CASE WHEN o.campaign_id IS NULL THEN CAST(0 AS DECIMAL(10,2))
            ELSE CAST(CAST((CAST(round(o.gross_price * 100) AS BIGINT) * k.discount + 50) // 100 AS DECIMAL(18,0))
                      * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS discount_amount
FROM shop_orders o LEFT JOIN shop_campaigns k ON o.campaign_id = k.id
"""

NET_PRICE_SQL = "SELECT id, CAST(gross_price - discount AS DECIMAL(10,2)) AS net_amount FROM shop_orders"

DAILY_SEQUENCE_SQL = """
SELECT id, CAST(order_datetime AS DATE) AS order_date,
       row_number() OVER (PARTITION BY CAST(order_datetime AS DATE) ORDER BY order_datetime, id) AS seq
FROM shop_orders
"""

FORMAT_ORDER_ID_SQL = """
SELECT id, seq, 'ORD' || strftime(order_datetime, '%Y%m%d') || '-' || printf('%06d', seq) AS order_key
FROM (SELECT *, row_number() OVER (PARTITION BY CAST(order_datetime AS DATE) ORDER BY order_datetime, id) AS seq
      FROM shop_orders)
"""

SURROGATE_IDS_SQL = """
SELECT draft_id,
       (SELECT max(id) FROM shop_orders)
         + row_number() OVER (ORDER BY CAST(order_datetime AS DATE), order_datetime, draft_id) AS new_id
FROM order_drafts
"""

LOOKUP_PRICE_SQL = """
SELECT d.draft_id, d.product_id, p.price AS unit_price
FROM order_drafts d JOIN shop_products p ON d.product_id = p.id
"""

LOOKUP_DISCOUNT_SQL = """
SELECT d.draft_id, d.campaign_id, CAST(coalesce(k.discount, 0) AS INT) AS discount_pct
FROM order_drafts d LEFT JOIN shop_campaigns k ON d.campaign_id = k.id
"""

PREPARE_ORDERS_SQL = """
WITH priced AS (
  SELECT d.*, CAST(p.price * d.quantity AS DECIMAL(10,2)) AS gross_price,
         CAST(CAST((CAST(round(p.price * d.quantity * 100) AS BIGINT) * coalesce(k.discount, 0) + 50) // 100
                   AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS discount,
         row_number() OVER (PARTITION BY CAST(d.order_datetime AS DATE) ORDER BY d.order_datetime, d.draft_id) AS seq
  FROM order_drafts d JOIN shop_products p ON d.product_id = p.id
  LEFT JOIN shop_campaigns k ON d.campaign_id = k.id
)
SELECT 'ORD' || strftime(order_datetime, '%Y%m%d') || '-' || printf('%06d', seq) AS order_id,
       order_datetime, customer_id, campaign_id, product_id, quantity, gross_price, discount,
       CAST(gross_price - discount AS DECIMAL(10,2)) AS net_price
FROM priced
"""

KEY_BOUNDS_SQL = """
SELECT 'customer' AS dimension, min(id) AS min_id, max(id) AS max_id FROM shop_customers
UNION ALL SELECT 'campaign', min(id), max(id) FROM shop_campaigns
UNION ALL SELECT 'product', min(id), max(id) FROM shop_products
"""


def _s(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wall-clock calendar date of every order."""
    return _s(spark, source_dir).orders.select("id", D.order_date("order_datetime").alias("order_date"))


def order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wall-clock time of day of every order as ``HH:mm:ss``."""
    return _s(spark, source_dir).orders.select("id", D.order_time("order_datetime").alias("order_time"))


def day_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day of every order as ``yyyy-MM-dd`` (mart) and ``yyyyMMdd`` (order key)."""
    return _s(spark, source_dir).orders.select(
        "id", D.day_label("order_datetime").alias("day_label"),
        D.day_label("order_datetime", "yyyyMMdd").alias("key_day"))


def compose_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every order time into hour, minute and second and compose it back."""
    o = _s(spark, source_dir).orders
    parts = o.select("id", "order_datetime",
                     F.hour("order_datetime").alias("h"), F.minute("order_datetime").alias("m"),
                     F.second("order_datetime").alias("s"))
    return parts.select("id", "h", "m", "s",
                        D.compose_timestamp(D.order_date("order_datetime"), "h", "m", "s").alias("composed"))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last order date, days without orders too."""
    o = _s(spark, source_dir).orders
    bounds = o.agg(F.min(D.order_date("order_datetime")).alias("lo"),
                   F.max(D.order_date("order_datetime")).alias("hi"))
    hi = F.when(F.col("hi") >= F.col("lo"), F.col("hi")).otherwise(
        F.raise_error(F.lit("date spine end precedes its start")).cast("date"))
    return bounds.select(F.explode(F.sequence(F.col("lo"), hi)).alias("day"))


def date_range_filter(spark: SparkSession, source_dir: str, start: str | dt.date = "2024-01-31",
                      end: str | dt.date = "2024-02-01") -> DataFrame:
    """Orders whose calendar date lies in the inclusive window (pushed to the scan)."""
    return D.date_range_filter(_s(spark, source_dir).orders, "order_datetime", start, end)


def gross_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross amount of every draft: list price times quantity, exact."""
    s = _s(spark, source_dir)
    joined = left_join_dimension(s.drafts.select("draft_id", "product_id", "quantity"),
                                 lookup_projection(s.products, "product_id", ["price"]), "product_id")
    return joined.select("draft_id", Mo.gross_price("price", "quantity").alias("gross_price"))


def discount_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money discount of every order from its gross and campaign percentage."""
    s = _s(spark, source_dir)
    joined = left_join_dimension(s.orders.select("id", "campaign_id", "gross_price"),
                                 lookup_projection(s.campaigns, "campaign_id", ["discount"]), "campaign_id")
    pct = F.when(F.col("campaign_id").isNull(), F.lit(0)).otherwise(F.col("discount"))
    return joined.select("id", Mo.discount_amount("gross_price", pct).alias("discount_amount"))


def net_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount of every order: gross minus discount."""
    return _s(spark, source_dir).orders.select("id", Mo.net_price("gross_price", "discount").alias("net_amount"))


def daily_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of every order within its day, by time and then id."""
    o = _s(spark, source_dir).orders.select("id", "order_datetime")
    return Sq.daily_sequence(o).select("id", "order_date", "seq")


def format_order_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The business key every order would get from its day and daily sequence."""
    o = _s(spark, source_dir).orders.select("id", "order_datetime")
    seq = Sq.daily_sequence(o)
    return seq.select("id", "seq", Mo.format_order_id("order_date", "seq").alias("order_key"))


def sort_within_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders sorted by time within each day, with their position in the day."""
    o = _s(spark, source_dir).orders.select("id", "order_datetime")
    return Sq.sort_within_day(o).select("id", "order_date", "order_datetime", "position")


def surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """New dense ids after the stored maximum for every draft, in time order."""
    s = _s(spark, source_dir)
    start_after = s.orders.agg(F.max("id")).first()[0] or 0
    drafts = s.drafts.select("draft_id", "order_datetime")
    ids = Sq.surrogate_ids(drafts, [D.order_date("order_datetime"), "order_datetime", "draft_id"], start_after)
    return ids.select("draft_id", "new_id")


def lookup_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit price of every draft's product; an unknown product fails the job."""
    s = _s(spark, source_dir)
    return Pr.lookup_price(s.drafts.select("draft_id", "product_id"), s.products)


def lookup_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign percentage of every draft; an unknown campaign fails the job."""
    s = _s(spark, source_dir)
    return Pr.lookup_discount(s.drafts.select("draft_id", "campaign_id"), s.campaigns)


def prepare_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered, priced orders from the order drafts."""
    s = _s(spark, source_dir)
    return Pr.prepare_orders(s.drafts, s.products, s.campaigns)


def key_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest id of each dimension."""
    s = _s(spark, source_dir)
    parts = [(name, df) for name, df in (("customer", s.customers), ("campaign", s.campaigns),
                                         ("product", s.products))]
    out = None
    for name, df in parts:
        b = df.agg(F.min("id").alias("min_id"), F.max("id").alias("max_id")).select(
            F.lit(name).alias("dimension"), "min_id", "max_id")
        out = b if out is None else out.unionByName(b)
    return out
