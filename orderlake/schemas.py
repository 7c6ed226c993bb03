"""Table contracts: column names, Spark types, keys and column rules.

Every reader in the package applies these schemas instead of inferring them, so
an empty folder still yields a typed, empty DataFrame and a source that drifts
in type fails loudly instead of silently changing a mart.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
AVG_EXACT = T.DecimalType(38, 20)
SERVING_DECIMAL = T.DecimalType(38, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("id", T.LongType()),
    ("country", T.StringType()),
    ("age", T.IntegerType()),
    ("job", T.StringType()),
)

CAMPAIGNS = _struct(
    ("id", T.LongType()),
    ("campaign_type", T.StringType()),
    ("discount", T.IntegerType()),
    ("platform", T.StringType()),
)

PRODUCTS = _struct(
    ("id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("price", MONEY),
)

ORDER_VALUE_FIELDS = (
    ("order_id", T.StringType()),
    ("order_datetime", T.TimestampNTZType()),
    ("customer_id", T.LongType()),
    ("campaign_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("gross_price", MONEY),
    ("discount", MONEY),
    ("net_price", MONEY),
)

ORDERS = _struct(("id", T.LongType()), *ORDER_VALUE_FIELDS)

RAW_ORDERS = _struct(("id", T.LongType()), *ORDER_VALUE_FIELDS, ("order_date", T.DateType()))

ORDER_BATCHES = _struct(
    ("batch_id", T.LongType()),
    ("window_start", T.DateType()),
    ("window_end", T.DateType()),
    *ORDER_VALUE_FIELDS,
)

ORDER_DRAFTS = _struct(
    ("draft_id", T.LongType()),
    ("order_datetime", T.TimestampNTZType()),
    ("customer_id", T.LongType()),
    ("campaign_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
)

DIM_DELETIONS = _struct(
    ("deletion_id", T.LongType()),
    ("dimension", T.StringType()),
    ("key_id", T.LongType()),
    ("deleted_at", T.TimestampNTZType()),
)

CUSTOMER_VERSIONS = _struct(
    ("version_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("changed_at", T.TimestampNTZType()),
    ("country", T.StringType()),
    ("age", T.IntegerType()),
    ("job", T.StringType()),
)

ENRICHED = _struct(
    ("order_id", T.StringType()),
    ("order_datetime", T.TimestampNTZType()),
    ("order_date", T.DateType()),
    ("order_time", T.StringType()),
    ("quantity", T.IntegerType()),
    ("gross_price", MONEY),
    ("discount", MONEY),
    ("net_price", MONEY),
    ("customer_id", T.LongType()),
    ("country", T.StringType()),
    ("age", T.IntegerType()),
    ("job", T.StringType()),
    ("campaign_type", T.StringType()),
    ("platform", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
)

ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]
ORDER_COLUMNS = [f.name for f in ORDERS.fields]
ORDER_VALUE_COLUMNS = [name for name, _ in ORDER_VALUE_FIELDS]
BATCH_COLUMNS = [f.name for f in ORDER_BATCHES.fields]

# Source tables by their file name in a source folder.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_campaigns": CAMPAIGNS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_batches": ORDER_BATCHES,
    "order_drafts": ORDER_DRAFTS,
    "dim_deletions": DIM_DELETIONS,
    "customer_versions": CUSTOMER_VERSIONS,
}

# Column rules of the operational source database, per table: the columns that
# may hold NULL, and the maximum length in characters of the text columns.
NULLABLE_COLUMNS: dict[str, set[str]] = {
    "customers": set(),
    "campaigns": set(),
    "products": set(),
    "orders": {"campaign_id"},
}

MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"country": 50, "job": 100},
    "campaigns": {"campaign_type": 30, "platform": 30},
    "products": {"product_name": 100, "product_category": 30},
    "orders": {"order_id": 20},
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "campaigns": CAMPAIGNS,
    "products": PRODUCTS,
    "orders": ORDERS,
}

# Columns an upsert overwrites on a matched order. id, order_id and customer_id
# keep their stored values.
UPDATE_COLUMNS = [
    "order_datetime",
    "campaign_id",
    "product_id",
    "quantity",
    "gross_price",
    "discount",
    "net_price",
]

# Serving types of the four marts, as the SQL tables expose them.
MART_SERVING_TYPES: dict[str, list[tuple[str, str]]] = {
    "sales_by_product": [
        ("product_category", "string"),
        ("product_name", "string"),
        ("total_quantity_sold", "bigint"),
        ("total_gross_revenue", "decimal(38,9)"),
        ("total_discount_given", "decimal(38,9)"),
        ("total_net_revenue", "decimal(38,9)"),
    ],
    "sales_by_campaign": [
        ("campaign_type", "string"),
        ("platform", "string"),
        ("total_orders", "bigint"),
        ("total_gross_revenue", "decimal(38,9)"),
        ("total_discount", "decimal(38,9)"),
        ("total_net_revenue", "decimal(38,9)"),
    ],
    "customer_purchase_behavior": [
        ("customer_id", "bigint"),
        ("country", "string"),
        ("age", "bigint"),
        ("job", "string"),
        ("total_orders", "bigint"),
        ("total_spent", "decimal(38,9)"),
        ("avg_order_value", "decimal(38,9)"),
        ("last_order_date", "timestamp_ntz"),
    ],
    "daily_sales_summary": [
        ("order_date", "string"),
        ("total_orders", "bigint"),
        ("total_quantity_sold", "bigint"),
        ("total_gross_revenue", "decimal(38,9)"),
        ("total_discount", "decimal(38,9)"),
        ("total_net_revenue", "decimal(38,9)"),
    ],
}

MART_NAMES = list(MART_SERVING_TYPES)
