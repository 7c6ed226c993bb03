"""Enrichment: joining orders to their customer, campaign and product.

Each join is a left join, so an order whose reference is NULL or unknown stays
with NULL attributes, and a dimension id delivered twice yields one row per
version, as SQL semantics demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date, order_time
from orderlake.operators.joins import left_join_dimension, left_join_large_dimension
from orderlake.schemas import ENRICHED_COLUMNS

CUSTOMER_ATTRIBUTES = ["country", "age", "job"]
# The campaign's own discount percentage is left out: it would clash with the
# order's discount amount.
CAMPAIGN_ATTRIBUTES = ["campaign_type", "platform"]
PRODUCT_ATTRIBUTES = ["product_name", "product_category", "price"]


def lookup_projection(dim: DataFrame, key: str, attributes: list[str], dim_key: str = "id") -> DataFrame:
    """Narrow a dimension to its key, renamed to the fact's foreign key, and
    the attributes a join needs."""
    return dim.select(F.col(dim_key).alias(key), *[F.col(c) for c in attributes])


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders plus country, age and job of their customer."""
    return left_join_dimension(orders, lookup_projection(customers, "customer_id", CUSTOMER_ATTRIBUTES),
                               "customer_id")


def join_campaigns(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders plus campaign_type and platform of their campaign."""
    return left_join_dimension(orders, lookup_projection(campaigns, "campaign_id", CAMPAIGN_ATTRIBUTES),
                               "campaign_id")


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders plus product_name, product_category and list price."""
    return left_join_dimension(orders, lookup_projection(products, "product_id", PRODUCT_ATTRIBUTES),
                               "product_id")


def enriched_projection(joined: DataFrame) -> DataFrame:
    """The sixteen columns of the wide order table, in their fixed order.

    ``order_date`` and ``order_time`` are derived from the wall-clock
    timestamp; every id except ``customer_id`` and the list price are dropped.
    """
    derived = {
        "order_date": order_date("order_datetime"),
        "order_time": order_time("order_datetime"),
    }
    return joined.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in ENRICHED_COLUMNS])


def narrowed(orders: DataFrame) -> DataFrame:
    """The order columns that the wide table is made of."""
    return orders.select("order_id", "order_datetime", "quantity", "gross_price", "discount",
                         "net_price", "customer_id", "campaign_id", "product_id")


def described_by_day(orders: DataFrame, campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """The wide order table of orders that have their customer's attributes, with each day's rows together in few
    tasks, ready to be written by day.

    The rows move to their day before they get the texts of the catalogue, which make up most of a wide row.
    Campaigns and products are sent to every task, so they must be small enough for that.
    """
    gathered = orders.withColumn("order_date", order_date("order_datetime")).hint("rebalance", "order_date")
    return enriched_projection(join_products(join_campaigns(gathered, F.broadcast(campaigns)), F.broadcast(products)))


def enrich_orders_by_day(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                         products: DataFrame) -> DataFrame:
    """The wide order table of stored orders, gathered by day as in ``described_by_day``."""
    described = left_join_large_dimension(
        narrowed(orders), lookup_projection(customers, "customer_id", CUSTOMER_ATTRIBUTES), "customer_id")
    return described_by_day(described, campaigns, products)


def enrich_orders(orders: DataFrame, customers: DataFrame, campaigns: DataFrame,
                  products: DataFrame) -> DataFrame:
    """The wide enriched order table.

    The two catalogue dimensions, which are small enough to broadcast, are
    joined first; the customer join, whose dimension grows with the business,
    comes last.
    """
    joined = join_products(join_campaigns(narrowed(orders), campaigns), products)
    return enriched_projection(join_customers(joined, customers))
