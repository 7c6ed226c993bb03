"""Customer attributes over time.

The version log says from when a customer had which country, age and job. Here it
becomes periods of validity, the latest state of each customer, or the state at the
time of each order. Nothing compares a customer's orders with all of its versions, and
no task needs all rows of one customer: what lies before or after a day or an hour
is carried over in a small table of days or hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date
from orderlake.operators.enrich import (CUSTOMER_ATTRIBUTES, described_by_day, enriched_projection, join_campaigns,
                                        join_products, narrowed)


def neighbour(rows: DataFrame, key: str, part: str, order: str, value: str, out: str, later: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the row before, or ``later`` after, in ``order`` among those of the same ``key``.

    ``part`` must not fall as ``order`` rises. Only the rows of one part meet in a task; what
    its first or last row needs comes from a table with a row for each part.
    """
    nearest, step = (F.min_by, F.lead) if later else (F.max_by, F.lag)
    edges = rows.groupBy(key, part).agg(nearest(value, order).alias("_edge")) \
        .withColumn("_edge", step("_edge").over(Window.partitionBy(key).orderBy(part)))
    within = rows.withColumn("_near", step(value).over(Window.partitionBy(key, part).orderBy(order)))
    return within.join(edges, [key, part]).withColumn(out, F.coalesce("_near", "_edge")).drop("_near", "_edge")


def customer_periods(versions: DataFrame) -> DataFrame:
    """``customer_id, valid_from, valid_to, country, age, job``: gapless periods of equal attributes.

    Of several versions with the same ``changed_at`` the greatest ``version_id`` counts. ``valid_to`` is the start
    of the next period, itself excluded, and NULL for the last. NULL attributes are equal to each other.
    """
    known = versions.groupBy("customer_id", "changed_at") \
        .agg(F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), "version_id").alias("state")) \
        .withColumn("day", order_date("changed_at"))
    before = neighbour(known, "customer_id", "day", "changed_at", "state", "before")
    starts = before.where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    periods = neighbour(starts, "customer_id", "day", "changed_at", "changed_at", "valid_to", later=True)
    return periods.select("customer_id", F.col("changed_at").alias("valid_from"), "valid_to", "state.*")


def latest_attributes(versions: DataFrame) -> DataFrame:
    """``customer_id, country, age, job`` of each customer's latest version. Each task first reduces what it has read."""
    state = F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), F.struct("changed_at", "version_id"))
    return versions.groupBy("customer_id").agg(state.alias("state")).select("customer_id", "state.*")


def _hour(ts: str) -> Column:
    """Hours since 1970 by the wall clock."""
    return F.datediff(F.col(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def join_customers_at_order_time(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders plus country, age and job as they were when the order was placed.

    An order meets only the periods of its own hour: those that begin in it, and the one that
    held when it began. At most one of them holds at the order's second, so every order stays one row.
    """
    periods = customer_periods(versions).withColumn("hour", _hour("valid_from"))
    period = F.struct("valid_from", "valid_to", *CUSTOMER_ATTRIBUTES)
    asked = orders.where(F.col("customer_id").isNotNull()).select("customer_id", _hour("order_datetime").alias("hour")) \
        .distinct().withColumn("asked", F.lit(True))
    last = periods.groupBy("customer_id", "hour").agg(F.max_by(period, "valid_from").alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begun = asked.join(last, ["customer_id", "hour"], "full") \
        .withColumn("held", F.last("last", ignorenulls=True).over(earlier)) \
        .where(F.col("asked") & F.col("held").isNotNull()).select("customer_id", "hour", "held.*")
    found = begun.unionByName(periods).withColumnRenamed("customer_id", "_customer")
    held = ((F.col("customer_id") == F.col("_customer")) & (_hour("order_datetime") == F.col("hour"))
            & (F.col("order_datetime") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("order_datetime") < F.col("valid_to"))))
    return orders.join(found, held, "left").select(*orders.columns, *CUSTOMER_ATTRIBUTES)


def enrich_orders_at_order_time(orders: DataFrame, versions: DataFrame, campaigns: DataFrame,
                                products: DataFrame, by_day: bool = False) -> DataFrame:
    """The wide order table with customer attributes of the time of each order. A later version restates nothing.

    ``by_day`` gathers each day's rows before they get the texts of a small catalogue (see ``described_by_day``).
    """
    named = join_customers_at_order_time(narrowed(orders), versions)
    if by_day:
        return described_by_day(named, campaigns, products)
    return enriched_projection(join_products(join_campaigns(named, campaigns), products))
