"""Analyses of customers, baskets and categories over the whole order history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date
from orderlake.operators.history import latest_attributes
from orderlake.operators.sequence import number_rows
from orderlake.schemas import MONEY_SUM, SERVING_DECIMAL
from orderlake.session import checkpoint_root

PRODUCTS_AT_ONCE = 32
SCORES = 5
CUBE_COLUMNS = ["order_month", "country", "product_category", "platform"]


def customer_mart_by_id(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders, spend and latest attributes per customer id, NULL included. Versions never multiply orders."""
    totals = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("net_price").cast(MONEY_SUM).alias("total_spent"),
        F.max("order_datetime").alias("last_order_date"))
    average = F.round(F.col("total_spent") / F.col("total_orders").cast("decimal(18,0)"), 9)
    return totals.join(latest_attributes(versions), "customer_id", "left").select(
        "customer_id", "country", F.col("age").cast("bigint").alias("age"), "job", "total_orders",
        F.col("total_spent").cast(SERVING_DECIMAL).alias("total_spent"),
        average.cast(SERVING_DECIMAL).alias("avg_order_value"), "last_order_date")


def _score(customers: DataFrame, better: Column, total: int) -> Column:
    """1 plus how many of the limits between fifths lie below ``better``; high values are good.

    More than k customers are worse than a value exactly if the k-th smallest value is. The
    rows are numbered by value in many tasks, and only the limits reach the driver.
    """
    places = [-(-total * s // SCORES) for s in range(1, SCORES)]
    numbered = number_rows(customers.select(better.alias("value")), [], ["value"], "place")
    limits = {r.place: r.value for r in numbered.where(F.col("place").isin(places)).collect()}
    return sum((F.when(better > F.lit(limits[p]), 1).otherwise(0) for p in places), F.lit(1)).cast("int")


def score_customers(orders: DataFrame) -> DataFrame:
    """Days since the last order, orders and spend per customer, each with a score from 1 (worst) to 5.

    A score is 1 + 5 * w / n, rounded down, where w of n customers are strictly worse.
    """
    last_day = F.lit(orders.agg(F.max(order_date("order_datetime"))).first()[0]).cast("date")
    customers = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(last_day, F.max(order_date("order_datetime"))).alias("days_since_order"),
        F.count(F.lit(1)).alias("total_orders"), F.sum("net_price").cast(MONEY_SUM).alias("total_spent"))
    checkpoint_root(orders.sparkSession)
    customers = customers.checkpoint()
    total = customers.count()
    if not total:
        score = {c: F.lit(None).cast("int") for c in ("recency_score", "frequency_score", "spend_score")}
    else:
        score = {"recency_score": _score(customers, -F.col("days_since_order"), total),
                 "frequency_score": _score(customers, F.col("total_orders"), total),
                 "spend_score": _score(customers, F.col("total_spent"), total)}
    return customers.withColumns(score)


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each starting week order again in each later week. Weeks start on Monday."""
    week = F.date_sub(order_date("order_datetime"), F.weekday(order_date("order_datetime")))
    active = orders.where(F.col("customer_id").isNotNull()).select("customer_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("customer_id"))  # at most a row for each week
    later = active.withColumn("cohort_week", first).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return later.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def category_sales_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category and day, every day of the history included, with its weekly mean and ratio."""
    span = orders.agg(F.min(order_date("order_datetime")).alias("first"), F.max(order_date("order_datetime")).alias("last"))
    sold = orders.groupBy("product_id", order_date("order_datetime").alias("order_date")).agg(F.sum("net_price").alias("net"))
    labels = products.select(F.col("id").alias("product_id"), "product_category")
    known = sold.join(labels, "product_id", "left").groupBy("product_category", "order_date").agg(F.sum("net").alias("net"))
    first, last = span.first() or (None, None)
    # Days without orders come in as rows of zero, so that a missing category needs no join of its own.
    every_day = known.select("product_category").distinct().select(
        "product_category", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("order_date"),
        F.lit(0).cast(MONEY_SUM).alias("net"))
    daily = known.unionByName(every_day).groupBy("product_category", "order_date").agg(F.sum("net").cast(MONEY_SUM).alias("net_revenue"))
    by_day = Window.partitionBy("product_category").orderBy("order_date")
    week = by_day.rowsBetween(-6, 0)
    before = F.lag("net_revenue", 7).over(by_day).cast("double")
    return daily.withColumns({
        "avg_7_days": F.sum("net_revenue").over(week).cast("double") / F.count(F.lit(1)).over(week),
        "week_ratio": F.when(before != 0, F.col("net_revenue").cast("double") / before)})


def products_bought_together(orders: DataFrame, most: int = 10) -> DataFrame:
    """For each product the ``most`` products that share the most baskets with it, ties by smaller id.

    A basket holds what one customer ordered on one day. It names each product once, so it never exceeds the
    catalogue; the pairs of a large basket, such as a shared guest account's, are formed in many tasks and
    added up there before they are shuffled.
    """
    day = order_date("order_datetime").alias("day")
    baskets = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()) \
        .groupBy("customer_id", day).agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    holding = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    parts = F.sequence(F.lit(0), F.floor((F.size("basket") - 1) / PRODUCTS_AT_ONCE).cast("int"))
    pairs = baskets.where(F.size("basket") > 1).withColumn("part", F.explode(parts)) \
        .repartition("customer_id", "day", "part") \
        .select("basket", "part", F.posexplode(F.slice("basket", F.col("part") * PRODUCTS_AT_ONCE + 1, PRODUCTS_AT_ONCE)).alias("at", "product_id")) \
        .select("product_id", F.explode(F.slice("basket", F.col("part") * PRODUCTS_AT_ONCE + F.col("at") + 2, F.size("basket"))).alias("other_product_id")) \
        .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_baskets"))
    one, other = F.col("product_id"), F.col("other_product_id")
    both_ways = F.inline(F.array(F.struct(one, other), F.struct(other.alias("product_id"), one.alias("other_product_id"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_baskets"), "other_product_id")
    top = pairs.select("shared_baskets", both_ways).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return top.join(holding, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_baskets", (F.col("shared_baskets") / F.col("baskets")).alias("share"))


def sales_cube(wide: DataFrame) -> DataFrame:
    """Totals of the wide table by every subset of month, country, category and platform.

    ``grouped_by`` names a row's subset, which tells a missing attribute from a subtotal. Orders are added up
    per full combination, a cell; there are few, so the sixteen subsets cost little. A customer is counted once
    in each group that holds one of the customer's cells, so only customers and cell numbers are shuffled.
    """
    month = F.date_format(order_date("order_datetime"), "yyyy-MM").alias("order_month")
    orders = wide.select("customer_id", month, *CUBE_COLUMNS[1:], "order_id", "quantity", "net_price")
    checkpoint_root(wide.sparkSession)
    # Numbers are given once: a second evaluation could deal them out differently.
    cells = orders.groupBy(*CUBE_COLUMNS).agg(
        F.count("order_id").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("net_price").alias("net")) \
        .withColumn("cell", F.monotonically_increasing_id()).checkpoint()
    subsets = [[]]
    for c in CUBE_COLUMNS:
        subsets += [[*s, c] for s in subsets]
    subtotals = F.array(*[F.struct(F.lit(",".join(s)).alias("grouped_by"), *[
        (F.col(c) if c in s else F.lit(None).cast("string")).alias(c) for c in CUBE_COLUMNS]) for s in subsets])
    groups = cells.select("cell", "orders", "quantity", "net", F.inline(subtotals)).groupBy("grouped_by", *CUBE_COLUMNS).agg(
        F.sum("orders").alias("total_orders"), F.sum("quantity").alias("total_quantity_sold"),
        F.sum("net").cast(MONEY_SUM).alias("total_net_revenue"), F.collect_list("cell").alias("cells")) \
        .withColumn("group", F.monotonically_increasing_id()).checkpoint()
    groups_of_cell = groups.select("group", F.explode("cells").alias("cell")).groupBy("cell").agg(F.collect_list("group").alias("groups"))
    keys = cells.select("cell", *[F.col(c).alias(f"_{c}") for c in CUBE_COLUMNS])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUBE_COLUMNS])
    bought = orders.where(F.col("customer_id").isNotNull()).join(keys, same).select("customer_id", "cell").distinct()
    customers = bought.repartition("customer_id").join(groups_of_cell, "cell").groupBy("customer_id").agg(
        F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups")) \
        .select(F.explode("groups").alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("customers"))
    return groups.join(customers, "group", "left").select(
        "grouped_by", *CUBE_COLUMNS, "total_orders", "total_quantity_sold", "total_net_revenue",
        F.coalesce("customers", F.lit(0)).alias("customers"))


def campaign_acquisition(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Customers whose first order each kind of campaign won, and what they ordered later.

    Copies of an order count once. First orders without a known campaign form a row of NULL labels.
    """
    once = orders.where(F.col("customer_id").isNotNull()) \
        .select("id", "customer_id", "order_datetime", "campaign_id", "net_price").dropDuplicates(["id"])
    customers = once.groupBy("customer_id").agg(
        F.min(F.struct("order_datetime", "id", "campaign_id", "net_price")).alias("first"),
        (F.count(F.lit(1)) - 1).alias("later"), F.sum("net_price").alias("net"))
    won = customers.groupBy("first.campaign_id").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum("first.net_price").alias("first_revenue"),
        F.count(F.when(F.col("later") > 0, 1)).alias("returning_customers"), F.sum("later").alias("later_orders"),
        F.sum(F.col("net") - F.col("first.net_price")).alias("later_revenue"))
    labels = campaigns.select(F.col("id").alias("campaign_id"), "campaign_type", "platform")
    kinds = won.join(labels, "campaign_id", "left").groupBy("campaign_type", "platform")
    return kinds.agg(*[F.sum(c).cast(MONEY_SUM if c.endswith("revenue") else "long").alias(c) for c in won.columns[1:]])
