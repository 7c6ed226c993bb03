"""Demand forecasts from the order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date

WEEK = 7
NEGLIGIBLE = 0.000001


def _without_noise(value: Column) -> Column:
    return F.when(value < NEGLIGIBLE, 0.0).otherwise(value)


def forecast_product_demand(orders: DataFrame, days_ahead: int = 14) -> DataFrame:
    """Units of each product expected on each of the days after the history, with the model's typical error.

    The model is a level for the weekday plus a slope times the day number, fitted by least squares over every
    day of the history, days without sales included. All products share the calendar, so its sums are known
    from the history's length alone and a product needs only sums over the days it sold on. Copies of an order
    count once. A history of 7 days or less determines no slope and gives no rows.
    """
    once = orders.select("id", "product_id", "quantity", order_date("order_datetime").alias("date")).dropDuplicates(["id"])
    first, last = orders.agg(F.min(order_date("order_datetime")), F.max(order_date("order_datetime"))).first()
    days = (last - first).days + 1 if first else 0
    if days <= WEEK:
        return orders.sparkSession.createDataFrame(
            [], "product_id long, forecast_date date, expected_units double, typical_error double")

    # Of each weekday: how often it occurs, and its mean day number.
    times = [(days - k + WEEK - 1) // WEEK for k in range(WEEK)]
    mean_day = [k + WEEK * (n - 1) / 2 for k, n in enumerate(times)]
    spread = sum(WEEK ** 2 * (n ** 3 - n) / 12 for n in times)

    daily = once.groupBy("product_id", F.datediff("date", F.lit(first)).alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    weekday = F.col("day") % WEEK
    from_mean = F.col("day") - F.get(F.array(*map(F.lit, mean_day)), weekday)
    mean_units = [F.sum(F.when(weekday == k, F.col("units")).otherwise(0)) / n for k, n in enumerate(times)]
    fitted = daily.groupBy("product_id").agg(
        (F.sum(from_mean * F.col("units")) / spread).alias("slope"), F.array(*mean_units).alias("mean_units"),
        F.collect_list(F.struct("day", "units")).alias("sold")) \
        .withColumn("levels", F.array(*[F.col("mean_units")[k] - F.col("slope") * m for k, m in enumerate(mean_day)]))

    def expected(day: Column) -> Column:
        return F.get("levels", day % WEEK) + F.col("slope") * day

    # Days without sales are off by the model's own size: add that up for all days, then correct those with sales.
    unsold = F.aggregate(F.sequence(F.lit(0), F.lit(days - 1)), F.lit(0.0), lambda total, day: total + F.abs(expected(day)))
    error = F.aggregate("sold", unsold, lambda total, on: total + F.abs(on["units"] - expected(on["day"]))
                        - F.abs(expected(on["day"]))) / days
    ahead = F.explode(F.sequence(F.lit(days), F.lit(days + days_ahead - 1))).alias("day")
    return fitted.withColumn("typical_error", _without_noise(error)).select("product_id", "slope", "levels", "typical_error", ahead).select(
        "product_id", F.date_add(F.lit(first), F.col("day")).alias("forecast_date"),
        _without_noise(expected(F.col("day"))).alias("expected_units"), "typical_error")
