"""Orders that lie by day already are written by day without being moved. The rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from orderlake.operators import enrich as E
from orderlake.operators.history import enrich_orders_at_order_time
from orderlake.plans import jobs as J
from orderlake.schemas import CUSTOMER_VERSIONS
from orderlake.sources import lake as L
from test_upkeep import dimensions, orders_of


def loaded_lake(spark, workdir):
    lake, dims = L.Lake(workdir), {name: rows.union(rows) for name, rows in dimensions(spark).items()}
    raw = orders_of(spark, *[(i, i % 8 or None, 1 + i % 5) for i in range(60)], (7, 7, 3))
    J.ingest_orders(spark, raw, lake, "2024-01-01", "2024-01-07")
    J.ingest_dimensions(spark, dims, lake)
    return lake, rows_of(E.enrich_orders(raw, *dims.values()))


@pytest.mark.parametrize("customers", [J.SMALL_CUSTOMERS, 0])
def test_enrichment_leaves_orders_with_their_day(spark, workdir, monkeypatch, customers):
    lake, expected = loaded_lake(spark, workdir)
    written = []

    def write(df, *args, **kwargs):
        written.append(df._jdf.queryExecution().optimizedPlan().toString())
        L.partition_overwrite(df, *args, **kwargs)

    monkeypatch.setattr(J, "partition_overwrite", write)
    monkeypatch.setattr(J, "SMALL_CUSTOMERS", customers)
    assert_same_rows(rows_of(J.enrich_all(spark, lake)), expected)
    assert ("RebalancePartitions" in written[0]) == (customers == 0)


def test_each_mart_adds_up_its_own_columns(spark, workdir, monkeypatch):
    lake, _ = loaded_lake(spark, workdir)
    J.enrich_all(spark, lake)
    plans = {}

    def write(df, path):
        plans[path] = df._jdf.queryExecution().optimizedPlan().toString()
        L.snapshot_overwrite(df, path)

    monkeypatch.setattr(J, "snapshot_overwrite", write)
    J.build_marts(spark, lake)
    for mart in ("daily_sales_summary", "sales_by_campaign"):
        keys = [line for line in plans[lake.mart(mart)].splitlines() if "Aggregate" in line]
        assert keys and not any("product_name" in line for line in keys)


def test_rows_scattered_over_tasks_are_gathered_first(spark, workdir):
    by_day = spark.range(0, 4000, 1, 8).withColumn("order_date", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 100).cast("int")))
    scattered = by_day.withColumn("order_date", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 40).cast("int")))
    for i, (rows, stays) in enumerate([(by_day, True), (scattered, False)]):
        assert L.lies_by(rows) == stays
        L.replace_partitions(rows, f"{workdir}/{i}", spark.range(0).schema, [])
        stored = spark.read.parquet(f"{workdir}/{i}").select("id", "order_date", "_metadata.file_path")
        assert stored.select("file_path").distinct().count() == 40
        assert sorted(r.id for r in stored.collect()) == list(range(4000))


def test_attributes_of_order_time_are_joined_before_catalogue_texts(spark):
    dims = dimensions(spark)
    versions = spark.createDataFrame([], CUSTOMER_VERSIONS)
    raw = orders_of(spark, (1, 1, 1), (2, None, 2))
    one, other = (enrich_orders_at_order_time(raw, versions, dims["campaign"], dims["product"], by_day=d) for d in (True, False))
    assert_same_rows(rows_of(one), rows_of(other))
    moved = one._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert len(moved) == 2 and "product_name" in moved[0]


def test_orders_of_a_frequent_customer_are_not_joined_in_one_task(spark, monkeypatch):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(E, "described_by_day", lambda orders, *catalogue: orders)
    try:
        # Half the orders are those of customer 1, a quarter have none, and customer 1 was delivered twice.
        raw = orders_of(spark, *[(i, (1, None, 1, i)[i % 4], 1) for i in range(800)]).repartition(8)
        dims = dimensions(spark)
        customers = dims["customer"].union(dims["customer"].where("id = 1"))
        joined = E.enrich_orders_by_day(raw, customers, dims["campaign"], dims["product"])
        assert_same_rows(rows_of(joined), rows_of(E.join_customers(E.narrowed(raw), customers)))
        assert max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()) < 300
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
