"""Late, moved and partly delivered orders; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators.merge import Batch
from orderlake.plans import jobs as J
from orderlake.schemas import ORDER_BATCHES, ORDERS
from orderlake.sources import lake as L
from orderlake.sources.lake import Lake


def order(schema, **values):
    money = Decimal("5.00")
    row = dict(id=1, batch_id=1, window_start=dt.date(2024, 1, 1), window_end=dt.date(2024, 3, 31), order_id="ORD20240101-000001",
               order_datetime=dt.datetime(2024, 1, 1, 9), customer_id=1, campaign_id=None, product_id=1, quantity=1,
               gross_price=money, discount=Decimal("0.00"), net_price=money) | values
    return tuple(row[f.name] for f in schema.fields)


def test_late_part_of_a_committed_batch_fails(spark, workdir):
    lake = Lake(workdir)
    J.load_order_store(spark.createDataFrame([order(ORDERS)], ORDERS), lake)
    part = lambda n: spark.createDataFrame([order(ORDER_BATCHES, order_id=f"ORD20240101-{n:06d}")], ORDER_BATCHES)
    assert J.replay_into_store(spark, lake, part(2)).count() == 2
    assert J.replay_into_store(spark, lake, part(2)).count() == 2
    with pytest.raises(ValueError, match="other rows"):
        J.replay_into_store(spark, lake, part(3))


def test_day_without_orders_left_is_emptied(spark, workdir):
    lake, days = Lake(workdir), [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    J.load_order_store(spark.createDataFrame([order(ORDERS, order_datetime=dt.datetime(2024, 1, 2))], ORDERS), lake)
    J.ingest_orders(spark, spark.createDataFrame([order(ORDERS)], ORDERS), lake, *days)
    J.refresh_raw_days(spark, lake, days)
    assert [r.order_date for r in J.raw_window(spark, lake, *days).collect()] == [days[1]]


@pytest.mark.parametrize("module, step", [(L, "partition_overwrite"), (L, "truncate_partitions"), (J, "record_max_id")])
def test_stopped_upsert_is_finished_by_the_next_job(spark, workdir, monkeypatch, module, step):
    lake, days = Lake(workdir), (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    stored = [order(ORDERS, id=4), order(ORDERS, id=5, order_id="ORD20240102-000001", order_datetime=dt.datetime(2024, 1, 2))]
    J.load_order_store(spark.createDataFrame(stored, ORDERS), lake)
    rows = [order(ORDER_BATCHES, order_datetime=dt.datetime(2024, 1, 3)),
            order(ORDER_BATCHES, order_id="ORD20240104-000001", order_datetime=dt.datetime(2024, 1, 4))]
    batch = Batch(spark.createDataFrame(rows, ORDER_BATCHES), *days, 1)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(module, step, stop)
        J.upsert_order_store(spark, lake, batch)
    for _ in range(2):
        found = sorted((r.id, r.order_date.day) for r in J.read_order_store(spark, lake).collect())
        assert found == [(4, 3), (5, 2), (6, 4)]
        assert J.stored_max_id(spark, lake) == 6
        J.upsert_order_store(spark, lake, batch)


def test_replay_keeps_large_ids(spark, workdir):
    lake, large = Lake(workdir), 2**53 + 1
    J.load_order_store(spark.createDataFrame([order(ORDERS, id=large, customer_id=large)], ORDERS), lake)
    rows = [order(ORDER_BATCHES, quantity=3), order(ORDER_BATCHES, order_id="ORD20240101-000002", campaign_id=large)]
    replayed = J.replay_into_store(spark, lake, spark.createDataFrame(rows, ORDER_BATCHES)).collect()
    assert sorted((r.id, r.customer_id, r.campaign_id, r.quantity) for r in replayed) == \
        [(large, large, None, 3), (large + 1, 1, large, 1)]


def test_failed_snapshot_write_keeps_the_old_rows(spark, workdir):
    path = Lake(workdir).raw_dimension("campaign")
    read = lambda: [r.id for r in spark.read.schema("id long").parquet(path).collect()]
    L.snapshot_overwrite(spark.range(2), path)
    with pytest.raises(Exception, match="stopped"):
        L.snapshot_overwrite(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped")).cast("long")).alias("id")), path)
    assert sorted(read()) == [0, 1]
    L.snapshot_overwrite(spark.range(0), path)
    assert read() == []
