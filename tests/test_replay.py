"""Batch replay against a plain-Python sequential application of batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from conftest import normalize, rows_of
from orderlake.operators import merge as G
from orderlake.plans import jobs as J
from orderlake.plans import workflows as W
from orderlake.schemas import ORDER_BATCHES, ORDERS
from orderlake.sources.lake import Lake
from orderlake.sources.tables import SourceTables
from test_corrections import order

UPDATE = ["order_datetime", "campaign_id", "product_id", "quantity", "gross_price", "discount", "net_price"]
COLS = ["id", "order_id", "order_datetime", "customer_id", "campaign_id", "product_id", "quantity",
        "gross_price", "discount", "net_price"]


def sequential(orders: list[dict], batches: list[dict]) -> Counter:
    """Apply batches one at a time, the obvious way."""
    table = [dict(r) for r in orders]
    by_batch: dict[int, list[dict]] = {}
    for r in batches:
        by_batch.setdefault(r["batch_id"], []).append(r)
    for b in sorted(by_batch):
        rows = by_batch[b]
        counts = Counter(r["order_id"] for r in rows if r["order_id"] is not None)
        # Each row is judged against the window it states itself.
        valid = [r for r in rows if r["order_id"] is not None and counts[r["order_id"]] == 1
                 and r["window_start"] <= r["order_datetime"].date() <= r["window_end"]]
        fresh = []
        for r in valid:
            hits = [t for t in table if t["order_id"] == r["order_id"]
                    and r["window_start"] <= t["order_datetime"].date() <= r["window_end"]]
            for t in hits:
                for c in UPDATE:
                    t[c] = r[c]
            if not hits:
                fresh.append(r)
        top = max(t["id"] for t in table)
        fresh.sort(key=lambda r: (r["order_datetime"], r["order_id"]))
        for i, r in enumerate(fresh, start=1):
            table.append({c: r[c] for c in COLS if c != "id"} | {"id": top + i})
    return Counter(tuple(normalize(t[c]) for c in COLS) for t in table)


def test_replay_equals_sequential(spark, source_dir):
    s = SourceTables(spark, source_dir)
    orders = [r.asDict() for r in s.orders.collect()]
    batches = [r.asDict() for r in s.batches.collect()]
    got = W.sequential_batch_replay(spark, source_dir)
    assert rows_of(got) == sequential(orders, batches)


def test_replay_resumes_and_is_idempotent(spark, sf_small):
    from pyspark.sql import functions as F

    from orderlake.plans import jobs as J
    from orderlake.session import new_work_dir
    from orderlake.sources.lake import Lake

    s = SourceTables(spark, sf_small)
    lake = Lake(new_work_dir(spark, "replay-test"))
    J.load_order_store(s.orders, lake)
    ids = sorted(r.batch_id for r in s.batches.select("batch_id").distinct().collect())
    cut = ids[len(ids) // 2]
    # A first attempt that committed only the first half of the batches.
    J.replay_into_store(spark, lake, s.batches.where(F.col("batch_id") <= cut))
    resumed = rows_of(J.replay_into_store(spark, lake, s.batches))
    again = rows_of(J.replay_into_store(spark, lake, s.batches))
    orders = [r.asDict() for r in s.orders.collect()]
    batches = [r.asDict() for r in s.batches.collect()]
    expected = sequential(orders, batches)
    assert resumed == expected
    assert again == expected


def test_days_are_rewritten_once_for_many_commits(spark, workdir, monkeypatch):
    """Three commits, the first time stopped while they are applied; all rows are made up for the test."""
    stored = [order(ORDERS, id=7), order(ORDERS, id=8, order_id="ORD20240102-000001")]
    rows = [order(ORDER_BATCHES, batch_id=1, quantity=2), order(ORDER_BATCHES, batch_id=2, quantity=3),
            order(ORDER_BATCHES, batch_id=3, order_id="ORD20240103-000001"), order(ORDER_BATCHES, batch_id=3, order_id=None)]
    lake, batches, applied, apply = Lake(workdir), spark.createDataFrame(rows, ORDER_BATCHES), [], G.replay_batches

    def first_stops(*args):
        applied.append(1)
        if len(applied) == 1:
            raise KeyboardInterrupt
        return apply(*args)

    J.load_order_store(spark.createDataFrame(stored, ORDERS), lake)
    monkeypatch.setattr(G, "replay_batches", first_stops)
    with pytest.raises(KeyboardInterrupt):
        J.replay_into_store(spark, lake, batches, per_commit=1)
    assert sorted(r.batch_id for r in J.committed_batches(spark, lake).collect()) == [1, 2, 3]
    found = J.replay_into_store(spark, lake, batches, per_commit=1).collect()
    assert sorted((r.id, r.quantity) for r in found) == [(7, 3), (8, 1), (9, 1)]
    assert len(applied) == 2
    assert [(r.batch_id, r.order_id) for r in spark.read.parquet(lake.quarantine("batch_rows")).collect()] == [(3, None)]


def test_only_orders_that_batches_name_are_replayed(spark, workdir, monkeypatch):
    """Copies, missing keys, rows that no batch may change, and a second delivery; all rows are made up for the test."""
    at = lambda day: dt.datetime(2024, 1, day, 9)
    window = dict(window_start=dt.date(2024, 1, 1), window_end=dt.date(2024, 1, 3))
    stored = [order(ORDERS, id=1)] * 2 + [
        order(ORDERS, id=2, order_id=None), order(ORDERS, id=3, order_id="unnamed"), order(ORDERS, id=4, order_datetime=at(20)),
        order(ORDERS, id=5, order_id="only invalid"), order(ORDERS, id=6, order_id="next", order_datetime=at(5))]
    deliveries = [[order(ORDER_BATCHES, quantity=2, order_datetime=at(2), campaign_id=7, **window), order(ORDER_BATCHES, order_id=None, **window),
                   order(ORDER_BATCHES, order_id="new", **window), *[order(ORDER_BATCHES, order_id="only invalid", **window)] * 2],
                  [order(ORDER_BATCHES, batch_id=2, order_id="next", order_datetime=at(6), window_start=dt.date(2024, 1, 5),
                         window_end=dt.date(2024, 1, 6))]]
    lake, given, apply = Lake(workdir), [], G.replay_batches

    def seen(orders, *args):
        given.append(sorted(r.id for r in orders.collect()))
        return apply(orders, *args)

    J.load_order_store(spark.createDataFrame(stored, ORDERS), lake)
    monkeypatch.setattr(G, "replay_batches", seen)
    for delivery in deliveries:
        found = J.replay_into_store(spark, lake, spark.createDataFrame(delivery, ORDER_BATCHES))
    assert rows_of(found) == sequential([dict(zip(ORDERS.names, r)) for r in stored],
                                        [dict(zip(ORDER_BATCHES.names, r)) for d in deliveries for r in d])
    assert given == [[1, 1], [6]]


def test_batches_fill_an_empty_store(spark, workdir):
    batch = spark.createDataFrame([order(ORDER_BATCHES)], ORDER_BATCHES)
    assert [(r.id, r.quantity) for r in J.replay_into_store(spark, Lake(workdir), batch).collect()] == [(1, 1)]


def test_batches_are_digested_once_for_many_commits(spark, workdir, monkeypatch):
    """The second run adds a batch below a committed one; all rows are made up for the test."""
    lake, digested, digest = Lake(workdir), [], J._batch_contents
    batches = spark.createDataFrame([order(ORDER_BATCHES, batch_id=b, order_id=k) for b in (3, 5, 8, 9) for k in (None, "a", "a")],
                                    ORDER_BATCHES)
    monkeypatch.setattr(J, "_batch_contents", lambda df: digested.append(1) or digest(df))
    J.log_batches(spark, lake, batches.where("batch_id IN (5, 8, 9)"), per_commit=2)
    J.log_batches(spark, lake, batches, per_commit=2)
    assert len(digested) == 2
    assert rows_of(J.committed_batches(spark, lake)) == rows_of(digest(batches))
    logged = spark.read.schema(ORDER_BATCHES).parquet(lake.path("source", "batch_log")).select(*ORDER_BATCHES.names)
    assert rows_of(logged) == rows_of(batches)
