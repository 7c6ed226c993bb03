"""Reruns, erasure, compaction, imports, replays and histories on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators.history import customer_periods, join_customers_at_order_time
from orderlake.plans import jobs as J
from orderlake.plans import upkeep as U
from orderlake.schemas import CAMPAIGNS, CUSTOMER_VERSIONS, CUSTOMERS, ORDER_BATCHES, ORDERS, PRODUCTS
from orderlake.sources.lake import Lake
from orderlake.sources.text_export import read_text_export, write_text_export
from test_corrections import order


def dimensions(spark):
    return {"customer": spark.createDataFrame([(i, f"Land {i}", 30, None) for i in range(1, 7)], CUSTOMERS),
            "campaign": spark.createDataFrame([(1, "Spring", 10, "Mail"), (2, "Autumn", 75, "Web")], CAMPAIGNS),
            "product": spark.createDataFrame([(i, f"Thing {i}", "Things", Decimal(i)) for i in (1, 2, 9)], PRODUCTS)}


def orders_of(spark, *rows):
    return spark.createDataFrame([order(ORDERS, id=i, order_id=f"ORD-{i}", customer_id=c, order_datetime=dt.datetime(2024, 1, day, i % 24))
                                  for i, c, day in rows], ORDERS)


def test_order_that_moved_between_runs_counts_once(spark, workdir):
    lake, dims, days = Lake(workdir), dimensions(spark), ("2024-01-01", "2024-01-02")
    daily = lambda mart: {r.order_date: r.total_orders for r in mart.collect()}
    assert daily(J.rerun_dates(spark, orders_of(spark, (1, 1, 1), (2, 1, 2)), dims, lake, *days)) == {"2024-01-01": 1, "2024-01-02": 1}
    for _ in range(2):
        assert daily(J.rerun_dates(spark, orders_of(spark, (1, 1, 2), (2, 1, 2)), dims, lake, *days)) == {"2024-01-02": 2}
    J.load_order_store(orders_of(spark, (1, 1, 1)), lake)
    J.run_window(spark, lake, None, dims, "rerun_test", *days)
    assert daily(J.read_mart(spark, lake, "daily_sales_summary")) == {"2024-01-01": 1}


def test_erased_customer_is_in_no_file(spark, workdir, monkeypatch):
    lake, dims = Lake(workdir), dimensions(spark)
    orders = orders_of(spark, (1, 4, 1), (2, 5, 1), (3, None, 2), (4, 4, 3), (5, 6, 4))
    J.load_order_store(orders, lake)
    J.backfill(spark, orders, dims, lake, dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    bad = spark.createDataFrame([order(ORDER_BATCHES, order_id=None, customer_id=c) for c in (4, 5)], ORDER_BATCHES)
    J.replay_into_store(spark, lake, bad)
    gone = spark.createDataFrame([(4,), (4,), (77,), (None,)], "id long")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    for module, step in ((J, "replace_partitions"), (J, "enrich_listed_days"), (J, "build_marts")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(module, step, stop)
            U.erase_customers(spark, lake, gone)
    U.erase_customers(spark, lake, gone)
    assert U.erase_customers(spark, lake, gone) == []
    for layer in (lake.source_orders, lake.raw_orders, lake.wide_orders, lake.mart("customer_purchase_behavior"),
                  lake.quarantine("batch_rows"), *map(lake.staging, U.STAGED_COPIES)):
        rows = spark.read.option("recursiveFileLookup", "true").parquet(layer)
        assert "customer_id" not in rows.columns or not rows.where("customer_id = 4").count(), layer
    assert sorted(r.id for r in J.read_dimension(spark, lake, "customer").collect()) == [1, 2, 3, 5, 6]
    mart = J.read_mart(spark, lake, "customer_purchase_behavior").collect()
    assert sorted((r.customer_id or 0, r.country or "", r.total_orders) for r in mart) == [(0, "", 3), (5, "Land 5", 1), (6, "Land 6", 1)]


@pytest.mark.parametrize("stopped_in", ["write_few_files", "discard", None])
def test_compaction_keeps_every_row_at_any_stop(spark, workdir, monkeypatch, stopped_in):
    lake = Lake(workdir)
    rows = [(i, i % 3, 1 + i % 2) for i in range(12)] + [(1, 1, 2)] * 2
    for at in range(0, len(rows), 5):
        orders_of(spark, *rows[at:at + 5]).withColumn("order_date", F.to_date("order_datetime")).coalesce(1) \
            .write.mode("append").partitionBy("order_date").parquet(lake.raw_orders)
    orders_of(spark, (50, 1, 9)).withColumn("order_date", F.to_date("order_datetime")).write.mode("append") \
        .partitionBy("order_date").parquet(lake.raw_orders)
    read = lambda: Counter(r.id for r in J.read_raw_orders(spark, lake).collect())
    expected = Counter(i for i, _, _ in rows) + Counter([50])

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(J, stopped_in, stop)
            U.compact_raw_orders(spark, lake)
        assert read() == expected
    merged = U.compact_raw_orders(spark, lake)
    assert stopped_in or merged == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert read() == expected and {r.files for r in U.raw_files(spark, lake).collect()} == {1}
    assert U.compact_raw_orders(spark, lake) == []


def test_replay_resumes_after_the_last_committed_batch(spark, workdir, monkeypatch):
    lake = Lake(workdir)
    J.load_order_store(spark.createDataFrame([order(ORDERS)], ORDERS), lake)
    batches = spark.createDataFrame([order(ORDER_BATCHES, batch_id=b, quantity=b, order_id=f"ORD20240101-{k:06d}")
                                     for b in (1, 2, 3) for k in (1, b)][1:], ORDER_BATCHES)
    commit, applied = J.commit_change, []

    def second_stops(*args, **kwargs):
        if len(applied) == 1:
            raise KeyboardInterrupt
        applied.append(1)
        return commit(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(J, "commit_change", second_stops)
        J.replay_into_store(spark, lake, batches, per_commit=1)
    assert [r.batch_id for r in J.committed_batches(spark, lake).collect()] == [1]
    found = sorted((r.id, r.order_id[-1], r.quantity) for r in J.replay_into_store(spark, lake, batches, per_commit=1).collect())
    assert found == [(1, "1", 3), (2, "2", 2), (3, "3", 3)]
    assert sorted(r.batch_id for r in J.committed_batches(spark, lake).collect()) == [1, 2, 3]


def test_text_export_keeps_values_apart(spark, workdir):
    texts = ["", None, " ", "\\N", "N", "\\\\n", "a\nb", "a\r\nb", '"q", \'x\'', "t\tab", "\\", "\\\t\\t", "é,;|", "null"]
    rows = [order(ORDERS, id=i, order_id=t, quantity=None) for i, t in enumerate(texts)] * 2
    write_text_export(spark.createDataFrame(rows, ORDERS), workdir)
    found = read_text_export(spark, workdir, ORDERS)
    assert Counter(map(tuple, found.loaded.collect())) == Counter(rows) and found.quarantined.count() == 0
    good = ["7", "ORD", "2024-01-01 09:00:00", "1", "\\N", "1", "1", "5.00", "0.00", "5.00"]
    unfit = {"gross_price: out of range": (7, "100000000.00"), "discount: too many decimals": (8, "0.001"),
             "quantity: out of range": (6, "2147483648"), "customer_id: malformed": (3, "1.5"), "net_price: malformed": (9, ""),
             "order_datetime: out of range": (2, "2024-02-30 00:00:00"), "number of fields": (9, "1\t2")}
    lines = ["\t".join([*good[:at], value, *good[at + 1:]]) for at, value in unfit.values()] + ["\t".join(good)]
    spark.createDataFrame([(line,) for line in lines], "value string").write.mode("overwrite").text(workdir)
    found = read_text_export(spark, workdir, ORDERS)
    assert {tuple(r.reasons): r.record for r in found.quarantined.collect()} == {(r,): line for r, line in zip(unfit, lines)}
    assert [r.id for r in found.loaded.collect()] == [7]


def test_text_export_splits_a_record_once_and_reads_compiled(spark, workdir):
    write_text_export(spark.createDataFrame([order(ORDERS)], ORDERS), workdir)
    plan = read_text_export(spark, workdir, ORDERS).loaded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and "lambda" not in plan


def test_stored_import_is_not_parsed_again(spark, workdir):
    """Repeated, empty and missing texts, and a record that doesn't fit; all rows are made up for the test."""
    rows = [order(ORDERS, id=i, order_id=t, quantity=None) for i, t in enumerate([None, "", "\\N", "a\tb\n"])] * 2
    write_text_export(spark.createDataFrame(rows, ORDERS), f"{workdir}/in")
    whole = read_text_export(spark, f"{workdir}/in", ORDERS).stored(f"{workdir}/whole")
    assert Counter(map(tuple, whole.loaded.collect())) == Counter(rows) and whole.quarantined.count() == 0
    spark.createDataFrame([("7\tORD",), ("",)], "value string").write.mode("append").text(f"{workdir}/in")
    found = read_text_export(spark, f"{workdir}/in", ORDERS)
    stored = found.stored(f"{workdir}/mixed")
    for part in ("loaded", "quarantined"):
        assert Counter(map(str, getattr(stored, part).collect())) == Counter(map(str, getattr(found, part).collect()))
        assert "split(" not in getattr(stored, part)._jdf.queryExecution().optimizedPlan().toString()
    assert stored.quarantined.count() == 2 and stored.loaded.schema == found.loaded.schema
    with pytest.raises(ValueError, match="already"):
        found.stored(f"{workdir}/mixed")


def test_history_with_many_versions_of_one_customer(spark):
    r = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    moment = lambda: start + dt.timedelta(minutes=r.randrange(4000))
    versions = [(i, 1 if r.random() < 0.8 else r.randrange(2, 6), moment(), r.choice(["A", "a", None]), r.choice([30, None]), "x") for i in range(600)]
    versions += versions[:50]
    orders = [order(ORDERS, id=i, customer_id=r.choice([1, 1, 1, 2, 3, 9, None]), order_datetime=moment()) for i in range(500)]
    states = defaultdict(dict)
    for _, customer, at, *state in sorted(versions):
        states[customer][at] = tuple(state)
    periods = []
    for customer, known in states.items():
        ordered = sorted(known.items())
        changes = [(at, s) for n, (at, s) in enumerate(ordered) if not n or s != ordered[n - 1][1]]
        periods += [(customer, at, until, *s) for (at, s), until in zip(changes, [*(at for at, _ in changes[1:]), None])]
    log = spark.createDataFrame(versions, CUSTOMER_VERSIONS)
    assert Counter(map(tuple, customer_periods(log).collect())) == Counter(periods)
    found = join_customers_at_order_time(spark.createDataFrame(orders, ORDERS), log).collect()
    at_order = lambda o: max(((at, s) for at, s in states[o[3]].items() if at <= o[2]), default=(0, (None,) * 3))[1]
    assert Counter(map(tuple, found)) == Counter((*o, *at_order(o)) for o in orders)
