"""Restated revenue, days that left the source, forecasts and labels; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.operators import enrich as E
from orderlake.operators.forecast import forecast_product_demand
from orderlake.operators.labels import standard_labels, with_standard_labels
from orderlake.plans import jobs as J
from orderlake.plans import upkeep as U
from orderlake.plans import workflows as W
from orderlake.plans.analysis import explain_restated_revenue
from orderlake.schemas import ORDERS
from orderlake.sources.lake import Lake
from orderlake.sources.tables import SourceTables
from test_corrections import order
from test_upkeep import dimensions, orders_of


def test_restated_revenue_adds_up(spark, source_dir):
    before = [tuple(r) for r in SourceTables(spark, source_dir).orders.collect()]
    after = [tuple(r) for r in W.sequential_batch_replay(spark, source_dir).collect()]
    stored, days = {r[0]: r for r in before}, defaultdict(lambda: [0] * 5)
    for r in before:
        days[r[2].date()][0] += r[9]
    for r in after:
        d = days[r[2].date()]
        d[4] += r[9]
        if r[0] not in stored:
            d[1] += 1
            d[2] += r[9]
        elif stored[r[0]] != r:
            d[3] += 1
    expected = Counter((day, b, n, net, c, a - b - net, a) for day, (b, n, net, c, a) in days.items())
    assert_same_rows(rows_of(explain_restated_revenue(spark, source_dir)), expected)


def test_labels_match_sql(spark, source_dir):
    assert_same_rows(rows_of(W.standardize_labels(spark, source_dir)), duck_rows(W.STANDARDIZE_LABELS_SQL, source_dir))


def test_standard_labels_are_stable(spark):
    rows = [(1, "Win  Back"), (2, "win back "), (3, " win\tback"), (4, None), (5, " "), (6, "CAFÉ"), (7, "café"), (8, "cafe")]
    snapshot = spark.createDataFrame(rows, "id long, label string")
    labels = standard_labels(snapshot, ["label"])
    cleaned = with_standard_labels(snapshot, labels, ["label"])
    assert sorted(map(tuple, cleaned.collect())) == [
        (1, "win back"), (2, "win back"), (3, "win back"), (4, None), (5, ""), (6, "CAFÉ"), (7, "CAFÉ"), (8, "cafe")]
    assert standard_labels(cleaned, ["label"]).where("original != standard").count() == 0


def test_written_snapshots_change_labels_only(spark, sf_small, workdir):
    s, lake = SourceTables(spark, sf_small), Lake(workdir)
    dims = {"customer": s.customers, "campaign": s.campaigns, "product": s.products}
    U.standardize_dimensions(spark, dims, lake)
    for name, columns in U.DIMENSION_LABELS.items():
        stored = J.read_dimension(spark, lake, name)
        assert_same_rows(rows_of(stored.drop(*columns)), rows_of(dims[name].drop(*columns)))
    again = U.standardize_dimensions(spark, {name: J.read_dimension(spark, lake, name) for name in dims}, lake)
    assert again.where("original != standard").count() == 0


@pytest.mark.parametrize("days", [7, 8, 30])
def test_forecast_is_the_least_squares_fit(spark, days):
    rng, first = np.random.default_rng(days), dt.datetime(2024, 2, 20, 12)
    units = {p: rng.integers(0, 5, days) * rng.integers(0, 2, days) for p in (1, 2)}
    units[1][0] = units[1][-1] = 2
    rows = [order(ORDERS, id=100 * p + t, product_id=p, quantity=int(n), order_datetime=first + dt.timedelta(t))
            for p, sold in units.items() for t, n in enumerate(sold) if n]
    found = {(r.product_id, r.forecast_date): r for r in forecast_product_demand(spark.createDataFrame(rows + rows[:3], ORDERS)).collect()}
    if days < 8:
        assert not found
        return
    design = lambda ts: np.array([[float(t % 7 == k) for k in range(7)] + [t] for t in ts])
    for p, sold in units.items():
        model = np.linalg.lstsq(design(range(days)), sold, rcond=None)[0]
        error = np.abs(sold - design(range(days)) @ model).mean()
        for t, value in zip(range(days, days + 14), design(range(days, days + 14)) @ model, strict=True):
            row = found.pop((p, (first + dt.timedelta(t)).date()))
            assert (row.expected_units, row.typical_error) == pytest.approx((max(value, 0), error), abs=2e-6)
    assert not found


def test_sync_runs_only_differing_days_again(spark, workdir, monkeypatch):
    lake, dims = Lake(workdir), dimensions(spark)
    old = orders_of(spark, (1, 1, 1), (2, 2, 2), (2, 2, 2), (3, 3, 3), (4, None, 5))
    J.backfill(spark, old, dims, lake, dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    # Customer and campaign swap places on day 1, a copy goes on day 2, day 5 moves to day 6.
    source = orders_of(spark, (1, None, 1), (2, 2, 2), (3, 3, 3), (4, None, 6)).withColumn(
        "campaign_id", F.when(F.col("id") == 1, 1).cast("long"))
    files = lambda: {(r.order_date.day, r.file_path) for r in spark.read.parquet(lake.raw_orders).select("order_date", "_metadata.file_path").collect()}
    before = files()

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(J, "enrich_listed_days", stop)
        U.sync_with_source(spark, source, lake)
    assert {f for f in files() if f[0] == 3} == {f for f in before if f[0] == 3}
    assert U.sync_with_source(spark, source, lake).count() == 0  # but what was stopped is finished
    clean = Lake(f"{workdir}/clean")
    J.backfill(spark, source, dims, clean, dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    assert_same_rows(rows_of(J.read_raw_orders(spark, lake)), rows_of(J.read_raw_orders(spark, clean)))
    assert_same_rows(rows_of(J.read_wide(spark, lake)), rows_of(J.read_wide(spark, clean)))
    for mart in J.MART_NAMES:
        assert_same_rows(rows_of(J.read_mart(spark, lake, mart)), rows_of(J.read_mart(spark, clean, mart)))

    report = U.sync_with_source(spark, old, lake).collect()
    assert {(r.order_date.day, *tuple(r)[1:]) for r in report} == {(1, 1, 1, 1, 1), (2, 2, 1, 1, 0), (5, 1, 0, 1, 0), (6, 0, 1, 0, 1)}


def test_orders_move_to_their_day_without_catalogue_texts(spark, workdir, monkeypatch):
    """Repeated and unknown references included; a large catalogue goes another way to the same rows."""
    dims = {name: rows.union(rows) for name, rows in dimensions(spark).items()}
    raw = orders_of(spark, (1, 1, 1), (1, 1, 1), (2, 99, 2), (3, None, 5))
    expected = rows_of(E.enrich_orders(raw, *dims.values()))
    plan = E.enrich_orders_by_day(raw, *dims.values())._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    moved = next(i for i, line in enumerate(lines) if "RebalancePartitions" in line)
    below = next((i for i in range(moved + 1, len(lines)) if len(lines[i]) - len(lines[i].lstrip(" :+-")) <=
                  len(lines[moved]) - len(lines[moved].lstrip(" :+-"))), len(lines))
    assert "country" in "".join(lines[moved:below]) and "product_name" not in "".join(lines[moved:below])
    for limit in (J.SMALL_CATALOGUE, 0):
        monkeypatch.setattr(J, "SMALL_CATALOGUE", limit)
        lake = Lake(f"{workdir}/{limit}")
        J.ingest_orders(spark, raw, lake, "2024-01-01", "2024-01-07")
        J.ingest_dimensions(spark, dims, lake)
        assert_same_rows(rows_of(J.enrich_all(spark, lake)), expected)
