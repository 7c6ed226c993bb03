"""Order-level reports against SQL, plus laws that SQL cannot state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.plans import orders as P

CASES = [
    (P.order_date, P.ORDER_DATE_SQL),
    (P.order_time, P.ORDER_TIME_SQL),
    (P.day_label, P.DAY_LABEL_SQL),
    (P.compose_timestamp, P.COMPOSE_TIMESTAMP_SQL),
    (P.date_spine, P.DATE_SPINE_SQL),
    (P.date_range_filter, P.DATE_RANGE_FILTER_SQL),
    (P.gross_price, P.GROSS_PRICE_SQL),
    (P.discount_amount, P.DISCOUNT_AMOUNT_SQL),
    (P.net_price, P.NET_PRICE_SQL),
    (P.daily_sequence, P.DAILY_SEQUENCE_SQL),
    (P.format_order_id, P.FORMAT_ORDER_ID_SQL),
    (P.surrogate_ids, P.SURROGATE_IDS_SQL),
    (P.lookup_price, P.LOOKUP_PRICE_SQL),
    (P.lookup_discount, P.LOOKUP_DISCOUNT_SQL),
    (P.prepare_orders, P.PREPARE_ORDERS_SQL),
    (P.key_bounds, P.KEY_BOUNDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, source_dir, query, sql):
    assert_same_rows(rows_of(query(spark, source_dir)), duck_rows(sql, source_dir))


def test_compose_timestamp_round_trips(spark, source_dir):
    df = P.compose_timestamp(spark, source_dir)
    src = P._s(spark, source_dir).orders.select("id", "order_datetime")
    bad = df.join(src, "id").where(F.col("composed") != F.col("order_datetime"))
    assert bad.count() == 0


def test_sort_within_day_positions(spark, source_dir):
    df = P.sort_within_day(spark, source_dir)
    per_day = df.groupBy("order_date").agg(F.count("*").alias("n"), F.min("position").alias("lo"),
                                           F.max("position").alias("hi"),
                                           F.countDistinct("position").alias("k"))
    assert per_day.where("lo != 1 or hi != n or k != n").count() == 0
    pairs = df.alias("a").join(df.alias("b"), ["order_date"]).where(
        (F.col("a.position") < F.col("b.position")) & (F.col("a.order_datetime") > F.col("b.order_datetime")))
    assert pairs.limit(1).count() == 0
    assert df.count() == P._s(spark, source_dir).orders.count()


def test_numbering_ignores_partitioning(spark, sf_small):
    from orderlake.operators.sequence import daily_sequence
    from orderlake.sources.tables import SourceTables

    o = SourceTables(spark, sf_small).orders.select("id", "order_datetime")
    a = rows_of(daily_sequence(o.repartition(1)))
    b = rows_of(daily_sequence(o.repartition(13)))
    assert a == b


def test_numbering_of_a_single_huge_group_of_copies(spark):
    from orderlake.operators.sequence import number_rows

    df = spark.range(5000).select(F.lit(1).alias("g"), F.lit(7).alias("t"))
    out = number_rows(df, ["g"], ["t"], "seq")
    got = sorted(r.seq for r in out.collect())
    assert got == list(range(1, 5001))


def test_reversed_window_is_an_error():
    from orderlake.functions.dates import parse_window

    with pytest.raises(ValueError):
        parse_window("2024-02-02", "2024-02-01")
    assert parse_window("2024-02-02") == (parse_window("2024-02-02", "2024-02-02"))
