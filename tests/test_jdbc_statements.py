"""The SQL text the JDBC jobs send; reading and writing need a live database."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.sources import jdbc


def test_one_predicate_per_day_with_half_open_bounds():
    preds = jdbc.day_predicates("order_datetime", "2024-03-01", "2024-03-03")
    assert preds == [
        "\"order_datetime\" >= {ts '2024-03-01 00:00:00'} AND \"order_datetime\" < {ts '2024-03-02 00:00:00'}",
        "\"order_datetime\" >= {ts '2024-03-02 00:00:00'} AND \"order_datetime\" < {ts '2024-03-03 00:00:00'}",
        "\"order_datetime\" >= {ts '2024-03-03 00:00:00'} AND \"order_datetime\" < {ts '2024-03-04 00:00:00'}",
    ]


def test_reversed_window_is_refused():
    with pytest.raises(ValueError):
        jdbc.day_predicates("order_datetime", "2024-03-03", "2024-03-01")


def test_update_statement_is_set_based_and_windowed():
    sql = jdbc.update_from_staging_sql("orders", "orders_stage", "order_id", ["quantity", "net_price"],
                                       "order_datetime", dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    assert sql == ("UPDATE orders t SET \"quantity\" = s.\"quantity\", \"net_price\" = s.\"net_price\" "
                   "FROM orders_stage s WHERE t.\"order_id\" = s.\"order_id\" AND "
                   "t.\"order_datetime\" >= {ts '2024-01-01 00:00:00'} AND "
                   "t.\"order_datetime\" < {ts '2024-01-02 00:00:00'}")
    merge = jdbc.update_from_staging_sql("orders", "s1", "order_id", ["quantity"], "order_datetime",
                                         dt.date(2024, 1, 1), dt.date(2024, 1, 2), dialect="merge")
    assert merge.startswith("MERGE INTO orders t USING s1 s ON t.\"order_id\" = s.\"order_id\"")
    assert merge.endswith("WHEN MATCHED THEN UPDATE SET \"quantity\" = s.\"quantity\"")
