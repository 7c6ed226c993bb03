"""Reading from and writing to the operational database over JDBC.

* ``jdbc_snapshot`` reads a whole table, split into parallel range reads on
  its integer key between the key's smallest and largest value.
* ``jdbc_date_range`` reads one date window of orders with one read per day;
  each day's predicate is evaluated by the database, so only the window's
  rows cross the network.
* ``jdbc_append`` bulk-inserts rows in batches, leaving ``id`` to the
  database's identity column.
* ``jdbc_upsert`` applies an upsert batch: new keys are appended; matched
  rows go to a staging table and one set-based ``UPDATE ... FROM`` (or
  ``MERGE``) applies them inside the database.

Timestamps are read as wall-clock values (``preferTimestampNTZ``). Predicates
use the JDBC escape syntax for timestamp literals, which every JDBC driver
translates to its own dialect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.dates import parse_window
from orderlake.session import checkpoint_root

WALL_CLOCK = {"preferTimestampNTZ": "true"}


def _props(properties: dict[str, str] | None, **extra: str) -> dict[str, str]:
    return {**WALL_CLOCK, **(properties or {}), **extra}


def key_bounds_query(table: str, key: str = "id") -> str:
    """A subquery giving the smallest and largest key of ``table``."""
    return f'(SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}) bounds'


def jdbc_snapshot(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                  key: str = "id", num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel range reads on ``key``.

    The bounds only shape the split: rows outside them (and rows with a NULL
    key) land in the first or last read, so every row is read exactly once.
    """
    props = _props(properties, fetchsize=str(fetch_size))
    bounds = spark.read.jdbc(url, key_bounds_query(table, key), properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)


def _ts(value: dt.datetime) -> str:
    return "{ts '" + value.strftime("%Y-%m-%d %H:%M:%S") + "'}"


def day_predicates(ts_col: str, start: str | dt.date | None, end: str | dt.date | None) -> list[str]:
    """One half-open timestamp predicate per day of the inclusive window."""
    s, e = parse_window(start, end)
    out = []
    day = s
    while day <= e:
        lo = dt.datetime.combine(day, dt.time())
        hi = lo + dt.timedelta(days=1)
        out.append(f'"{ts_col}" >= {_ts(lo)} AND "{ts_col}" < {_ts(hi)}')
        day += dt.timedelta(days=1)
    return out


def jdbc_date_range(spark: SparkSession, url: str, table: str, ts_col: str = "order_datetime",
                    start: str | dt.date | None = None, end: str | dt.date | None = None,
                    properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``table`` whose calendar date of ``ts_col`` lies in the window,
    read as one database query per day."""
    return spark.read.jdbc(url, table, predicates=day_predicates(ts_col, start, end),
                           properties=_props(properties, fetchsize=str(fetch_size)))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Insert every row of ``df`` (without ``id``) in batched statements."""
    rows = df.drop("id") if "id" in df.columns else df
    rows.write.jdbc(url, table, mode="append", properties=_props(properties, batchsize=str(batch_size)))


def update_from_staging_sql(table: str, staging: str, key: str, update_cols: list[str], ts_col: str,
                            start: dt.date, end: dt.date, dialect: str = "postgres") -> str:
    """One set-based statement applying staged rows to ``table`` by ``key``,
    limited to stored rows dated inside the window.

    ``postgres`` uses ``UPDATE ... FROM``; ``merge`` uses standard ``MERGE``.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    window = f't."{ts_col}" >= {_ts(lo)} AND t."{ts_col}" < {_ts(hi)}'
    if dialect == "postgres":
        sets = ", ".join(f'"{c}" = s."{c}"' for c in update_cols)
        return (f'UPDATE {table} t SET {sets} FROM {staging} s '
                f'WHERE t."{key}" = s."{key}" AND {window}')
    if dialect == "merge":
        sets = ", ".join(f'"{c}" = s."{c}"' for c in update_cols)
        return (f'MERGE INTO {table} t USING {staging} s ON t."{key}" = s."{key}" AND {window} '
                f'WHEN MATCHED THEN UPDATE SET {sets}')
    raise ValueError(f"unknown dialect {dialect}")


def execute_statement(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> int:
    """Run one DML statement on the database from the Spark driver."""
    props = properties or {}
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        stmt = conn.createStatement()
        try:
            return stmt.executeUpdate(sql)
        finally:
            stmt.close()
    finally:
        conn.close()


def jdbc_upsert(spark: SparkSession, batch_valid_rows: DataFrame, url: str, table: str, staging: str,
                start: dt.date, end: dt.date, update_cols: list[str], properties: dict[str, str] | None = None,
                key: str = "order_id", ts_col: str = "order_datetime", dialect: str = "postgres") -> None:
    """Apply an upsert batch's valid rows to a database order table.

    Keys stored inside the window are read with one query per day; matched
    rows are written to ``staging`` and applied with one set-based statement,
    new keys are appended. Running it again applies the same values again.
    """
    # The stored keys are fixed before anything is written: re-reading them
    # after the update would see rows that moved within the window.
    checkpoint_root(spark)
    stored = jdbc_date_range(spark, url, table, ts_col, start, end, properties).select(key).distinct().checkpoint()
    matched = batch_valid_rows.join(stored, key, "left_semi")
    fresh = batch_valid_rows.join(stored, key, "left_anti")
    matched.select(key, *update_cols).write.jdbc(url, staging, mode="overwrite",
                                                 properties=_props(properties, truncate="true"))
    execute_statement(spark, url, update_from_staging_sql(table, staging, key, update_cols, ts_col, start, end,
                                                          dialect), properties)
    jdbc_append(fresh.drop(*[c for c in fresh.columns if c.startswith("window_") or c == "batch_id"]),
                url, table, properties)

