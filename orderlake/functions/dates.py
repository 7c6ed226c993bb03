"""Date and time column expressions.

Order timestamps are wall-clock ``timestamp_ntz`` values. Every expression here
works on the wall-clock value itself, so results never depend on the session
time zone (a daylight-saving gap cannot move 02:30 to 03:30).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_date(ts: ColumnOrName) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def order_time(ts: ColumnOrName) -> Column:
    """Wall-clock time of day as 24-hour ``HH:mm:ss`` text, whole seconds."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 12, 8)


def day_label(ts: ColumnOrName, pattern: str = "yyyy-MM-dd") -> Column:
    """Calendar day of a timestamp as text, ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    return F.date_format(F.to_date(_col(ts)), pattern)


def compose_timestamp(day: ColumnOrName, h: ColumnOrName, m: ColumnOrName, s: ColumnOrName) -> Column:
    """Wall-clock timestamp of a day at midnight plus hours, minutes and seconds."""
    return _col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), _col(h), _col(m), _col(s))


def parse_window(start: str | dt.date | None = None, end: str | dt.date | None = None,
                 today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Resolve an inclusive date window.

    ``start`` defaults to yesterday and ``end`` to ``start``. A window whose end
    precedes its start is an error rather than an empty or backwards range.
    """
    today = today or dt.date.today()
    s = _as_date(start) if start is not None else today - dt.timedelta(days=1)
    e = _as_date(end) if end is not None else s
    if e < s:
        raise ValueError(f"window end {e} precedes its start {s}")
    return s, e


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def in_window(ts: ColumnOrName, start: dt.date, end: dt.date) -> Column:
    """``start 00:00:00 <= ts < end + 1 day 00:00:00`` as a half-open range.

    Comparing the raw timestamp (not its date) keeps the predicate pushable to
    Parquet row-group statistics and to JDBC sources.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    c = _col(ts)
    # Literals are built from text: a Python datetime would pass through the
    # session time zone on its way to a wall-clock value.
    lo_lit = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_lit = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return (c >= lo_lit) & (c < hi_lit)


def date_range_filter(df: DataFrame, ts_col: str = "order_datetime",
                      start: str | dt.date | None = None, end: str | dt.date | None = None,
                      date_col: str | None = None) -> DataFrame:
    """Keep rows whose calendar date of ``ts_col`` lies in ``[start, end]``.

    When the frame also carries a partition column of dates (``date_col``), the
    same window is applied to it so that only the window's folders are listed.
    """
    s, e = parse_window(start, end)
    cond = in_window(ts_col, s, e)
    if date_col is not None:
        cond = cond & F.col(date_col).between(F.lit(s), F.lit(e))
    return df.where(cond)


def date_spine(spark: SparkSession, start: Column | dt.date, end: Column | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, in column ``day``.

    Literal bounds are validated first; for column bounds a reversed range
    fails the job instead of counting backwards.
    """
    if isinstance(start, dt.date) and isinstance(end, dt.date):
        parse_window(start, end)
        start, end = F.lit(start), F.lit(end)
    checked_end = F.when(end >= start, end).otherwise(
        F.raise_error(F.lit("date spine end precedes its start")).cast("date"))
    return spark.range(1).select(F.explode(F.sequence(start, checked_end)).alias("day"))
