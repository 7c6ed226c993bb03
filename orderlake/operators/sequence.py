"""Dense row numbering that never funnels a large group into one task.

A window ``row_number() OVER (PARTITION BY day ORDER BY ts)`` sorts each day in
a single task, and a global ``row_number()`` sorts everything in one. Here rows
are instead range-partitioned on the full sort key, so a busy day (or the whole
table) is spread over many sorted partitions. Each partition numbers its rows
locally; a small table of per-partition counts then gives every partition the
number of rows of the same group that sort before it. The result is the same
as the window's, for any partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import order_date
from orderlake.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                out: str = "seq") -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``group_cols``, in the
    order of ``order_cols`` (ascending, NULLs first).

    Identical copies are counted and then numbered among themselves, so even one
    huge group of them is spread over many tasks. A row's place follows from its
    values alone: a task repeated after a loss deals its rows out as before. Other
    rows that are equal in every sort column take consecutive numbers.

    Groups are calendar days, or the whole table: every task gets one offset
    for each partition and each day, which stays small at any number of rows.
    """
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_same"))
    keyed = copies.withColumn("_nth_same", F.explode(F.sequence(F.lit(1), F.col("_same"))))
    sort_key = [F.col(c) for c in group_cols] + order_exprs + [F.xxhash64(*df.columns), F.col("_nth_same")]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (keyed.repartitionByRange(parts, *sort_key)
              .sortWithinPartitions(*sort_key)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
              .drop("_mid", "_same", "_nth_same"))
    # The positions are read twice (counts and numbering). Two evaluations of
    # the range shuffle may sample different split points, so the tagged rows
    # are written once to the shared checkpoint folder and both reads use them.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)

    runs = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col("_pid").alias("_o_pid"), *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.col("_first").alias("_o_first"),
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_o_before"))

    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_o_{c}").eqNullSafe(F.col(c)) for c in group_cols],
                  F.col("_o_pid") == F.col("_pid"))
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    seq = (F.col("_o_before") + F.col("_pos") - F.col("_o_first") + F.lit(1)).cast("long")
    return joined.withColumn(out, seq).select(*df.columns, out)


def daily_sequence(orders: DataFrame, ts_col: str = "order_datetime", tiebreak: str = "id",
                   day_col: str = "order_date", out: str = "seq") -> DataFrame:
    """Number each day's rows from 1 by timestamp, then ``tiebreak``."""
    with_day = orders.withColumn(day_col, order_date(ts_col))
    return number_rows(with_day, [day_col], [ts_col, tiebreak], out)


def sort_within_day(orders: DataFrame, ts_col: str = "order_datetime", day_col: str = "order_date",
                    out: str = "position") -> DataFrame:
    """Each row's position 1..n within its day, ascending by timestamp.

    The output is range-partitioned and sorted by day and timestamp, the
    layout a day-partitioned writer wants: each task writes few files, in
    time order.
    """
    with_day = orders.withColumn(day_col, order_date(ts_col))
    numbered = number_rows(with_day, [day_col], [ts_col], out)
    return numbered.sortWithinPartitions(day_col, out)


def surrogate_ids(rows: DataFrame, order_cols: list[Column | str], start_after: Column | int,
                  out: str = "new_id") -> DataFrame:
    """Dense, increasing ids ``start_after + 1, + 2, ...`` in ``order_cols`` order.

    ``start_after`` is typically the stored maximum id; given as a column it
    must be a single-row scalar subquery result joined in by the caller, or a
    literal.
    """
    numbered = number_rows(rows, [], order_cols, "_n")
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    return numbered.withColumn(out, (base + F.col("_n")).cast("long")).drop("_n")
