"""Quality checks against SQL on clean and on deliberately damaged rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from orderlake.plans import checks as P

CASES = [
    (P.check_columns, P.CHECK_COLUMNS_SQL),
    (P.check_primary_key, P.CHECK_PRIMARY_KEY_SQL),
    (P.check_foreign_keys, P.CHECK_FOREIGN_KEYS_SQL),
    (P.order_reasons, P.QUARANTINE_INVALID_ORDERS_SQL),
    (P.dedupe_raw_orders, P.DEDUPE_RAW_ORDERS_SQL),
    (P.price_consistency_check, P.PRICE_CONSISTENCY_CHECK_SQL),
    (P.validate_batches, P.VALIDATE_BATCHES_SQL),
    (P.touched_days_per_batch, P.TOUCHED_DAYS_PER_BATCH_SQL),
    (P.orders_after_deletions, P.DELETE_SET_NULL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, source_dir, query, sql):
    assert_same_rows(rows_of(query(spark, source_dir)), duck_rows(sql, source_dir))


def test_a_task_compares_a_bounded_number_of_rows(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.quality import dedupe_rows

    # 2000 different rows, each delivered twice, some of them with NULLs.
    key = F.col("id") % 2000
    rows = spark.range(4000).select(F.nullif(key, F.lit(7)).alias("id"), F.when(key % 3 > 0, key.cast("string")).alias("note"))
    once = dedupe_rows(rows, rows_per_task=100)
    assert_same_rows(rows_of(once), rows_of(rows.distinct()))
    assert max(r["count"] for r in once.groupBy(F.spark_partition_id()).count().collect()) <= 150
