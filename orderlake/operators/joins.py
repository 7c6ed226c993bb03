"""Joins of orders to their dimensions.

These are plain equality joins. Adaptive execution broadcasts a side that it has
measured to be small and splits the partitions of hot keys, such as a guest
account or NULL references, over several tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_work_dir


def left_join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)``: the fact columns, then the dimension's other columns.

    ``dim`` must already name its key ``key`` (see ``lookup_projection``). A
    dimension key that occurs twice yields two rows per fact row, as SQL does.
    """
    columns = [*fact.columns, *(c for c in dim.columns if c != key)]
    return fact.join(dim, key, "left").select(*columns)


def left_join_large_dimension(fact: DataFrame, dim: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """``left_join_dimension`` for a dimension that can't be sent to every task.

    Fact rows move to the task that holds their key. Those of a key that makes up more than ``share`` of all rows,
    and those without a key, would be too many for one task: they stay where they are, and the few dimension rows
    that they need are sent to them. ``fact`` is read twice to find these keys, so it should be stored.
    """
    frequent = [k for k in fact.freqItems([key], share).first()[0] if k is not None]
    stays = F.col(key).isNull() | F.col(key).isin(frequent)
    near = left_join_dimension(fact.where(stays), F.broadcast(dim.where(F.col(key).isin(frequent))), key)
    return near.unionByName(left_join_dimension(fact.where(~stays), dim, key))


def repeated_key_weights(dim: DataFrame, key: str, weight: str) -> DataFrame:
    """``(key, weight)`` for dimension keys that occur more than once.

    A left join to such a dimension turns one fact row into ``weight`` rows.
    Aggregates can apply that multiplicity as a weight instead of materialising
    the copies; keys that occur once or not at all have weight 1.
    """
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(weight))
            .where(F.col(weight) > 1))


def with_join_weight(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], weight: str = "_w") -> DataFrame:
    """Add column ``weight``: how many rows each fact row becomes after left
    joins to every ``(dim, fact_key, dim_key)`` in ``dims``.

    The repeated ids are found and stored first. They are few, however large their dimension is, and Spark
    decides by the size of their files whether to broadcast them, so the fact rows need not be shuffled.
    """
    spark = fact.sparkSession
    found = [repeated_key_weights(dim.select(F.col(dim_key).alias("id")), "id", "copies").withColumn("dim", F.lit(i))
             for i, (dim, _, dim_key) in enumerate(dims)]
    path = f"{new_work_dir(spark, 'repeated-ids')}/ids"
    reduce(DataFrame.unionByName, found).write.parquet(path)
    repeated = spark.read.schema("id long, copies long, dim int").parquet(path)
    out, total = fact, F.lit(1).cast("long")
    for i, (_, fact_key, _) in enumerate(dims):
        ids = repeated.where(F.col("dim") == i).select(F.col("id").alias(fact_key), F.col("copies").alias(f"_w{i}"))
        out, total = left_join_dimension(out, ids, fact_key), total * F.coalesce(F.col(f"_w{i}"), F.lit(1))
    return out.withColumn(weight, total).drop(*[f"_w{i}" for i in range(len(dims))])
