"""The layered Parquet lake: raw, transformed and refined datasets.

Layout under a lake root (any Hadoop file system URI)::

    raw/order/order_date=YYYY-MM-DD/     orders, one folder per calendar day
    raw/<dimension>/snapshot=current/    full snapshots of customer, campaign, product
    transform/order/order_date=.../      the wide enriched table
    refine/<mart>/snapshot=current/      the four marts
    source/orders/order_date=.../        the operational order table
    source/batch_log/first_batch=.../    committed upsert batches that the order table's days don't hold yet
    quarantine/<name>/                   rows held back, with reasons
    staging/<purpose>/                   staged copies, emptied after a commit
    ledger/<name>/                       commit records of multi-step jobs

Old files go only after the new content is written in full. One job at a time
may write to a lake.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIMENSIONS = ("customer", "campaign", "product")
CURRENT = "snapshot=current"


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_orders(self) -> str:
        return self.path("raw", "order")

    def raw_dimension(self, name: str) -> str:
        return self.path("raw", name, CURRENT)

    @property
    def wide_orders(self) -> str:
        return self.path("transform", "order")

    def mart(self, name: str) -> str:
        return self.path("refine", name, CURRENT)

    @property
    def source_orders(self) -> str:
        return self.path("source", "orders")

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def staging(self, purpose: str) -> str:
        return self.path("staging", purpose)

    def ledger(self, name: str) -> str:
        return self.path("ledger", name)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with a declared schema, columns in schema order.

    Partition columns named in the schema are recovered from folder names
    with the declared type. A folder that holds no files yet (or does not
    exist) yields an empty DataFrame of the same schema instead of failing.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def snapshot_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole snapshot in ``path``, a folder named ``column=value``, with ``df``.

    The snapshot is one partition of its parent folder, and a dynamic overwrite
    swaps a partition only once all its new files are written. A failed job
    leaves the previous rows readable, and ``df`` may itself read them.
    """
    parent, _, folder = path.rstrip("/").rpartition("/")
    column, equals, value = folder.partition("=")
    if not equals:
        raise ValueError(f"a snapshot folder is named column=value, not {folder}")
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn(column, F.lit(value))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(parent))
    if not written.get["rows"]:
        # Without rows there is no partition to swap.
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(path)


# Days that a task may write at once without sorting its rows by day first.
OPEN_FILES = 16
ROWS_PER_FILE = 100_000


def partition_overwrite(df: DataFrame, path: str, partition_col: str = "order_date",
                        max_records_per_file: int = 5_000_000, tasks: int | None = None,
                        gathered: bool = False, sort_by: tuple[str, ...] = ()) -> None:
    """Replace only the partitions present in ``df``; all others survive.

    Uses dynamic partition overwrite: Spark stages the new files and swaps in
    each written partition at job commit. An empty ``df`` changes nothing.
    A rebalance on the partition column lets each task write few folders,
    while adaptive execution splits an oversized day over several tasks;
    files are further capped at ``max_records_per_file`` rows. Very many small
    partitions are better dealt over a given number of ``tasks``; rows that are
    ``gathered`` by partition already (see ``lies_by``) stay where they are, in
    their order. Other rows are sorted by ``sort_by`` within their partition:
    neighbours that are alike take less room.
    """
    if not gathered:
        dealt = df.repartition(tasks, partition_col) if tasks else df.hint("rebalance", partition_col)
        df = dealt.sortWithinPartitions(partition_col, *sort_by)
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, OPEN_FILES if gathered else 0)
    try:
        (df.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", max_records_per_file)
         .option("compression", "zstd")
         .partitionBy(partition_col)
         .parquet(path))
    finally:
        conf.set(writers, before)


def _pieces(df: DataFrame, partition_col: str) -> list:
    """``(partition, rows, tasks)``: how many tasks hold rows of each partition."""
    held = df.groupBy(partition_col, F.spark_partition_id().alias("_task")).agg(F.count(F.lit(1)).alias("rows"))
    return held.groupBy(partition_col).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("tasks")).collect()


def _few(pieces: list) -> bool:
    return sum(p.tasks for p in pieces) <= max(2 * len(pieces), sum(p.rows for p in pieces) // ROWS_PER_FILE)


def lies_by(df: DataFrame, partition_col: str = "order_date") -> bool:
    """Whether the tasks that read ``df`` can write its partitions into few files without moving a row.

    True of what was stored by partition, or in time order. It reads the partition column, so it is meant for
    stored rows, not for the outcome of a long computation.
    """
    return _few(_pieces(df, partition_col))


def write_few_files(df: DataFrame, path: str, files: dict, partition_col: str = "order_date") -> None:
    """Replace the partitions that ``files`` names with the rows of ``df``, each in at most so many files."""
    count = F.element_at(F.create_map(*[F.lit(x) for item in files.items() for x in item]), F.col(partition_col))
    part = F.pmod(F.xxhash64(*[c for c in df.columns if c != partition_col]), count).alias("_part")
    # A task writes one file for each partition it holds rows of, however many parts come together in it.
    (df.withColumn("_part", part).repartition(partition_col, "_part").sortWithinPartitions(partition_col).drop("_part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def truncate_partitions(spark: SparkSession, path: str, data_schema: T.StructType, partition_col: str,
                        values: list) -> None:
    """Empty the given partitions of a dataset.

    A dynamic overwrite cannot empty a partition, since an empty input writes
    nothing. Each listed partition folder is overwritten with an empty file of
    the data columns, so it reads back as zero rows.
    """
    empty = spark.createDataFrame([], data_schema)
    for v in values:
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={v}")


def replace_partitions(df: DataFrame, path: str, data_schema: T.StructType, values: list,
                       partition_col: str = "order_date") -> None:
    """Make the listed partitions hold exactly the rows of ``df``; those without rows are emptied."""
    pieces = _pieces(df, partition_col)
    partition_overwrite(df, path, partition_col, gathered=_few(pieces), sort_by=("id",))
    present = {p[0] for p in pieces}
    truncate_partitions(df.sparkSession, path, data_schema, partition_col, [v for v in values if v not in present])


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back, cutting its lineage."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Empty a staged copy that is no longer needed."""
    spark.createDataFrame([], "discarded boolean").coalesce(1).write.mode("overwrite").parquet(path)
