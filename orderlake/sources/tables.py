"""Readers for the operational source tables delivered as Parquet files.

A source folder holds one ``<table>.parquet`` dataset per table (customers,
campaigns, products, orders, upsert batches, order drafts, dimension deletions
and customer versions). Every table is read with its declared schema, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``source_dir`` with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """The source tables of one shop, read lazily from a folder."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("shop_campaigns")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def batches(self) -> DataFrame:
        return self.table("order_batches")

    @property
    def drafts(self) -> DataFrame:
        return self.table("order_drafts")

    @property
    def deletions(self) -> DataFrame:
        return self.table("dim_deletions")

    @property
    def customer_versions(self) -> DataFrame:
        return self.table("customer_versions")
