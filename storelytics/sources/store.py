"""Access to a folder of store tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.sources.model import ALL_TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table, stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class StoreTables:
    """Lazy handles on the tables of one store folder.

    ``tables.store_orders`` reads ``store_orders.parquet``; nothing is read until
    an action runs, so Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in ALL_TABLES}
