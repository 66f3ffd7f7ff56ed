"""Read the raw landed tables (one row per record read from a landed file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("landed_customers", "landed_products", "landed_orders", "landed_order_items")


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw table ``table`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


class Landed:
    """The four raw feeds under one folder, read lazily (or given as frames)."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.frames = frames or {}

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return read_landed(self.spark, self.folder, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("landed_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("landed_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("landed_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("landed_order_items")
