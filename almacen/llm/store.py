"""Reading tables and keeping intermediate results where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.session import ensure_checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
