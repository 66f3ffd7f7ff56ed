"""Stream reports over the raw feeds, as landing-ordered micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.sources.landed import Landed
from almacen.streaming.watermark import status_by_day


def stream_order_status_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Order versions per UTC event day and status, late versions dropped
    by a 2-day watermark over landing-ordered micro-batches."""
    counts, _ = status_by_day(Landed(spark, source).orders)
    return counts


def stream_order_status_dropped(spark: SparkSession, source: str) -> DataFrame:
    """Rows the 2-day watermark drops as too late."""
    _, dropped = status_by_day(Landed(spark, source).orders)
    return dropped
