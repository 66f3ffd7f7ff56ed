"""Landing audits over the raw feeds: files, repeats, columns and lateness.

Every function takes ``(spark, source)``, the folder holding the landed
tables.  Counts of distinct whole rows are two-level aggregates (group by
the row, then count groups) so NULLs compare equal and a row repeated many
times collapses on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.functions.casts import to_int, to_utc_timestamp_text
from almacen.functions.text import KNOWN_CHANNELS, normalize_channel
from almacen.plans import curated
from almacen.plans.model import FEEDS, ORDERS
from almacen.sources.landed import Landed

ITEM_BUSINESS = ["order_item_id", "order_id", "product_id", "cantidad", "precio_unitario",
                 "descuento", "audit_timestamp"]


def _audit_ts(df: DataFrame) -> F.Column:
    return to_utc_timestamp_text(F.col("audit_timestamp"), df.schema["audit_timestamp"].dataType)


def landed_file_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per landed order-line file: rows, distinct rows, NULL and distinct keys,
    version-time range and whether it is a re-send."""
    raw = Landed(spark, source).order_items
    per_row = raw.groupBy("source_file", "landed_at", *ITEM_BUSINESS).agg(
        F.count(F.lit(1)).alias("n"))
    ts = _audit_ts(raw)
    out = per_row.withColumn("ts", ts).groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("order_item_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.count_distinct("order_item_id").alias("distinct_keys"),
        F.min("ts").alias("min_audit"), F.max("ts").alias("max_audit"))
    name = F.element_at(F.split("source_file", "/"), -1)
    return out.withColumn("is_resend", name.startswith("resend_"))


def duplicate_landed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Order-line records that landed two or more times, in a file or across files."""
    raw = Landed(spark, source).order_items
    out = raw.groupBy(*ITEM_BUSINESS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    return out.where(F.col("copies") >= 2)


def channel_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Every raw channel text with its frequency and normalised form."""
    raw = Landed(spark, source).orders
    out = raw.groupBy("canal_venta").agg(F.count(F.lit(1)).alias("raw_rows"))
    canal = normalize_channel(F.col("canal_venta"))
    return out.select("canal_venta", "raw_rows", canal.alias("canal"),
                      F.coalesce(canal.isin(*KNOWN_CHANNELS), F.lit(False)).alias("known"))


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rows, NULLs, distinct values and longest text of every raw column.

    Each table is unpivoted to ``(column, value as text)`` and reduced per
    distinct value first, then per column, so one scan profiles all columns.
    """
    landed = Landed(spark, source)
    parts = []
    for feed in FEEDS.values():
        raw = landed.table(feed.raw_table)
        cols = raw.columns
        text = raw.select(*[F.col(c).cast("string").alias(c) for c in cols])
        long = text.unpivot([], cols, "column_name", "value")
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).cast("int").alias("max_chars"))
        parts.append(prof.select(F.lit(feed.name).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_scan(spark: SparkSession, source: str,
                     position: str = "2025-01-01 00:00:00") -> DataFrame:
    """Raw order rows that landed after ``position`` (UTC), all columns.

    The bound is a plain comparison on ``landed_at`` so it reaches the
    Parquet scan as a pushed filter and row groups before it are skipped.
    """
    raw = Landed(spark, source).orders
    bound = F.lit(position.replace("T", " ").rstrip("Z") + "Z").cast("timestamp")
    return raw.where(F.col("landed_at") > bound)


def late_version_report(spark: SparkSession, source: str) -> DataFrame:
    """Order rows that landed after a newer version of the same order.

    The running maximum is computed over one row per (order, landing time),
    so the window's size per order is bounded by the number of nightly
    landings, however many rows an order has.
    """
    raw = Landed(spark, source).orders
    rows = raw.select(to_int(F.col("order_id"), raw.schema["order_id"].dataType).alias("order_id"),
                      _audit_ts(raw).alias("audit_timestamp"), "landed_at", "source_file")
    rows = rows.where(F.col("order_id").isNotNull() & F.col("audit_timestamp").isNotNull())
    per_landing = rows.groupBy("order_id", "landed_at").agg(F.max("audit_timestamp").alias("m"))
    earlier = (Window.partitionBy("order_id").orderBy(F.unix_micros("landed_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    seen = per_landing.select("order_id", "landed_at",
                              F.max("m").over(earlier).alias("newest_seen"))
    late = rows.join(seen, ["order_id", "landed_at"]).where(
        F.col("newest_seen") > F.col("audit_timestamp"))
    lag = (F.unix_micros("newest_seen") - F.unix_micros("audit_timestamp")) / F.lit(3.6e9)
    return late.select("order_id", "audit_timestamp", "landed_at", "source_file", "newest_seen",
                       lag.alias("lag_hours"))


def orders_as_of(spark: SparkSession, source: str, as_of: str = "2025-06-30 23:59:59") -> DataFrame:
    """The curated order table as it stood once files up to ``as_of`` (UTC) had landed."""
    raw = Landed(spark, source).orders
    bound = F.lit(as_of.replace("T", " ").rstrip("Z") + "Z").cast("timestamp")
    return curated.curate(ORDERS, raw.where(F.col("landed_at") <= bound))
