"""Queries over the raw feeds and the curated (silver) tables.

Every function takes ``(spark, source)`` where ``source`` is the folder
holding the landed tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.text import matches_email
from almacen.operators.keys import key_counts
from almacen.plans import curated
from almacen.plans.model import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS
from almacen.sources.landed import Landed


def _typed(feed, spark: SparkSession, source: str) -> DataFrame:
    return curated.typed(feed, Landed(spark, source).table(feed.raw_table))


def typed_customers(spark: SparkSession, source: str) -> DataFrame:
    """Every raw customer row in the fixed schema, with ``bad_columns``."""
    return _typed(CUSTOMERS, spark, source)


def typed_products(spark: SparkSession, source: str) -> DataFrame:
    """Every raw product row in the fixed schema, with ``bad_columns``."""
    return _typed(PRODUCTS, spark, source)


def typed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Every raw order row in the fixed schema plus its yyyymmdd ``id_tiempo``."""
    return _typed(ORDERS, spark, source)


def typed_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Every raw order-line row in the fixed schema, with ``bad_columns``."""
    return _typed(ORDER_ITEMS, spark, source)


def _rules(feed, spark, source):
    return curated.rule_counts(feed, Landed(spark, source).table(feed.raw_table))


def rules_customers(spark: SparkSession, source: str) -> DataFrame:
    """Raw customer rows breaking each customer rule."""
    return _rules(CUSTOMERS, spark, source)


def rules_products(spark: SparkSession, source: str) -> DataFrame:
    """Raw product rows breaking each product rule."""
    return _rules(PRODUCTS, spark, source)


def rules_orders(spark: SparkSession, source: str) -> DataFrame:
    """Raw order rows breaking each order rule."""
    return _rules(ORDERS, spark, source)


def rules_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Raw order-line rows breaking each order-line rule."""
    return _rules(ORDER_ITEMS, spark, source)


def curated_table(feed_name: str, spark: SparkSession, source: str) -> DataFrame:
    """The curated table of a feed as a lazy plan (no table is written)."""
    feed = FEEDS[feed_name]
    return curated.curate(feed, Landed(spark, source).table(feed.raw_table))


def email_check(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct raw email with its row count and both address checks."""
    raw = Landed(spark, source).customers
    per_email = raw.groupBy("email").agg(F.count(F.lit(1)).alias("raw_rows"))
    return per_email.select(
        "email", "raw_rows",
        F.coalesce(matches_email(F.col("email")), F.lit(False)).alias("lenient_ok"),
        F.coalesce(matches_email(F.col("email"), strict=True), F.lit(False)).alias("strict_ok"))


def key_counts_customers(spark: SparkSession, source: str) -> DataFrame:
    """Raw customer rows per key, flagging keys that are not unique."""
    return key_counts(Landed(spark, source).customers, "customer_id")


def key_counts_products(spark: SparkSession, source: str) -> DataFrame:
    """Raw product rows per key, flagging keys that are not unique."""
    return key_counts(Landed(spark, source).products, "product_id")


def cast_failures_report(spark: SparkSession, source: str) -> DataFrame:
    """Per feed and column: raw values that do not convert, with an example.

    All columns of a feed are checked in one pass: each row is exploded into
    its failing (column, text) pairs, then a single aggregate counts them.
    """
    landed = Landed(spark, source)
    parts = []
    for feed in FEEDS.values():
        raw = landed.table(feed.raw_table)
        t = curated.typed(feed, raw.select(*raw.columns,
                                           *[F.col(c).alias("raw__" + c) for c in raw.columns]),
                          keep=tuple("raw__" + f.raw for f in feed.fields))
        pairs = F.filter(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.col("raw__" + f.raw).cast("string").alias("value"))
            for f in feed.fields]), lambda s: F.array_contains(F.col("bad_columns"), s["column_name"]))
        parts.append(t.where(F.size("bad_columns") > 0)
                     .select(F.lit(feed.name).alias("feed"), F.inline(pairs)))
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    return failures.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("example"))


def quarantine_report(spark: SparkSession, source: str) -> DataFrame:
    """Per feed and reason: raw rows the curation sets aside, and their keys.

    A row with several reasons counts under each; keys are the raw key values.
    """
    landed = Landed(spark, source)
    parts = []
    for feed in FEEDS.values():
        q = curated.quarantine(feed, landed.table(feed.raw_table))
        parts.append(q.select(F.lit(feed.name).alias("feed"),
                              F.explode("reasons").alias("reason"),
                              F.col(feed.key).cast("bigint").alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_distinct("key").alias("distinct_keys"))
