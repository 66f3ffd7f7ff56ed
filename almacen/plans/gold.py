"""Queries over the published (gold) layer: dimensions, fact and lookups.

Every function takes ``(spark, source)``, the folder holding the landed
tables, and returns a lazy DataFrame built by :class:`Star`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.amounts import line_amount as amount
from almacen.operators.latest import latest_by_key
from almacen.operators.lookup import left_lookup
from almacen.plans import curated
from almacen.plans.model import ORDER_ITEMS
from almacen.plans.star import (Star, dim_customer_rule_counts, dim_product_rule_counts,
                                fact_rule_counts)
from almacen.sources.landed import Landed


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """One row per current customer, attributes as landed."""
    return Star(spark, source).dim_customers


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """One row per current product, attributes as landed."""
    return Star(spark, source).dim_products


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """The calendar dimension, 2020-01-01 to 2030-12-31."""
    return Star(spark, source).dim_date


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """One row per current order line with its keys and net amount."""
    return Star(spark, source).fact


def rules_dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Missing and repeated keys in the customer dimension."""
    return dim_customer_rule_counts(Star(spark, source).dim_customers)


def rules_dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Missing keys, non-positive prices and negative stock in the product dimension."""
    return dim_product_rule_counts(Star(spark, source).dim_products)


def rules_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Fact-rule violations of current lines merged without price or discount checks."""
    raw = Landed(spark, source).order_items
    t = curated.typed(ORDER_ITEMS, raw)
    ok = t.where((F.size("bad_columns") == 0) &
                 F.forall(F.array(*[r.passes() for r in ORDER_ITEMS.rules]), lambda x: x))
    current = latest_by_key(ok.select(*ORDER_ITEMS.columns), ORDER_ITEMS.key, "audit_timestamp")
    lines = current.withColumn("monto_total", amount(F.col("cantidad"), F.col("precio_unitario"),
                                                     F.col("descuento")))
    return fact_rule_counts(lines)


def line_amount(spark: SparkSession, source: str) -> DataFrame:
    """Each current line's net amount as the shop computes it and exactly."""
    items = Star(spark, source).order_items
    ref = amount(F.col("cantidad"), F.col("precio_unitario"), F.col("descuento"))
    exact = amount(F.col("cantidad"), F.col("precio_unitario"), F.col("descuento"), exact=True)
    return items.select("order_item_id", ref.alias("amount_reference"),
                        exact.alias("amount_exact")).withColumn(
        "differs", F.col("amount_reference") != F.col("amount_exact"))


def join_orders(spark: SparkSession, source: str) -> DataFrame:
    """Each current line with its current order, or NULLs when unknown."""
    star = Star(spark, source)
    items = star.order_items.select("order_item_id", F.col("order_id").alias("line_order_id"))
    orders = star.orders.select("order_id", "customer_id", "id_tiempo", "estado_pedido")
    return left_lookup(items, orders, "line_order_id", "order_id").select(
        "order_item_id", "line_order_id", "order_id", "customer_id", "id_tiempo", "estado_pedido")


def join_customers(spark: SparkSession, source: str) -> DataFrame:
    """Each current order with its customer in the dimension, or NULLs."""
    star = Star(spark, source)
    orders = star.orders.select("order_id", "customer_id")
    cust = star.dim_customers.select(F.col("customer_id").alias("customer_key"), "segmento")
    return left_lookup(orders, cust, "customer_id", "customer_key").select(
        "order_id", "customer_id", "customer_key", "segmento")


def join_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each current order with its calendar day, or NULLs outside the calendar."""
    star = Star(spark, source)
    orders = star.orders.select("order_id", "id_tiempo")
    days = star.dim_date.select(F.col("id_tiempo").alias("date_key"), "anio", "num_mes",
                                "nombre_dia")
    return left_lookup(orders, days, "id_tiempo", "date_key",
                       bounded_rows=star.calendar_rows).select(
        "order_id", "id_tiempo", "date_key", "anio", "num_mes", "nombre_dia")


def join_products(spark: SparkSession, source: str) -> DataFrame:
    """Each current line with its product in the dimension, or NULLs."""
    star = Star(spark, source)
    items = star.order_items.select("order_item_id", "product_id")
    prod = star.dim_products.select(F.col("product_id").alias("product_key"), "categoria")
    return left_lookup(items, prod, "product_id", "product_key").select(
        "order_item_id", "product_id", "product_key", "categoria")
