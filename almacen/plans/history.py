"""Change histories built from every accepted version, ordered by version time.

Landing order never matters: versions are ordered by ``audit_timestamp``,
so a version that lands late takes its place in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.operators.asof import with_entry_in_force
from almacen.operators.history import validity_periods, versions
from almacen.plans import curated
from almacen.plans.model import CUSTOMERS, ORDERS, PRODUCTS
from almacen.plans.star import Star
from almacen.sources.landed import Landed

CUSTOMER_ATTRIBUTES = ["nombre", "apellido", "email", "ciudad", "pais", "fecha_registro",
                       "segmento"]


def customer_history_scd2(spark: SparkSession, source: str) -> DataFrame:
    """Validity periods of each customer's attributes (type 2 dimension)."""
    acc = curated.accepted(CUSTOMERS, Landed(spark, source).customers)
    return validity_periods(acc, "customer_id", "audit_timestamp", CUSTOMER_ATTRIBUTES)


def product_price_history(spark: SparkSession, source: str) -> DataFrame:
    """Every list-price change of each product, with the change rate."""
    acc = curated.accepted(PRODUCTS, Landed(spark, source).products)
    v = versions(acc, "product_id", "audit_timestamp")
    w = Window.partitionBy("product_id").orderBy("audit_timestamp")
    prev = F.lag("precio_unitario").over(w)
    first = F.row_number().over(w) == 1
    marked = v.select("product_id", F.col("audit_timestamp").alias("changed_at"),
                      "precio_unitario", prev.alias("previous_price"), first.alias("first"))
    changes = marked.where(F.col("first") | ~F.col("precio_unitario").eqNullSafe(F.col("previous_price")))
    pct = (F.lit(100.0) * (F.col("precio_unitario") - F.col("previous_price")).cast("double")
           / F.col("previous_price").cast("double"))
    return changes.select("product_id", "changed_at", "precio_unitario", "previous_price",
                          pct.alias("change_pct"))


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Moves between order statuses over consecutive versions, and their pace."""
    acc = curated.accepted(ORDERS, Landed(spark, source).orders)
    v = versions(acc, "order_id", "audit_timestamp")
    w = Window.partitionBy("order_id").orderBy("audit_timestamp")
    steps = v.select("order_id", F.lag("estado_pedido").over(w).alias("from_status"),
                     F.col("estado_pedido").alias("to_status"),
                     F.lag("audit_timestamp").over(w).alias("prev_ts"), "audit_timestamp")
    moves = steps.where(F.col("prev_ts").isNotNull() &
                        ~F.col("from_status").eqNullSafe(F.col("to_status")))
    hours = (F.unix_micros("audit_timestamp") - F.unix_micros("prev_ts")) / F.lit(3.6e9)
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"),
        F.avg(hours).alias("avg_hours"))


def sales_as_sold(spark: SparkSession, source: str) -> DataFrame:
    """Every line of the sales fact with the segment, country and list price of its order's day.

    Later changes of a customer or a price leave past sales as they were sold.
    """
    lines = Star(spark, source).sales_lines.select(
        "order_item_id", "order_id", "fecha_pedido", "customer_key", "product_key", "precio_unitario")
    prices = product_price_history(spark, source).select(
        "product_id", "changed_at", F.col("precio_unitario").alias("list_price"))
    lines = with_entry_in_force(lines, "customer_key", "fecha_pedido", customer_history_scd2(spark, source),
                                "customer_id", "valid_from", ["segmento", "pais"])
    lines = with_entry_in_force(lines, "product_key", "fecha_pedido", prices, "product_id", "changed_at", ["list_price"])
    return lines.select("order_item_id", "order_id", "fecha_pedido", "customer_key", "segmento", "pais", "product_key",
                        "precio_unitario", "list_price", (F.col("precio_unitario") - F.col("list_price")).alias("price_gap"))
