"""Gold layer: customer, product and calendar dimensions and the sales fact.

``Star`` builds every published dataset lazily from the four raw feeds, so a
report is one declarative plan from the landed files to its result and
Catalyst prunes whatever the report does not read.

Join order matters for skew: the order's customer and day are resolved on
the order table (about a third of the line count) before order lines are
attached, so the counter-sale customer that places ~5% of all orders is
handled once per order rather than once per line; lines then join orders on
``order_id``, a key with a handful of rows each.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.amounts import line_amount
from almacen.functions.casts import date_key
from almacen.operators.keys import non_unique_rows
from almacen.operators.lookup import left_lookup
from almacen.operators.quality import violation_counts
from almacen.plans import curated
from almacen.plans.model import (CALENDAR_END, CALENDAR_START, CUSTOMERS, DIM_PRODUCT_RULES,
                                 FACT_RULES, ORDER_ITEMS, ORDERS, PRODUCTS)
from almacen.session import ensure_checkpoint_dir
from almacen.sources.landed import Landed

FACT_COLUMNS = ["order_item_id", "order_id", "customer_key", "product_key", "date_key",
                "cantidad", "precio_unitario", "descuento", "monto_total"]


def calendar_days(start: str, end: str) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(0, calendar_days(start, end)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("fecha"))
    return days.select(
        date_key(F.col("fecha")).alias("id_tiempo"),
        "fecha",
        F.year("fecha").alias("anio"),
        F.month("fecha").alias("num_mes"),
        F.date_format("fecha", "MMMM").alias("nombre_mes"),
        F.dayofmonth("fecha").alias("num_dia_mes"),
        F.date_format("fecha", "EEEE").alias("nombre_dia"),
        (F.weekday("fecha") + 1).alias("num_dia_semana"),
    )


def dim_customers_of(cur_customers: DataFrame) -> DataFrame:
    return cur_customers.drop("audit_timestamp")


def dim_products_of(cur_products: DataFrame) -> DataFrame:
    return cur_products.drop("audit_timestamp")


def dim_customer_rule_counts(dim: DataFrame) -> DataFrame:
    """``customer_id_no_nulo`` and ``pk_cliente_unico`` violation counts."""
    counts = non_unique_rows(dim, "customer_id")
    return counts.select(F.inline(F.array(
        F.struct(F.lit("customer_id_no_nulo").alias("rule"), F.col("null_keys").alias("violations")),
        F.struct(F.lit("pk_cliente_unico").alias("rule"), F.col("not_unique").alias("violations")))))


def dim_product_rule_counts(dim: DataFrame) -> DataFrame:
    return violation_counts(dim, DIM_PRODUCT_RULES)


class Star:
    """Lazily built curated tables, dimensions and fact of one landed source."""

    def __init__(self, spark: SparkSession, source: str | Landed,
                 calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END)):
        self.spark = spark
        self.landed = source if isinstance(source, Landed) else Landed(spark, source)
        self.calendar = calendar

    @classmethod
    def of(cls, spark: SparkSession, source: str | Landed | Star) -> Star:
        """``source`` itself if it is a star, such as a stored one; else the star of that source."""
        return source if isinstance(source, Star) else cls(spark, source)

    def store_orders(self) -> None:
        """Curate the orders once for all that read them through this star."""
        ensure_checkpoint_dir(self.spark)
        self.orders = self.orders.checkpoint()

    # silver ---------------------------------------------------------------
    @cached_property
    def customers(self) -> DataFrame:
        return curated.curate(CUSTOMERS, self.landed.customers)

    @cached_property
    def products(self) -> DataFrame:
        return curated.curate(PRODUCTS, self.landed.products)

    @cached_property
    def orders(self) -> DataFrame:
        return curated.curate(ORDERS, self.landed.orders)

    @cached_property
    def order_items(self) -> DataFrame:
        return curated.curate(ORDER_ITEMS, self.landed.order_items)

    # gold -----------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers_of(self.customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products_of(self.products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, *self.calendar)

    @property
    def calendar_rows(self) -> int:
        return calendar_days(*self.calendar)

    @cached_property
    def resolved_orders(self) -> DataFrame:
        """Current orders with their customer and day resolved (or NULL)."""
        o = self.orders.select(
            F.col("order_id").alias("o_order_id"), F.col("customer_id").alias("o_customer_id"),
            F.col("id_tiempo").alias("o_id_tiempo"), "fecha_pedido", "canal_venta",
            "estado_pedido", "total_pedido")
        cust = self.dim_customers.select(
            F.col("customer_id").alias("customer_key"), "pais", "segmento", "nombre", "apellido")
        days = self.dim_date.select(
            F.col("id_tiempo").alias("date_key"), "anio", "num_mes", "nombre_dia", "num_dia_semana")
        with_cust = left_lookup(o, cust, "o_customer_id", "customer_key")
        return left_lookup(with_cust, days, "o_id_tiempo", "date_key",
                           bounded_rows=self.calendar_rows)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Every current line with the fact's keys and its order, customer,
        day and product attributes (the fact plus the columns reports use)."""
        items = self.order_items.select(
            "order_item_id", F.col("order_id").alias("line_order_id"), "product_id",
            "cantidad", "precio_unitario", "descuento")
        prod = self.dim_products.select(
            F.col("product_id").alias("product_key"), "categoria", "nombre_producto")
        lines = left_lookup(items, self.resolved_orders, "line_order_id", "o_order_id")
        lines = left_lookup(lines, prod, "product_id", "product_key")
        return lines.withColumnRenamed("o_order_id", "order_id").withColumn(
            "monto_total", line_amount(F.col("cantidad"), F.col("precio_unitario"),
                                       F.col("descuento")))

    @cached_property
    def fact(self) -> DataFrame:
        return self.sales_lines.select(*FACT_COLUMNS)


def fact_rule_counts(lines: DataFrame) -> DataFrame:
    return violation_counts(lines, FACT_RULES)
