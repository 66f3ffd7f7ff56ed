"""Worked examples: casts, rule boundaries, the fact, the calendar and upserts.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from almacen.operators.latest import latest_by_key
from almacen.operators.quality import violation_counts
from almacen.plans import curated
from almacen.plans.model import FACT_RULES, ORDERS, PRODUCTS
from almacen.plans.star import Star
from almacen.sources.landed import Landed

TS = "2024-01-01 00:00:00"
LANDED = dt.datetime(2024, 1, 2, 2, 0, 0)


def _customers(spark, rows):
    return spark.createDataFrame(
        [(cid, "Ana", "Paz", email, "Lima", "Peru", "2023-05-01", seg, TS, None, "f.csv", LANDED)
         for cid, email, seg in rows],
        "customer_id bigint, nombre string, apellido string, email string, ciudad string, "
        "pais string, fecha_registro string, segmento string, audit_timestamp string, "
        "telefono string, source_file string, landed_at timestamp")


def _products(spark, rows):
    return spark.createDataFrame(
        [(pid, "Bolsa", "Hogar", None, price, "Prov", stock, TS, "p.csv", LANDED)
         for pid, price, stock in rows],
        "product_id bigint, nombre_producto string, categoria string, subcategoria string, "
        "precio_unitario string, proveedor string, stock_actual string, audit_timestamp string, "
        "source_file string, landed_at timestamp")


def _orders(spark, rows):
    return spark.createDataFrame(
        [(oid, cid, day, "web", status, "10.00", TS, None, "o.json", LANDED)
         for oid, cid, day, status in rows],
        "order_id bigint, customer_id bigint, fecha_pedido string, canal_venta string, "
        "estado_pedido string, total_pedido string, audit_timestamp string, cupon string, "
        "source_file string, landed_at timestamp")


def _items(spark, rows):
    return spark.createDataFrame(
        [(iid, oid, pid, qty, price, disc, TS, "i.json", LANDED)
         for iid, oid, pid, qty, price, disc in rows],
        "order_item_id bigint, order_id bigint, product_id bigint, cantidad bigint, "
        "precio_unitario string, descuento string, audit_timestamp string, source_file string, "
        "landed_at timestamp")


def test_fact_golden_cases(spark):
    landed = Landed(spark, frames={
        "landed_customers": _customers(spark, [(1, "a@example.com", "Retail")]),
        "landed_products": _products(spark, [(10, "5.00", "3")]),
        "landed_orders": _orders(spark, [(100, 1, "2024-02-29", "completado"),
                                         (101, 9, "2024-03-01", "cancelado"),
                                         (102, 1, "2019-12-31", "en_proceso"),
                                         (103, 1, "2024-03-02", "completado")]),
        "landed_order_items": _items(spark, [(1, 100, 10, 2, "50.00", "0.10"),
                                             (2, 100, 99, 1, "20.00", "0.00"),
                                             (3, 101, 10, 3, "10.00", "0.50"),
                                             (4, 102, 10, 1, "10.00", "1.00"),
                                             (5, 999, 10, 1, "5.00", "0.00"),
                                             (6, 100, 10, 1, "60.30", "0.15")]),
    })
    fact = {r["order_item_id"]: r for r in Star(spark, landed).fact.collect()}
    assert len(fact) == 6
    expect = {
        1: (100, 1, 10, 20240229, "90.00"),
        2: (100, 1, None, 20240229, "20.00"),
        3: (101, None, 10, 20240301, "15.00"),
        4: (102, 1, 10, None, "0.00"),
        5: (None, None, 10, None, "5.00"),
        6: (100, 1, 10, 20240229, "51.25"),
    }
    for key, (order, cust, prod, day, amount) in expect.items():
        r = fact[key]
        assert (r["order_id"], r["customer_key"], r["product_key"], r["date_key"]) == \
            (order, cust, prod, day), key
        assert r["monto_total"] == Decimal(amount), key


def test_calendar_rows(spark):
    days = Star(spark, Landed(spark, frames={})).dim_date
    assert days.count() == 4018
    rows = {r["id_tiempo"]: tuple(r) for r in days.where(
        F.col("id_tiempo").isin(20200101, 20240229, 20301231)).collect()}
    assert rows[20200101][2:] == (2020, 1, "January", 1, "Wednesday", 3)
    assert rows[20240229][2:] == (2024, 2, "February", 29, "Thursday", 4)
    assert rows[20301231][2:] == (2030, 12, "December", 31, "Tuesday", 2)


@pytest.mark.parametrize("text,ok", [("3", True), ("3.0", False), ("", False), (" 40", True),
                                     ("2147483648", False), ("-1", True), ("12.0", False)])
def test_int_conversion(spark, text, ok):
    t = curated.typed(PRODUCTS, _products(spark, [(1, "1.00", text)]))
    r = t.first()
    assert (r["stock_actual"] is not None) == ok
    assert ("stock_actual" in r["bad_columns"]) == (not ok)


@pytest.mark.parametrize("text,value", [("0.125", "0.13"), ("100000000", None), ("1.299,90", None),
                                        ("-12.50", "-12.50"), ("N/A", None), ("0.004", "0.00")])
def test_decimal_conversion(spark, text, value):
    r = curated.typed(PRODUCTS, _products(spark, [(1, text, "1")])).first()
    assert r["precio_unitario"] == (Decimal(value) if value else None)


@pytest.mark.parametrize("text,value", [("2024-01-31", dt.date(2024, 1, 31)), ("31/01/2024", None),
                                        ("2204-03-05", dt.date(2204, 3, 5))])
def test_date_conversion(spark, text, value):
    r = curated.typed(ORDERS, _orders(spark, [(1, 1, text, "completado")])).first()
    assert r["fecha_pedido"] == value
    assert r["id_tiempo"] == (int(value.strftime("%Y%m%d")) if value else None)


def test_rule_boundaries(spark):
    counts = {r["rule"]: r["violations"] for r in violation_counts(
        spark.createDataFrame(
            [(1, Decimal("0.01"), Decimal("0.00"), Decimal("0.00")),
             (0, Decimal("0.00"), Decimal("1.00"), Decimal("-0.01")),
             (None, None, Decimal("15.00"), None),
             (2, Decimal("1.00"), Decimal("-0.01"), Decimal("0.00"))],
            "cantidad int, precio_unitario decimal(10,2), descuento decimal(10,2), "
            "monto_total decimal(10,2)"), FACT_RULES).collect()}
    assert counts == {"cantidad_no_nula": 2, "precio_unitario_no_nulo": 2, "descuento_no_nulo": 0,
                      "descuento_no_negativo": 2, "monto_total_no_negativo": 2}


def test_email_rule(spark):
    df = _customers(spark, [(1, "a@example.com", "Retail"), (2, "a@localhost", "Premium"),
                            (3, "a.example.com", "Retail"), (4, "a b@example.com", "VIP"),
                            (5, None, "retail")])
    counts = {r["rule"]: r["violations"] for r in curated.rule_counts(
        curated.CUSTOMERS, df).collect()}
    assert counts == {"customer_id_no_nulo": 0, "email_formato_valido": 3, "segmento_permitido": 2}


def test_upsert_sequence(spark):
    """Insert, update, late version ignored, tie to the greater row, NULL time loses,
    whole row replaced."""
    batches = [("2024-01-01 10:00:00", "Lima"), ("2024-01-01 12:00:00", "Cusco"),
               ("2024-01-01 11:00:00", "Piura"), ("2024-01-01 12:00:00", "Tacna"),
               (None, "Puno"), ("2024-01-01 13:00:00", None)]
    expected = ["Lima", "Cusco", "Cusco", "Tacna", "Tacna", None]
    schema = "customer_id int, audit_timestamp timestamp, ciudad string"
    stored = spark.createDataFrame([], schema)
    for (ts, city), want in zip(batches, expected):
        batch = spark.createDataFrame(
            [(1, dt.datetime.fromisoformat(ts) if ts else None, city)], schema)
        stored = latest_by_key(stored.unionByName(batch), "customer_id", "audit_timestamp")
        stored = spark.createDataFrame(stored.collect(), schema)
        assert stored.count() == 1
        assert stored.first()["ciudad"] == want
