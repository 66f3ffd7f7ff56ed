"""Approximate queries against exact answers, within their stated bounds."""

import bisect

from pyspark.sql import functions as F

from almacen.plans import reports, silver
from almacen.plans.star import Star
from tests.conftest import data_dir


def test_distinct_customers_per_day_within_bounds(spark):
    source = data_dir("sf0.01")
    approx = {r["fecha_pedido"]: r["distinct_customers"]
              for r in reports.approx_distinct_customers_daily(spark, source).collect()}
    orders = silver.curated_table("orders", spark, source).where(F.col("fecha_pedido").isNotNull())
    exact = {r["fecha_pedido"]: r["n"] for r in orders.groupBy("fecha_pedido").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errs = [abs(approx[d] - n) / max(n, 1) for d, n in exact.items()]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_order_value_quantiles_within_rank_bound(spark):
    source = data_dir("sf0.01")
    got = {r["quantile"]: r["order_revenue"]
           for r in reports.approx_order_value_quantiles(spark, source).collect()}
    fact = Star(spark, source).fact.where(F.col("order_id").isNotNull())
    values = sorted(r["v"] for r in fact.groupBy("order_id").agg(F.sum("monto_total").alias("v"))
                    .collect())
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert v in values
        lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
        # some rank position holding this value lies within 0.01 n of q n
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, v, lo, hi, n)


def test_top_products_cover_every_frequent_product(spark):
    source = data_dir("sf0.01")
    fact = Star(spark, source).fact
    total = fact.count()
    exact = {r["product_key"]: r["n"] for r in fact.where(F.col("product_key").isNotNull())
             .groupBy("product_key").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["product_key"]: r["lines_estimate"]
           for r in reports.approx_top_products(spark, source).collect()}
    must = {p for p, n in exact.items() if n >= 0.01 * total}
    may = {p for p, n in exact.items() if n >= 0.009 * total}
    assert must <= set(got) <= may
    assert max(exact.values()) >= 0.05 * total  # the carrier bag is among them
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * total
