"""Sales reports over the star schema.

Every function takes ``(spark, source)`` and returns a lazy DataFrame.
``source`` is the folder holding the landed tables, or a star, such as the
``StoredStar`` of published tables.  Reports read ``Star.sales_lines`` —
the fact together with the order, customer, day and product attributes it
was resolved against — so no report joins a dimension a second time.
Aggregates run with partial (map-side) aggregation; distinct counts use
Spark's two-phase distinct aggregation; rankings are either bounded per
group (a category's products, a month's products) or global top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.functions.text import normalize_channel
from almacen.operators.ranking import global_rank
from almacen.plans.star import Star
from almacen.session import ensure_checkpoint_dir

REVENUE = "decimal(20,2)"


def _sum_amount(col: str = "monto_total") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(REVENUE)


def sales_daily(spark: SparkSession, source: str | Star) -> DataFrame:
    """Orders, lines, units and revenue per fact day (NULL day as one row)."""
    lines = Star.of(spark, source).sales_lines
    return lines.groupBy("date_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("cantidad").cast("bigint").alias("units"),
        _sum_amount().alias("revenue"))


def sales_monthly_by_category(spark: SparkSession, source: str | Star) -> DataFrame:
    """Lines, units and revenue per calendar month and product category."""
    lines = Star.of(spark, source).sales_lines.where(F.col("date_key").isNotNull())
    return lines.groupBy("anio", "num_mes", "categoria").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("cantidad").cast("bigint").alias("units"),
        _sum_amount().alias("revenue"))


def sales_by_channel(spark: SparkSession, source: str | Star) -> DataFrame:
    """Orders and revenue per normalised channel and order year."""
    lines = Star.of(spark, source).sales_lines.where(F.col("order_id").isNotNull())
    out = lines.groupBy(normalize_channel(F.col("canal_venta")).alias("canal"),
                        F.year("fecha_pedido").alias("anio")).agg(
        F.count_distinct("order_id").alias("orders"),
        _sum_amount().alias("revenue"))
    return out.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


def sales_by_segment_country(spark: SparkSession, source: str | Star) -> DataFrame:
    """Revenue and distinct buyers and orders per customer country and segment."""
    lines = Star.of(spark, source).sales_lines
    return lines.groupBy("pais", "segmento").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        _sum_amount().alias("revenue"))


def top_customers(spark: SparkSession, source: str | Star, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue (global top-k)."""
    lines = Star.of(spark, source).sales_lines.where(F.col("customer_key").isNotNull())
    per = lines.groupBy("customer_key").agg(
        F.any_value("nombre").alias("nombre"), F.any_value("apellido").alias("apellido"),
        F.count_distinct("order_id").alias("orders"), _sum_amount().alias("revenue"))
    top = per.orderBy(F.desc("revenue"), F.asc("customer_key")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_key"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_key", "nombre", "apellido", "orders", "revenue")


def top_products_by_category(spark: SparkSession, source: str | Star, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category."""
    lines = Star.of(spark, source).sales_lines.where(F.col("product_key").isNotNull())
    per = lines.groupBy("product_key").agg(
        F.any_value("categoria").alias("categoria"),
        F.any_value("nombre_producto").alias("nombre_producto"),
        _sum_amount().alias("revenue"), F.sum("cantidad").cast("bigint").alias("units"))
    w = Window.partitionBy("categoria").orderBy(F.desc("revenue"), F.asc("product_key"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("categoria", "rank", F.col("product_key").alias("product_id"),
                         "nombre_producto", "revenue", "units")


def order_total_reconciliation(spark: SparkSession, source: str | Star) -> DataFrame:
    """Each current order's stated total against the sum of its lines."""
    star = Star.of(spark, source)
    per_order = star.sales_lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("monto_total").alias("sum_lines"))
    joined = star.orders.select("order_id", "total_pedido").join(per_order, "order_id", "left")
    lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("sum_lines"), F.lit(0)).cast(REVENUE)
    diff = (F.col("total_pedido") - total).cast(REVENUE)
    return joined.select(
        "order_id", "total_pedido", lines.alias("lines"), total.alias("lines_total"),
        diff.alias("difference"),
        (F.abs(diff) <= F.lit(0.01) * F.greatest(lines, F.lit(1))).alias("matches"))


def orphan_lines_report(spark: SparkSession, source: str | Star) -> DataFrame:
    """Fact lines whose order, customer, day or product is unresolved."""
    lines = Star.of(spark, source).fact
    reasons = {
        "unknown_order": F.col("order_id").isNull(),
        "unknown_customer": F.col("order_id").isNotNull() & F.col("customer_key").isNull(),
        "date_outside_calendar": F.col("order_id").isNotNull() & F.col("date_key").isNull(),
        "unknown_product": F.col("product_key").isNull(),
    }
    aggs = []
    for i, cond in enumerate(reasons.values()):
        aggs += [F.count_if(cond).alias(f"l{i}"),
                 F.coalesce(F.sum(F.when(cond, F.col("monto_total"))), F.lit(0)).cast(REVENUE)
                 .alias(f"r{i}")]
    row = lines.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("reason"), F.col(f"l{i}").cast("bigint").alias("lines"),
                 F.col(f"r{i}").alias("revenue"))
        for i, name in enumerate(reasons)])))


def orders_without_lines(spark: SparkSession, source: str | Star) -> DataFrame:
    """Current orders that no current order line refers to."""
    star = Star.of(spark, source)
    items = star.order_items.select("order_id").where(F.col("order_id").isNotNull())
    return star.orders.join(items, "order_id", "left_anti").select(
        "order_id", "customer_id", "fecha_pedido", "estado_pedido", "total_pedido")


def customer_order_summary(spark: SparkSession, source: str | Star) -> DataFrame:
    """Per customer of the dimension: orders, first and last order, lines, revenue."""
    star = Star.of(spark, source)
    orders = star.orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("fecha_pedido").alias("first_order"),
        F.max("fecha_pedido").alias("last_order"))
    sales = star.fact.where(F.col("customer_key").isNotNull()).groupBy(
        F.col("customer_key").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("monto_total").alias("sum_amount"))
    out = (star.dim_customers.select("customer_id")
           .join(orders, "customer_id", "left").join(sales, "customer_id", "left"))
    return out.select(
        "customer_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order", "last_order", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("sum_amount", F.lit(0)).cast(REVENUE).alias("revenue"))


def rfm_scores(spark: SparkSession, source: str | Star, reference_date: str = "2026-12-01") -> DataFrame:
    """Recency, frequency and monetary scores, 1 to 5, for each buying customer."""
    star = Star.of(spark, source)
    buyers = star.orders.where(F.col("customer_id").isNotNull() & F.col("fecha_pedido").isNotNull())
    rf = buyers.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_date).cast("date"), F.max("fecha_pedido")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"))
    money = star.fact.where(F.col("customer_key").isNotNull()).groupBy(
        F.col("customer_key").alias("customer_id")).agg(F.sum("monto_total").alias("m"))
    base = rf.join(money, "customer_id", "left").withColumn(
        "monetary", F.coalesce("m", F.lit(0)).cast(REVENUE)).drop("m")
    # One row per customer, read by three rankings: materialise it once in
    # the shared checkpoint folder instead of recomputing the star each time.
    ensure_checkpoint_dir(spark)
    base = base.checkpoint()
    n = base.select(F.count(F.lit(1))).scalar()
    ranked = global_rank(base, F.col("recency_days"), ascending=False, name="r_rank")
    ranked = global_rank(ranked, F.col("frequency"), name="f_rank")
    ranked = global_rank(ranked, F.col("monetary"), name="m_rank")

    def score(rank_col: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col).cast("long") - 1) / n)).cast("int")

    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
                         score("m_rank").alias("m_score"))


def _dated_buyers(star: Star) -> DataFrame:
    return star.orders.where(F.col("customer_id").isNotNull() & F.col("fecha_pedido").isNotNull())


def _month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def cohort_retention(spark: SparkSession, source: str | Star) -> DataFrame:
    """Share of each first-order-month cohort ordering again k months later."""
    buyers = _dated_buyers(Star.of(spark, source))
    months = buyers.select("customer_id", F.trunc("fecha_pedido", "month").alias("month")).distinct()
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (months.join(cohort, "customer_id")
              .withColumn("month_offset",
                          (_month_index(F.col("month")) - _month_index(F.col("cohort_month")))
                          .cast("int"))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def repeat_purchase_rate(spark: SparkSession, source: str | Star) -> DataFrame:
    """Per year of first order: customers and those with two or more orders."""
    buyers = _dated_buyers(Star.of(spark, source))
    per = buyers.groupBy("customer_id").agg(F.year(F.min("fecha_pedido")).alias("first_year"),
                                            F.count(F.lit(1)).alias("n"))
    out = per.groupBy("first_year").agg(F.count(F.lit(1)).alias("customers"),
                                        F.count_if(F.col("n") >= 2).alias("repeaters"))
    return out.withColumn("rate", F.col("repeaters") / F.col("customers"))


def basket_size_distribution(spark: SparkSession, source: str | Star) -> DataFrame:
    """Orders per number of fact lines, with their mean revenue."""
    lines = Star.of(spark, source).fact.where(F.col("order_id").isNotNull())
    per = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum("monto_total").alias("revenue"))
    return per.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"),
                                    F.avg(F.col("revenue").cast("double")).alias("avg_revenue"))


def discount_band_summary(spark: SparkSession, source: str | Star) -> DataFrame:
    """Lines, units, gross and net amounts per discount rate."""
    lines = Star.of(spark, source).fact
    out = lines.groupBy("descuento").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cantidad").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("cantidad") * F.col("precio_unitario")), F.lit(0)).cast(REVENUE)
        .alias("gross_amount"),
        _sum_amount().alias("revenue"))
    return out.withColumn("effective_discount", F.when(
        F.col("gross_amount") != 0,
        F.lit(1.0) - F.col("revenue").cast("double") / F.col("gross_amount").cast("double")))


def stock_coverage(spark: SparkSession, source: str | Star, end_date: str = "2026-11-30",
                   days: int = 28) -> DataFrame:
    """Days of stock left per product at the selling rate of the last ``days`` days."""
    star = Star.of(spark, source)
    end = dt.date.fromisoformat(end_date)
    start = end - dt.timedelta(days=days - 1)
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    recent = star.fact.where(F.col("date_key").between(lo, hi) & F.col("product_key").isNotNull())
    units = recent.groupBy(F.col("product_key").alias("product_id")).agg(
        F.sum("cantidad").alias("u"))
    out = star.dim_products.select("product_id", "stock_actual").join(units, "product_id", "left")
    rate = F.col("units_28d") / F.lit(float(days))
    return (out.withColumn("units_28d", F.coalesce("u", F.lit(0)).cast("bigint"))
            .withColumn("daily_rate", rate)
            .withColumn("days_of_cover", F.when(F.col("daily_rate") != 0,
                                                F.col("stock_actual") / F.col("daily_rate")))
            .select("product_id", "stock_actual", "units_28d", "daily_rate", "days_of_cover"))


def weekday_sales_profile(spark: SparkSession, source: str | Star) -> DataFrame:
    """Revenue by day of the week, in total and per selling day."""
    lines = Star.of(spark, source).sales_lines.where(F.col("date_key").isNotNull())
    out = lines.groupBy("num_dia_semana").agg(
        F.any_value("nombre_dia").alias("nombre_dia"), F.count(F.lit(1)).alias("lines"),
        _sum_amount().alias("revenue"), F.count_distinct("date_key").alias("selling_days"))
    return out.withColumn("avg_daily_revenue",
                          F.col("revenue").cast("double") / F.col("selling_days"))


def revenue_running_total(spark: SparkSession, source: str | Star) -> DataFrame:
    """Monthly revenue, its running total and growth over the previous month.

    The window runs over the monthly aggregate, whose size is bounded by the
    calendar (132 months), not by the data.
    """
    lines = Star.of(spark, source).sales_lines.where(F.col("date_key").isNotNull())
    monthly = lines.groupBy("anio", "num_mes").agg(_sum_amount().alias("revenue"))
    idx = F.col("anio") * 12 + F.col("num_mes")
    w = Window.orderBy("anio", "num_mes")
    prev_rev = F.lag("revenue").over(w)
    prev_idx = F.lag(idx).over(w)
    running = F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(
        "anio", "num_mes", "revenue", running.cast(REVENUE).alias("running_total"),
        F.when((prev_idx == idx - 1) & (prev_rev != 0),
               F.lit(100.0) * (F.col("revenue") - prev_rev).cast("double") / prev_rev.cast("double"))
        .alias("mom_growth_pct"))


def days_between_orders(spark: SparkSession, source: str | Star) -> DataFrame:
    """Per customer: distinct order days and the mean and longest gap between them.

    The window runs over distinct (customer, day) pairs, so even the busiest
    customer contributes at most one row per calendar day.
    """
    buyers = _dated_buyers(Star.of(spark, source))
    days = buyers.select("customer_id", "fecha_pedido").distinct()
    w = Window.partitionBy("customer_id").orderBy("fecha_pedido")
    gaps = days.withColumn("gap", F.datediff("fecha_pedido", F.lag("fecha_pedido").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.avg(F.col("gap").cast("double")).alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"))


def product_rank_by_month(spark: SparkSession, source: str | Star, top: int = 5) -> DataFrame:
    """Products by revenue within each month, dense-ranked, ranks up to ``top``."""
    lines = Star.of(spark, source).sales_lines.where(
        F.col("date_key").isNotNull() & F.col("product_key").isNotNull())
    per = lines.groupBy("anio", "num_mes", "product_key").agg(_sum_amount().alias("revenue"))
    w = Window.partitionBy("anio", "num_mes").orderBy(F.desc("revenue"))
    return (per.withColumn("dense_rank", F.dense_rank().over(w).cast("int"))
            .where(F.col("dense_rank") <= top))


def cancellation_rate_by_channel(spark: SparkSession, source: str | Star) -> DataFrame:
    """Share of current orders cancelled per normalised channel and year."""
    orders = Star.of(spark, source).orders
    out = orders.groupBy(normalize_channel(F.col("canal_venta")).alias("canal"),
                         F.year("fecha_pedido").alias("anio")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("estado_pedido") == "cancelado").alias("cancelled"))
    return out.withColumn("rate", F.col("cancelled") / F.col("orders"))


def approx_distinct_customers_daily(spark: SparkSession, source: str | Star) -> DataFrame:
    """Distinct buyers per order day, counted exactly.

    HyperLogLog++ sketches missed the 10% bound on days with a handful of
    buyers (two buyers sharing a register), and at one row per day a sketch
    (16 KB of registers per day and partition at 1% error) ships more than
    the day-buyer pairs it summarises.  The exact count is two aggregates:
    day-buyer pairs are de-duplicated on each executor before the shuffle,
    then counted per day.
    """
    dated = Star.of(spark, source).orders.where(F.col("fecha_pedido").isNotNull())
    pairs = (dated.where(F.col("customer_id").isNotNull())
             .select("fecha_pedido", "customer_id").distinct())
    days = dated.select("fecha_pedido").distinct()
    counts = pairs.groupBy("fecha_pedido").agg(F.count(F.lit(1)).alias("distinct_customers"))
    return days.join(counts, "fecha_pedido", "left").select(
        "fecha_pedido", F.coalesce("distinct_customers", F.lit(0)).cast("bigint")
        .alias("distinct_customers"))


def approx_order_value_quantiles(spark: SparkSession, source: str | Star,
                                 quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order revenue (mergeable quantile sketches)."""
    lines = Star.of(spark, source).fact.where(F.col("order_id").isNotNull())
    per = lines.groupBy("order_id").agg(F.sum("monto_total").cast(REVENUE).alias("revenue"))
    q = per.agg(F.percentile_approx("revenue", list(quantiles), accuracy).alias("v"))
    return q.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
        F.col("v").cast(f"array<{REVENUE}>").alias("order_revenue"))))


def approx_top_products(spark: SparkSession, source: str | Star, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all fact lines, with their line counts.

    Counts are exact (a partial aggregate per product is cheaper than a
    sketch and its size is bounded by the catalog), which is within any
    approximation bound.
    """
    fact = Star.of(spark, source).fact
    total = fact.select(F.count(F.lit(1))).scalar()
    per = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines_estimate"))
    return per.where(F.col("lines_estimate") >= F.lit(share) * total)


def product_pair_affinity(spark: SparkSession, source: str | Star, min_support: int = 20) -> DataFrame:
    """Pairs of products bought in the same order at least ``min_support`` times.

    Apriori pruning first: a pair can only reach the support if both of its
    products do, so baskets are cut to frequent products before the self
    join on ``order_id``; pair counts are then partially aggregated on each
    executor before the shuffle.
    """
    star = Star.of(spark, source)
    basket = (star.order_items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
              .select("order_id", "product_id").distinct())
    n_orders = basket.select(F.count_distinct("order_id")).scalar()
    support = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = support.where(F.col("n") >= min_support)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_support))
    na = frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    out = pairs.join(na, "product_a").join(nb, "product_b")
    return out.select(
        "product_a", "product_b", "together",
        (F.col("together") / F.col("na")).alias("confidence_ab"),
        (F.col("together").cast("double") * n_orders / (F.col("na") * F.col("nb"))).alias("lift"))
