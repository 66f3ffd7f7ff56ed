"""Customer and product models trained on the star schema.

Features are built with Spark aggregates over the curated orders and the
sales fact; training uses Spark MLlib, so both scale with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.functions.text import normalize_channel
from almacen.plans.star import Star
from almacen.session import ensure_checkpoint_dir

CHANNELS = ("web", "store", "app")
FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value", "lines",
            "web_share", "store_share", "app_share"]
#: Features in which a few accounts stand far from all others: very active ones, or a mistyped order date.
SKEWED = ("recency_days", "frequency", "monetary", "avg_order_value", "lines")

#: Candidate products that one task adds up for its customers.
CANDIDATES = 2_000_000


def customer_features(star: Star, reference_date: str = "2026-12-01") -> DataFrame:
    """Per buying customer: recency, frequency, value, basket and channel mix.

    Stored once, for training reads the features many times.
    """
    star.store_orders()
    buyers = star.orders.where(F.col("customer_id").isNotNull() & F.col("fecha_pedido").isNotNull())
    canal = normalize_channel(F.col("canal_venta"))
    rf = buyers.groupBy("customer_id").agg(
        F.datediff(F.lit(reference_date).cast("date"), F.max("fecha_pedido")).cast("double")
        .alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        *[F.count_if(canal == c).alias(f"n_{c}") for c in CHANNELS])
    sales = star.fact.where(F.col("customer_key").isNotNull()).groupBy(
        F.col("customer_key").alias("customer_id")).agg(
        F.sum(F.col("monto_total").cast("double")).alias("monetary"),
        F.count(F.lit(1)).cast("double").alias("lines"))
    out = rf.join(sales, "customer_id", "left").fillna(0.0, ["monetary", "lines"])
    for c in CHANNELS:
        out = out.withColumn(f"{c}_share", F.col(f"n_{c}") / F.col("frequency"))
    out = out.withColumn("avg_order_value", F.col("monetary") / F.col("frequency"))
    ensure_checkpoint_dir(star.spark)
    return out.select("customer_id", *FEATURES).checkpoint()


def customer_segments_kmeans(spark: SparkSession, source: str | Star, k: int = 4,
                             seed: int = 42) -> DataFrame:
    """Behaviour segments: k-means over standardised customer features.

    Recency, amounts and counts enter as deciles, so that one far-off account,
    such as that of the counter sales, does not take a segment for itself.
    """
    feats = customer_features(Star.of(spark, source))
    deciles = [f"{name}_decile" for name in SKEWED]
    pipe = Pipeline(stages=[
        QuantileDiscretizer(inputCols=list(SKEWED), outputCols=deciles, numBuckets=10),
        VectorAssembler(inputCols=[*deciles, *(name for name in FEATURES if name not in SKEWED)],
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select("customer_id", F.col("segment").cast("int"), *FEATURES)


def _holdout(col: str, folds: int = 5) -> F.Column:
    """Deterministic held-out flag: one fold in ``folds`` by key hash."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(folds)) == 0


def premium_segment_classifier(spark: SparkSession, source: str | Star) -> DataFrame:
    """Premium propensity from purchase behaviour, trained on the stored segment.

    Every customer of the dimension is scored; one in five (by key hash) is
    held out of training, and ``split`` says which part a row was in.
    """
    star = Star.of(spark, source)
    feats = customer_features(star)
    base = (star.dim_customers.select("customer_id", "segmento")
            .join(feats, "customer_id", "left").fillna(0.0, FEATURES).checkpoint())
    return train_and_score_premium(base, FEATURES)


def train_and_score_premium(base: DataFrame, features: list[str]) -> DataFrame:
    """Fit a class-balanced logistic regression on the training fold of
    ``base`` (customer_id, segmento, features) and score every row."""
    base = (base.withColumn("label", (F.col("segmento") == "Premium").cast("double"))
            .withColumn("split", F.when(_holdout("customer_id"), "test").otherwise("train")))
    # Balance the classes: Premium customers are the minority.
    share = base.where(F.col("split") == "train").select(F.avg("label")).scalar()
    base = base.withColumn("weight", F.when(F.col("label") == 1.0, 0.5 / share)
                           .otherwise(0.5 / (F.lit(1.0) - share)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(base.where(F.col("split") == "train"))
    scored = model.transform(base)
    return scored.select(
        "customer_id", "segmento", "split",
        vector_to_array("probability")[1].alias("premium_probability"),
        (F.col("prediction") == 1.0).alias("predicted_premium"))


def related_products(lines: DataFrame, neighbours: int, shrink: float) -> DataFrame:
    """The ``neighbours`` products most often in one order with each product.

    ``closeness`` is the cosine of the two products' sets of orders; ``shrink``
    added below the line keeps chance meetings of rare products down.
    """
    basket = lines.select("order_id", "product_id").distinct()
    support = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = basket.select("order_id", F.col("product_id").alias("src"))
    b = basket.select("order_id", F.col("product_id").alias("dst"))
    together = (a.join(b, "order_id").where(F.col("src") != F.col("dst"))
                .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("together")))
    for side in ("src", "dst"):
        together = together.join(
            support.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    closeness = F.col("together") / (F.sqrt(F.col("n_src").cast("double") * F.col("n_dst")) + shrink)
    w = Window.partitionBy("src").orderBy(F.desc("closeness"), F.asc("dst"))
    return (together.select("src", "dst", closeness.alias("closeness"))
            .withColumn("place", F.row_number().over(w)).where(F.col("place") <= neighbours)
            .select("src", "dst", "closeness"))


def product_recommendations(spark: SparkSession, source: str | Star, top: int = 10,
                            neighbours: int = 20, shrink: float = 10.0) -> DataFrame:
    """Per customer, up to ``top`` products they have not bought, scored by
    their closeness to the products they did buy.

    A purchase brings at most ``neighbours`` candidates, so the candidates grow
    with the purchases and not with customers times products.  They travel to
    their customer as one list per purchase and are only told apart there.
    """
    star = Star.of(spark, source)
    ensure_checkpoint_dir(spark)
    lines = (star.order_items.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
             .select("order_id", "product_id").distinct().checkpoint())
    bought = (lines.join(star.orders.select("order_id", "customer_id"), "order_id")
              .where(F.col("customer_id").isNotNull())
              .select("customer_id", F.col("product_id").alias("src")).distinct())
    related = related_products(lines, neighbours, shrink).groupBy("src").agg(
        F.collect_list(F.struct("dst", "closeness")).alias("related"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), lines.count() * neighbours // CANDIDATES + 1)
    # A product that the customer owns stands among the candidates without a closeness.
    own = F.array(F.struct(F.col("src").alias("dst"), F.lit(None).cast("double").alias("closeness")))
    found = (bought.join(related, "src", "left").repartition(tasks, "customer_id")
             .select("customer_id", F.inline(F.concat(own, F.coalesce("related", F.array())))))
    scores = (found.groupBy("customer_id", "dst")
              .agg(F.sum("closeness").alias("score"), F.count_if(F.col("closeness").isNull()).alias("owned"))
              .where(F.col("owned") == 0))
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("dst"))
    ranked = scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", F.col("dst").alias("product_id"), "score")


def weekly_units(star: Star) -> DataFrame:
    """Units sold per product and ISO week (weeks start on Monday)."""
    return weekly_sales(star).where(F.col("product_id").isNotNull()).drop("last_day")


def weekly_sales(star: Star) -> DataFrame:
    """Units sold and last day with a sale per product and ISO week.

    Lines of unknown products make up rows without a product.
    """
    lines = star.sales_lines.where(F.col("date_key").isNotNull())
    return lines.groupBy(F.col("product_key").alias("product_id"),
                         F.date_trunc("week", "fecha_pedido").cast("date").alias("week_start")).agg(
        F.sum("cantidad").cast("double").alias("units"), F.max("fecha_pedido").alias("last_day"))


def ses_forecast(weekly: DataFrame, last_week, horizon: int = 4, alpha: float = 0.3) -> DataFrame:
    """Simple exponential smoothing per product as one weighted aggregate.

    With the level started at a product's first week i0, the level after week
    T is ``(1-a)^(T-i0) * y_i0 + sum_{t>i0} a (1-a)^(T-t) y_t``; weeks without
    sales add nothing, so no week grid is materialised.
    """
    idx = F.floor(F.datediff(F.col("week_start"), F.lit("2000-01-03").cast("date")) / 7)
    last_idx = F.floor(F.datediff(last_week, F.lit("2000-01-03").cast("date")) / 7)
    w = weekly.withColumn("t", idx).withColumn(
        "i0", F.min("t").over(Window.partitionBy("product_id")))
    weight = F.when(F.col("t") == F.col("i0"), F.pow(F.lit(1 - alpha), last_idx - F.col("t"))) \
        .otherwise(F.lit(alpha) * F.pow(F.lit(1 - alpha), last_idx - F.col("t")))
    level = w.groupBy("product_id").agg(F.sum(weight * F.col("units")).alias("level"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return level.select("product_id", steps, "level").select(
        "product_id", F.date_add(last_week, F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int"), F.col("level").alias("forecast_units"))


def weekly_demand_forecast(spark: SparkSession, source: str | Star, horizon: int = 4,
                           alpha: float = 0.3, as_of: str | None = None) -> DataFrame:
    """Units per product for each of the ``horizon`` weeks after the last
    complete week with sales (or after the week of ``as_of``, for back-testing)."""
    star = Star.of(spark, source)
    ensure_checkpoint_dir(spark)
    weekly = weekly_sales(star).checkpoint()
    if as_of is not None:
        cutoff = F.date_trunc("week", F.lit(as_of).cast("date")).cast("date")
        weekly = weekly.where(F.col("week_start") <= cutoff)
        last_week = cutoff
    else:
        # A week counts once a sale on or after its Sunday shows that it is over.
        last_day = weekly.select(F.max("last_day")).first()[0]
        last_week = F.date_sub(F.date_trunc("week", F.date_add(F.lit(last_day), 1)), 7)
        weekly = weekly.where(F.col("week_start") <= last_week)
    return ses_forecast(weekly.where(F.col("product_id").isNotNull()).drop("last_day"), last_week, horizon, alpha)
