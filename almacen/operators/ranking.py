"""SQL ``rank()`` over a whole frame without moving every row into one task.

``rank() OVER (ORDER BY v)`` with no partition forces Spark to gather all
rows in one partition.  Here the rank of a value is computed as
``1 + (rows with a smaller value)``:

1. a histogram of distinct values (partial aggregation, so a value shared
   by a large share of the rows collapses to one row per executor);
2. approximate quantiles of the distinct values (a handful of cut points,
   fetched once) cut them into buckets; a
   bucket is a deterministic function of the value, so equal values always
   share one;
3. inside each bucket a running sum over the histogram counts the smaller
   values; a tiny running sum over per-bucket totals gives each bucket's
   offset (one row per bucket, broadcast);
4. rows get their value's rank by an equi-join on the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, value: Column, ascending: bool = True,
                name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Append ``name``: 1 + number of rows ordered strictly before, ties equal."""
    spark = df.sparkSession
    n = buckets or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = (value if ascending else -value)
    keyed = df.withColumn("__rk", key)
    hist = keyed.groupBy("__rk").agg(F.count(F.lit(1)).alias("__cnt"))
    probs = [i / n for i in range(1, n)]
    # The cut points are a bounded summary (one value per bucket), so they are
    # fetched once and inlined as a literal array.
    row = hist.select(F.percentile_approx("__rk", probs, 10000).alias("c")).first()
    cut_values = sorted(set(row["c"] or []))
    cut_type = hist.schema["__rk"].dataType.simpleString()
    cuts = F.array(*[F.lit(v).cast(cut_type) for v in cut_values]) if cut_values else None
    bucket = (F.size(F.filter(cuts, lambda c: c < F.col("__rk"))) if cuts is not None
              else F.lit(0))
    hist = hist.withColumn("__b", bucket)
    within = Window.partitionBy("__b").orderBy("__rk").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__less", F.coalesce(F.sum("__cnt").over(within), F.lit(0)))
    totals = hist.groupBy("__b").agg(F.sum("__cnt").alias("__tot"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__b", F.coalesce(F.sum("__tot").over(before), F.lit(0))
                            .alias("__off"))
    ranks = (hist.join(F.broadcast(offsets), "__b")
             .select("__rk", (F.lit(1) + F.col("__off") + F.col("__less")).cast("int").alias(name)))
    return keyed.join(ranks, "__rk").drop("__rk")
