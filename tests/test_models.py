"""Models and operators without SQL: brute-force, held-out and back-test checks.

Inputs are made up for the tests unless they read the test tables.
"""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from almacen.operators.components import connected_components
from almacen.operators.ranking import global_rank
from almacen.plans import models
from tests.conftest import data_dir


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60),
       st.booleans())
def test_global_rank_matches_sql_rank(spark, values, ascending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rank"] for r in global_rank(df, F.col("v"), ascending, buckets=3).collect()}
    ranks = pd.Series(values).rank(method="min", ascending=ascending).astype(int)
    assert got == {i: int(r) for i, r in enumerate(ranks)}


def test_connected_components_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), f"l{rng.randrange(30)}") for _ in range(50)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "node int, link string")).collect()}
    # Union-find over the same links.
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for n in nodes:
            a, b = find(nodes[0]), find(n)
            parent[max(a, b)] = min(a, b)
    members = {}
    for n, _ in edges:
        members.setdefault(find(n), set()).add(n)
    want = {n: min(members[find(n)]) for n, _ in edges}
    assert got == want


def test_classifier_learns_a_planted_signal(spark):
    # Made-up customers whose segment depends on their spend.
    rng = random.Random(11)
    rows = []
    for cid in range(1, 801):
        premium = rng.random() < 0.25
        spend = rng.gauss(900 if premium else 300, 150)
        rows.append((cid, "Premium" if premium else "Retail", spend, rng.random()))
    base = spark.createDataFrame(rows, "customer_id int, segmento string, monetary double, noise double")
    scored = models.train_and_score_premium(base, ["monetary", "noise"])
    test = scored.where("split = 'test'").withColumn(
        "label", (F.col("segmento") == "Premium").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="premium_probability",
                                        labelCol="label").evaluate(test)
    assert auc > 0.9
    assert scored.count() == 800


def test_forecast_back_test_beats_naive_forecast(spark):
    """Held-out weeks: smoothing beats repeating the last week's units."""
    source = data_dir("sf0.01")
    cutoff = "2026-08-31"
    week = F.date_trunc("week", F.lit(cutoff).cast("date")).cast("date")
    fc = models.weekly_demand_forecast(spark, source, horizon=4, as_of=cutoff)
    weekly = models.weekly_units(models.Star(spark, source))
    actual = weekly.where(F.col("week_start") > week)
    last = (weekly.where(F.col("week_start") == week)
            .select("product_id", F.col("units").alias("naive")))
    joined = (fc.join(actual, ["product_id", "week_start"], "left")
              .join(last, "product_id", "left").fillna(0.0, ["units", "naive"]))
    err = joined.agg(F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("ses"),
                     F.avg(F.abs(F.col("naive") - F.col("units"))).alias("naive")).first()
    assert joined.count() > 0
    assert err["ses"] < err["naive"]


def test_recommendations_brute_force(spark):
    source = data_dir("sf0.001")
    got = models.product_recommendations(spark, source, top=5, neighbours=7, shrink=2.0)
    star = models.Star(spark, source)
    items = star.order_items.where("product_id is not null and order_id is not null").toPandas()
    orders = star.orders.select("order_id", "customer_id").toPandas()
    basket = items[["order_id", "product_id"]].drop_duplicates()
    n = basket.groupby("product_id").size()
    pairs = basket.merge(basket, on="order_id")
    pairs = pairs[pairs.product_id_x != pairs.product_id_y]
    near = {}
    for (a, b), t in pairs.groupby(["product_id_x", "product_id_y"]).size().items():
        near.setdefault(a, []).append((-t / ((float(n[a]) * n[b]) ** 0.5 + 2.0), b))
    near = {a: sorted(found)[:7] for a, found in near.items()}
    bought = items.merge(orders, on="order_id").dropna(subset=["customer_id"])
    want = {}
    for cust, prods in bought.groupby("customer_id").product_id.apply(set).items():
        scores = {}
        for a in prods:
            for closeness, b in near.get(a, []):
                if b not in prods:
                    scores[b] = scores.get(b, 0.0) - closeness
        for i, score in enumerate(sorted(scores.values(), reverse=True)[:5], 1):
            want[int(cust), i] = round(score, 9), scores
    rows = got.collect()
    assert {(r["customer_id"], r["rank"]): round(r["score"], 9) for r in rows} == {
        k: score for k, (score, _) in want.items()}
    # Scores that differ only by rounding may swap places, so each product is held against its own score.
    assert all(abs(want[r["customer_id"], r["rank"]][1][r["product_id"]] - r["score"]) < 1e-9 for r in rows)


def test_candidates_are_told_apart_where_their_customer_is(spark, capsys):
    models.product_recommendations(spark, data_dir("sf0.001")).explain()
    after_candidates = capsys.readouterr().out.split("Generate")[0]
    assert "Window" in after_candidates and "Exchange" not in after_candidates


def test_features_read_the_curated_orders_once(spark):
    star = models.Star(spark, data_dir("sf0.001"))
    models.customer_features(star)
    assert not any("landed_orders" in path for path in star.orders.inputFiles())


def test_kmeans_segments_every_buyer(spark):
    source = data_dir("sf0.001")
    seg = models.customer_segments_kmeans(spark, source, k=3)
    feats = models.customer_features(models.Star(spark, source))
    assert seg.count() == feats.count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_no_segment_holds_one_account_only(spark):
    sizes = models.customer_segments_kmeans(spark, data_dir("sf0.01")).groupBy("segment").count().collect()
    assert len(sizes) == 4 and min(r["count"] for r in sizes) > 1


def test_long_chains_form_one_component(spark):
    from almacen.operators.components import connected_components

    links = [(i, f"k{j}") for i in range(150) for j in (i, i + 1)] + [(1000, "x"), (1001, "x"), (2000, "y")]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "node long, link string")).collect()}
    assert got == {i: 0 for i in range(150)} | {1000: 1000, 1001: 1000, 2000: 2000}
