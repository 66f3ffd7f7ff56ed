import numpy as np
import pytest
from pyspark.sql import functions as F

from almacen.llm.top_products import grow, nearest_by_product, scaled

VECTORS = "vec_id long, embedding array<float>"


def brute(vectors, every, k):
    ids = np.array([i for i, _ in vectors])
    points = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)) for _, v in vectors]).astype(np.int64)
    out = set()
    for q in np.flatnonzero(ids % every == 0):
        scores = points @ points[q]
        order = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != ids[q])[:k]
        out |= {(int(ids[q]), rank + 1, i, -s) for rank, (s, i) in enumerate(order)}
    return out


def found(spark, vectors, every, k, **sizes):
    table = spark.createDataFrame(vectors, VECTORS).select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return {tuple(r) for r in nearest_by_product(table, table.where(F.col("vec_id") % every == 0), k, **sizes).collect()}


@pytest.mark.parametrize("sizes", [{}, {"block": 300, "query_block": 20}])
def test_equals_brute_force_with_clusters_copies_and_ties(spark, sizes):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 8)) * 0.05
    points[100:700] = points[100]
    points[700:720] = 0
    vectors = [(i, p.tolist()) for i, p in enumerate(points)]
    assert found(spark, vectors, 20, 10, **sizes) == brute(vectors, 20, 10)


def test_odd_vectors_take_no_part(spark):
    good = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [-1.0, 2.0])]
    odd = [(10, None), (11, [None, 1.0]), (12, [float("nan"), 1.0]), (13, [float("inf"), 1.0]), (14, [])]
    assert found(spark, good + odd, 1, 10) == brute(good, 1, 10)
    assert found(spark, odd, 1, 10) == set() == found(spark, [], 1, 10)


def test_large_products_stay_exact(spark):
    vectors = [(i, [float(2 ** 20 + i), float(2 ** 20 - i)]) for i in range(40)]
    assert found(spark, vectors, 7, 5) == brute(vectors, 7, 5)


def test_ties_among_negative_products_go_to_smaller_ids(spark):
    rng = np.random.default_rng(4)
    # Every query has the same product of -120,000,000 with each of the others.
    data = [(i, [10_000, 0, 0, 0]) for i in range(1000, 1040)]
    copied = rng.integers(-9000, 9000, (40, 3)).tolist()
    data += [(i, [-12_000, *copied[i % 40]]) for i in range(900)]
    table = spark.createDataFrame(data, "vec_id long, vector array<long>")
    got = nearest_by_product(table.where("vec_id < 1000"), table.where("vec_id >= 1000"), block=200)
    assert {tuple(r) for r in got.collect()} == {(q, i + 1, i, -120_000_000) for q in range(1000, 1040) for i in range(10)}


def test_nodes_cover_their_points_and_children_stay_apart():
    points = np.random.default_rng(1).integers(-500, 500, (3000, 6))
    order, nodes = grow(points)
    placed = points[order].astype(float)
    assert sorted(order) == list(range(3000))
    for node in nodes:
        away = np.linalg.norm(placed[node["start"]:node["stop"]] - placed[node["centre"]], axis=1)
        assert away.max() <= node["radius"] + 1e-9
        children = nodes[node["child"]:node["child"] + node["children"]]
        if len(children):
            assert children["stop"].max() == node["stop"] and children["centre"][0] == node["centre"]
            centres = placed[children["centre"]]
            apart = np.linalg.norm(centres[:, None] - centres, axis=2) + np.diag([np.inf] * len(centres))
            assert apart.min() >= children["radius"].max() - 1e-9
