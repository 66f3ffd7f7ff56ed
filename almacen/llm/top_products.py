"""Exact largest inner products by searching two cover trees together.

Vectors are dealt into blocks, and each block becomes a tree: a node's points
lie within its radius of a centre, its first child keeps that centre, and its
children's centres stand at least as far apart as the children reach.  A block of queries and a block of
vectors are then searched as a pair of trees.  A pair of nodes is passed over
if the largest product it allows, from the product of the centres and both
radii, stays below the worst k-th score among the node's queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.order import partitions
from almacen.llm.store import kept

LEAF, CHILDREN = 64, 16
VECTORS, QUERIES = 16_384, 1_024
#: Query blocks that one task holds against its vectors.
TOGETHER = 8
NONE = np.iinfo(np.int64).min
#: Products of this size are still exact in double precision.
EXACT = 2.0 ** 53

TREE = "vectors int, dims int, ids binary, points binary, nodes binary"
NODE = np.dtype([("centre", "<i8"), ("radius", "<f8"), ("start", "<i8"), ("stop", "<i8"),
                 ("child", "<i8"), ("children", "<i8")])


def scaled(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component
    is null, or a component is not a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when(F.coalesce(finite, F.lit(False)), whole)


def grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``points`` in the tree, and its nodes with parents before children."""
    order = np.arange(len(points))
    real = points.astype(float)
    middle = int(((real - real.mean(axis=0)) ** 2).sum(axis=1).argmin())
    nodes = [(middle, 0.0, 0, len(points), 0, 0)]
    waiting = [(0, len(points), 0)]
    while waiting:
        start, stop, at = waiting.pop()
        inside = order[start:stop]
        own = real[inside]
        centre = nodes[at][0]
        away = np.sqrt(((own - real[centre]) ** 2).sum(axis=1))
        radius = float(away.max())
        nodes[at] = (centre, radius, start, stop, 0, 0)
        if stop - start <= LEAF or not radius:
            continue
        # The farthest point so far becomes the next centre, so centres stay apart.
        nearest, least, centres = np.zeros(len(own), int), away, [centre]
        for k in range(1, CHILDREN):
            far = int(least.argmax())
            if not least[far]:
                break
            away = np.sqrt(((own - own[far]) ** 2).sum(axis=1))
            closer = away < least
            nearest[closer], least = k, np.minimum(least, away)
            centres.append(int(inside[far]))
        order[start:stop] = inside[np.argsort(nearest, kind="stable")]
        first, low = len(nodes), start
        for centre, size in zip(centres, np.bincount(nearest).tolist()):
            waiting.append((low, low + size, len(nodes)))
            nodes.append((centre, 0.0, low, low + size, 0, 0))
            low += size
        nodes[at] = (*nodes[at][:4], first, len(nodes) - first)
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    table = np.array(nodes, NODE)
    table["centre"] = place[table["centre"]]
    return order, table


class Block:
    """A tree with its points, ids and the sizes its bounds need."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.points = np.frombuffer(row["points"], "<i8").reshape(len(self.ids), row["dims"])
        self.real = self.points.astype(float)
        self.nodes = np.frombuffer(row["nodes"], NODE)
        self.size = np.sqrt((self.real ** 2).sum(axis=1))


class Best:
    """The ``k`` best products of each query so far, ties to smaller ids."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), NONE)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def search(self, block: Block) -> None:
        """Search the query tree against the tree of ``block``."""
        q, p = self.queries, block
        exact = q.size.max() * p.size.max() < EXACT

        def most(a: np.void, b: np.void) -> float:
            i, j = a["centre"], b["centre"]
            beyond = q.size[i] * b["radius"] + p.size[j] * a["radius"] + a["radius"] * b["radius"]
            # Rounding grows with the sizes, whatever the sign of the product.
            rounding = 1e-12 * (q.size[i] * p.size[j] + beyond) + 1e-6
            return float(q.real[i] @ p.real[j] + beyond + rounding)

        heap = [(-most(q.nodes[0], p.nodes[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            a, b = q.nodes[i], p.nodes[j]
            if -bound < self.scores[a["start"]:a["stop"], -1].min():
                continue
            if not a["children"] and not b["children"]:
                self._compare(block, slice(a["start"], a["stop"]), slice(b["start"], b["stop"]), exact)
                continue
            split = b["children"] and (not a["children"] or b["radius"] >= a["radius"])
            for k in range(b["child"], b["child"] + b["children"]) if split else range(
                    a["child"], a["child"] + a["children"]):
                pair = (i, k) if split else (k, j)
                heapq.heappush(heap, (-most(q.nodes[pair[0]], p.nodes[pair[1]]), *pair))

    def _compare(self, block: Block, a: slice, b: slice, exact: bool) -> None:
        if exact:
            scores = (self.queries.real[a] @ block.real[b].T).astype(np.int64)
        else:
            scores = self.queries.points[a] @ block.points[b].T
        ids = block.ids[b]
        scores = np.where(self.queries.ids[a][:, None] == ids, NONE, scores)
        better = np.flatnonzero((scores >= self.scores[a, -1:]).any(axis=1))
        if not len(better):
            return
        rows = better + a.start
        scores = np.concatenate([self.scores[rows], scores[better]], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        ids = np.where(scores == NONE, np.iinfo(np.int64).max, ids)
        chosen = np.lexsort((ids, -scores.astype(float) if exact else ~scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, chosen, 1)
        self.ids[rows] = np.take_along_axis(ids, chosen, 1)

    def rows(self) -> pd.DataFrame:
        at, rank = np.nonzero(self.scores != NONE)
        return pd.DataFrame({"query_id": self.queries.ids[at], "vec_id": self.ids[at, rank],
                             "score": self.scores[at, rank]})


def _trees(vectors: DataFrame, size: int, k: int | None) -> DataFrame:
    """A tree for each block of about ``size`` vectors of equal length.

    With ``k``, a block keeps the ``k + 1`` smallest ids of equal vectors:
    they tie everywhere, so no others can be among a query's best ``k``.
    """
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = np.array(rows["vector"].tolist(), np.int64).reshape(len(rows), -1)
        ids = rows["vec_id"].to_numpy(np.int64)
        if k is not None:
            same = pd.Series([p.tobytes() for p in points])
            few = (same.groupby(same).cumcount() <= k).to_numpy()
            points, ids = points[few], ids[few]
        order, nodes = grow(points)
        return pd.DataFrame([{"vectors": len(ids), "dims": points.shape[1], "ids": ids[order].tobytes(),
                              "points": points[order].tobytes(), "nodes": nodes.tobytes()}])

    blocks = max(1, -(-vectors.count() // size))
    trees = kept(vectors.groupBy(F.size("vector").alias("d"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("b"))
                .applyInPandas(build, TREE))
    # Two such tables meet partition by partition, so neither keeps more partitions than it needs.
    return trees.coalesce(min(partitions(vectors), blocks) if k is not None else -(-blocks // TOGETHER))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = VECTORS,
                       query_block: int = QUERIES) -> DataFrame:
    """Each query's ``k`` largest inner products with other vectors.

    Both tables hold vec_id and ``vector``, an array of whole numbers; null
    vectors and ids take no part.  Vectors are compared with queries of the
    same length, never with their own vec_id; ties go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id and score.  Products must fit 64
    bits.
    """
    there = F.col("vector").isNotNull() & F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    trees = _trees(vectors.where(there).select("vec_id", "vector"), block, k)
    asked = _trees(queries.where(there).select("vec_id", "vector"), query_block, None)
    # Blocks of the stated queries meet blocks of vectors; no pair of single rows is formed.
    pairs = trees.crossJoin(asked.select([F.col(c).alias(f"q_{c}") for c in asked.columns]))
    columns = trees.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}
        last: tuple[bytes, Block] | None = None
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(i)[row].as_py() for i, name in enumerate(batch.schema.names)}
                if values["dims"] != values["q_dims"]:
                    continue
                if last is None or last[0] != values["ids"]:
                    last = values["ids"], Block({c: values[c] for c in columns})
                key = values["q_ids"]
                if key not in best:
                    best[key] = Best(Block({c: values[f"q_{c}"] for c in columns}), k)
                best[key].search(last[1])
        for found in best.values():
            yield pa.RecordBatch.from_pandas(found.rows(), preserve_index=False)

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
