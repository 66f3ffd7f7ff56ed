"""Deal a corpus to shards so that bytes, tokens and rows are all balanced.

Rows of one group stay together.  Every group has a vector of three weights,
and goes to the shard where the dot product of that vector with the room the
shard has left is highest, heavy groups first.  Groups under a ``LOTS``-th of
every total are first thrown together into ``LOTS`` lots by their hash, so the
placing sees at most four times ``LOTS`` vectors however large the corpus is.
A group heavier than a whole shard is dealt out row by row instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.llm.order import numbered
from almacen.llm.store import kept

WEIGHTS = ("size", "tokens", "rows")
LOTS = 4096


def place(weights: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``weights``, a share of every total in each column."""
    room = np.full((shards, weights.shape[1]), 1.0 / shards)
    where = np.zeros(len(weights), int)
    for i in np.argsort(-weights.max(axis=1), kind="stable"):
        fits = (room >= weights[i] - 1e-12).all(axis=1)
        score = room @ weights[i]
        where[i] = np.argmax(np.where(fits, score, score - 10.0) if fits.any() else score)
        room[where[i]] -= weights[i]
    return where


def _shares(sums: list, totals: list[float]) -> np.ndarray:
    return np.array([[row[w] / t for w, t in zip(WEIGHTS, totals)] for row in sums]).reshape(-1, len(WEIGHTS))


def shard(docs: DataFrame, group: Column, shards: int, lots: int = LOTS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0) to ``docs`` (doc_id, size, tokens, ...).

    Null weights count as nothing.  Rows that are equal throughout may swap
    slots.  An empty table stays empty.  All other columns come back as they
    were; earlier ones named ``shard`` or ``slot`` give way to the new.
    """
    spark = docs.sparkSession
    row = F.struct(*[c for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("_row")
    rows = kept(docs.select("doc_id", "size", "tokens", group.alias("_group"), row))
    sums = [F.sum(F.coalesce(F.col(w).cast("double"), F.lit(0.0)) if w != "rows" else F.lit(1.0)).alias(w)
            for w in WEIGHTS]
    totals = [x or 1.0 for x in rows.agg(*sums).first()]
    heavy = rows.groupBy("_group").agg(*sums).where(
        F.greatest(*[F.col(w) / t for w, t in zip(WEIGHTS, totals)]) >= 1 / lots).collect()
    split = _shares(heavy, totals).max(axis=1, initial=0) > 1 / shards
    known = spark.createDataFrame([(row["_group"], None if s else lots + i) for i, (row, s) in
                                   enumerate(zip(heavy, split))], "_heavy long, _own int")
    lot = F.when(F.col("_heavy").isNull(), F.pmod("_group", F.lit(lots))).otherwise(
        F.coalesce("_own", F.pmod(F.xxhash64("doc_id"), F.lit(lots)))).cast("int")
    rows = (rows.join(F.broadcast(known), F.col("_group") == F.col("_heavy"), "left")
            .withColumn("_lot", lot).drop("_heavy", "_own", "_group"))
    dealt = rows.groupBy("_lot").agg(*sums).orderBy("_lot").collect()
    where = spark.createDataFrame(
        [(row["_lot"], int(s)) for row, s in zip(dealt, place(_shares(dealt, totals), shards))],
        "_l int, shard int")
    placed = rows.join(F.broadcast(where), F.col("_lot") == F.col("_l")).select(
        "doc_id", "size", "_row", "shard")
    return numbered(placed, "shard", ["doc_id", "size"], "slot").select("_row.*", "shard", "slot")
