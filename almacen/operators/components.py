"""Connected components of a graph by alternating star steps.

Every node hangs itself and its neighbours on the least node it sees: first
the larger neighbours, then the smaller ones.  Both steps keep what is
connected connected, and the graph becomes a set of stars around the least
node of each component after a number of rounds that grows with the logarithm
of its size, not with the length of its chains.  The loop ends when a round
changes nothing.  Minima are reduced on each executor before the shuffle, so a
node or link value shared by a large part of the rows stays cheap, and each
round is checkpointed into the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.session import ensure_checkpoint_dir


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over edges (a, b) with a > b."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("n"), F.least("a", "m").alias("m"))
        moved = edges.join(least, F.col("b") == F.col("n")).select("a", F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """The number of edges and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_pairs(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``pairs`` (a, b) that has a partner.

    ``component`` is the least node connected to ``node``.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    edges = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") > F.col("b")).distinct().checkpoint()
    before = _mark(edges)
    while before[0]:
        edges = _hang(_hang(edges, larger=True), larger=False).checkpoint()
        after = _mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(links: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """``(node, component)`` where nodes that share a link value are connected."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(node).alias("n"), F.col(link).alias("l")).distinct().checkpoint()
    least = links.groupBy("l").agg(F.min("n").alias("b"))
    found = connected_pairs(links.join(least, "l").select(F.col("n").alias("a"), "b"))
    return (links.select("n").distinct().join(found, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))
