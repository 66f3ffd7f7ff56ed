"""Near duplicates by SimHash, found with BK-trees over shards of fingerprints.

Fingerprints at most ``distance`` bits apart agree on some ``parts - distance``
of ``parts`` equal parts.  Each choice of that many parts is a key, and all
fingerprints with one key value form a shard, so every link lies inside a
shard.  A shard is searched with a BK-tree, whose children hang on edges
labelled with their Hamming distance to the parent; a search follows only the
edges within the radius.  Shards larger than ``TREE`` are linked without a
tree, by grouping fingerprints on the values between them.  Links are then
joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.llm.order import partitions
from almacen.llm.store import kept
from almacen.operators.components import connected_pairs

SHINGLE, DISTANCE, BITS = 3, 2, 64
#: Most fingerprints in one BK-tree.
TREE = 2048


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends.tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


class BKTree:
    """Integers by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the positions of those within ``radius`` before it."""
        near, at = [], 0
        self.values.append(value)
        self.children.append({})
        if len(self.values) == 1:
            return near
        stack = [0]
        while stack:
            node = stack.pop()
            d = (self.values[node] ^ value).bit_count()
            if d <= radius:
                near.append(node)
            stack += [child for edge, child in self.children[node].items() if d - radius <= edge <= d + radius]
        while True:
            d = (self.values[at] ^ value).bit_count()
            if d not in self.children[at]:
                self.children[at][d] = len(self.values) - 1
                return near
            at = self.children[at][d]


def _groups(values: list[int], radius: int) -> list[int]:
    """For each value, one value of its connected group, the same for all of the group."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values):
        for near in tree.add(value, radius):
            parent[root(near)] = root(i)
    return [values[root(i)] for i in range(len(values))]


def _tree_links(shards: DataFrame, radius: int) -> DataFrame:
    """(a, b) pairs that connect what is within ``radius`` inside each shard."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []

        def pairs() -> pa.RecordBatch:
            found = [(v, g) for v, g in zip(members, _groups([v & (1 << BITS) - 1 for v in members], radius))]
            found = [(v, g - (g >> 63 << 64)) for v, g in found]
            a, b = zip(*((v, g) for v, g in found if v != g)) if any(v != g for v, g in found) else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != shard:
                    if len(members) > 1:
                        yield pairs()
                    shard, members = key, []
                members.append(value)
        if len(members) > 1:
            yield pairs()

    return shards.sortWithinPartitions("shard").mapInArrow(link, "a long, b long")


def _steps(value: Column, count: int) -> Column:
    """``value`` and all values that differ from it in 1 to ``count`` bits."""
    flips = [0]
    for n in range(1, count + 1):
        flips += [sum(1 << bit for bit in bits) for bits in combinations(range(BITS), n)]
    signed = [x - (x >> 63 << 64) for x in flips]
    return F.transform(F.array(*[F.lit(x).cast("long") for x in signed]), lambda x: value.bitwiseXOR(x))


def _midpoint_links(values: DataFrame, radius: int) -> DataFrame:
    """Like ``_tree_links`` for a set of any size, for an even ``radius``.

    All fingerprints within half the radius of one value are within the radius
    of each other, and two that are within it share such a value.  A grouped
    minimum thus links them without listing pairs.
    """
    around = values.select("value", F.explode(_steps(F.col("value"), radius // 2)).alias("middle"))
    least = around.groupBy("middle").agg(F.min("value").alias("least"), F.count(F.lit(1)).alias("n"))
    return (around.join(least.where("n > 1"), "middle").where(F.col("value") != F.col("least"))
            .select(F.col("value").alias("a"), F.col("least").alias("b")).distinct())


def links(values: DataFrame, distance: int = DISTANCE, tree: int = TREE) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``value`` within ``distance`` bits."""
    parts = distance + 2
    width = -(-BITS // parts)
    masks = [sum(((1 << width) - 1) << width * p for p in chosen) & (1 << BITS) - 1
             for chosen in combinations(range(parts), parts - distance)]
    keys = [F.struct(F.lit(i).alias("i"), F.col("value").bitwiseAND(
        F.lit(m - (m >> 63 << 64)).cast("long")).alias("v")) for i, m in enumerate(masks)]
    dealt = values.select(F.explode(F.array(*keys)).alias("key"), "value").select(
        F.xxhash64("key.i", "key.v").alias("shard"), "value")
    sizes = dealt.groupBy("shard").count().where("count > 1")
    shared = kept(dealt.join(sizes, "shard"))
    small = _tree_links(shared.where(F.col("count") <= tree).select("shard", "value")
                        .repartition(partitions(values), "shard"), distance)
    large = shared.where(F.col("count") > tree).select("value").distinct()
    return small.unionByName(_midpoint_links(large, distance))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    tree: int = TREE) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs`` (doc_id, text).

    Texts without words, null ones included, have fingerprint 0 and are
    linked like any other.  ``distance`` is even.  ``component_id`` is the
    least doc_id reachable over links.  Repeated doc_ids keep their rows.
    """
    if distance % 2:
        raise ValueError("the distance must be even")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = np.array([simhash(text.as_py(), shingle) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(got.view(np.int64))],
                                             names=["doc_id", "simhash"])

    marked = kept(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, simhash long"))
    values = marked.groupBy(F.col("simhash").alias("value")).agg(F.min("doc_id").alias("least"))
    groups = connected_pairs(links(values.select("value"), distance, tree))
    named = values.join(groups, F.col("value") == F.col("node"), "left").select(
        "value", "least", F.coalesce("component", "value").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select("value", "component_id")
    return marked.join(names, F.col("simhash") == F.col("value")).select("doc_id", "simhash", "component_id")
