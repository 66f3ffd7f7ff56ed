"""SimHash groups, MinHash likeness and shards against brute force."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from almacen.llm import fingerprints, sharding, simhash
from tests.llm.corpus import DOCUMENTS, mixed, prose


def plain_simhash(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\v\f\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    group = {v: v for v in values}
    root = lambda v: v if group[v] == v else root(group[v])
    values = list(values)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                group[root(a)] = root(b)
    return {v: root(v) for v in values}


@pytest.mark.parametrize("tree", [2048, 3])
def test_groups_equal_brute_force(spark, tree):
    data = mixed(300)
    got = simhash.near_duplicates(spark.createDataFrame(data, DOCUMENTS), tree=tree).collect()
    prints = {row[0]: plain_simhash(row[1]) for row in data}
    assert {r["doc_id"]: r["simhash"] & (1 << 64) - 1 for r in got} == prints and len(got) == len(data)
    groups, least = plain_groups(set(prints.values()), 2), {}
    for doc_id, value in prints.items():
        least.setdefault(groups[value], doc_id)
    assert {r["doc_id"]: r["component_id"] for r in got} == {d: least[groups[v]] for d, v in prints.items()}


@pytest.mark.parametrize("tree", [2048, 5])
def test_links_join_a_dense_cloud_and_a_chain(spark, tree):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(400)}
    values |= {rng.getrandbits(64) for _ in range(200)}
    at = rng.getrandbits(64)
    for b in range(0, 60, 2):
        at ^= 3 << b
        values.add(at)
    signed = {v - (v >> 63 << 64): v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "value long")
    edges = [(signed[r["a"]], signed[r["b"]]) for r in simhash.links(frame, 2, tree).collect()]
    want, got = plain_groups(values, 2), {v: v for v in values}
    root = lambda v: v if got[v] == v else root(got[v])
    for a, b in edges:
        got[root(a)] = root(b)
    assert len({(want[v], root(v)) for v in values}) == len({want[v] for v in values}) == len({root(v) for v in values})


def test_likeness_is_near_the_true_one(spark):
    rng, off = random.Random(5), []
    for _ in range(60):
        base = prose(rng, words=900).split()
        cut = rng.randint(0, 900)
        other = base[:cut] + prose(rng, words=900 - cut).split()
        runs = [{" ".join(x[i:i + 5]) for i in range(len(x) - 4)} for x in (base, other)]
        true = len(runs[0] & runs[1]) / len(runs[0] | runs[1])
        got = fingerprints.likeness(*(fingerprints.fingerprint(" ".join(x)) for x in (base, other)))
        off.append(got - true)
    assert max(map(abs, off)) < 0.1 and abs(sum(off) / len(off)) < 0.01


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = prose(random.Random(2), words=3000)
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "PART", 100)
    assert (fingerprints.fingerprint(text) == whole).all()


@pytest.mark.parametrize("n", [1, 2, 150])
def test_edited_texts_take_the_next_document(spark, n):
    data = mixed(n)[-n:] if n < 3 else mixed(n)
    got = {r["doc_id"]: r for r in fingerprints.edited_likeness(
        spark.createDataFrame(data, DOCUMENTS).repartition(7)).collect()}
    texts = [(row[0], row[1] or "") for row in sorted(data, reverse=True)]
    assert len(got) == len(data)
    for i, (doc_id, text) in enumerate(texts):
        after = texts[(i + 1) % len(texts)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc_id]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["n_chars"] == len(text)
        assert row["fingerprint"] == fingerprints.packed(fingerprints.fingerprint(text))
        assert row["near_next"] == pytest.approx(
            fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(after)))
        assert 0 <= row["near_edited"] <= 1


def sharded(spark, data, shards=8):
    docs = spark.createDataFrame(data, "doc_id long, size long, tokens long, g long")
    return sharding.shard(docs, F.col("g"), shards).toPandas()


def test_shards_are_even_and_keep_groups_together(spark):
    rng = random.Random(4)
    data = [(i, rng.randint(1, 5000), rng.randint(1, 900), rng.randint(0, 9000)) for i in range(20_000)]
    got = sharded(spark, data)
    assert len(got) == len(data) and got.groupby("g")["shard"].nunique().max() == 1
    for sums in (got.groupby("shard")["size"].sum(), got.groupby("shard")["tokens"].sum(), got["shard"].value_counts()):
        assert len(sums) == 8 and sums.max() / sums.min() < 1.02
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_a_group_larger_than_a_shard_is_split(spark):
    data = [(i, 100, 10, 1 if i % 2 else i) for i in range(8000)]
    got = sharded(spark, data)
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() / sums.min() < 1.05


def test_shards_replace_earlier_ones_and_keep_other_columns(spark):
    data = [(i, 10, None, i, "old", i, i, i, i) for i in range(50)]
    docs = spark.createDataFrame(
        data, "doc_id long, size long, tokens long, g long, Shard string, slot int, _lot int, _group int, _row int")
    got = sharding.shard(docs, F.col("g"), 4)
    assert got.columns == ["doc_id", "size", "tokens", "g", "_lot", "_group", "_row", "shard", "slot"]
    rows = got.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(50)) and {r["shard"] for r in rows} == set(range(4))
    assert all(r["doc_id"] == r["_lot"] == r["_group"] == r["_row"] for r in rows)


def test_no_documents_no_shards(spark):
    assert len(sharded(spark, [])) == 0
    assert simhash.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert fingerprints.edited_likeness(spark.createDataFrame([], DOCUMENTS)).count() == 0
