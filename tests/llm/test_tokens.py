"""Word and byte BPE ids, sequence files and packing against the tokenizers' own results."""

import hashlib
import json
import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from almacen.llm import byte_bpe, packing, sequence_files
from almacen.llm.word_ids import WordEncoder, vocabulary_text
from tests.llm.corpus import DOCUMENTS, mixed, odd_texts, prose


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_text()


@pytest.fixture(scope="module")
def ids(vocabulary):
    """Each mixed text's ids as the library gives them for the text as a whole."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    return {row[0]: whole.encode(row[1] or "", add_special_tokens=False).ids for row in mixed()}


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_word_ids_equal_those_of_whole_texts(vocabulary, ids):
    got = WordEncoder(vocabulary).encode([row[1] for row in mixed()])
    assert [x.tolist() for x in got] == list(ids.values())


def test_sequence_files_hold_every_document_in_order(spark, vocabulary, ids, tmp_path):
    docs = spark.createDataFrame(mixed(), DOCUMENTS).repartition(5)
    files = sequence_files.write_sequences(docs, vocabulary, str(tmp_path), end_id=2, length=64, file_ids=5000)
    got = sorted(map(tuple, sequence_files.read_documents(files).collect()))
    want, start = [], 0
    for doc_id, own in ids.items():
        want.append((doc_id, start, len(own) + 1, crc([*own, 2])))
        start += len(own) + 1
    assert got == want
    assert files.count() > 5
    first = files.orderBy("first_doc_id").first()
    file = sequence_files.SequenceFile(first["file"])
    sequences = [file.sequence(i) for i in range(-(-first["n_tokens"] // 64))]
    assert all(len(x) == len(mask) == 64 for x, mask in sequences)
    held = np.concatenate([x[mask] for x, mask in sequences])
    flat = [t for own in ids.values() for t in [*own, 2]]
    assert held.tolist() == flat[:first["n_tokens"]]


def test_sequence_files_of_an_empty_table(spark, vocabulary, tmp_path):
    files = sequence_files.write_sequences(spark.createDataFrame([], DOCUMENTS), vocabulary, str(tmp_path))
    assert sequence_files.read_documents(files).collect() == []


def check_packing(rows, capacity):
    bins = {}
    for row in rows:
        bins.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_packing_places_every_piece_once(spark, vocabulary, ids):
    docs = spark.createDataFrame(mixed(), DOCUMENTS)
    rows = packing.pack(packing.cut_pieces(docs, vocabulary, capacity=512), capacity=512).collect()
    want = {(d, k // 512, k, min(512, len(x) + 1 - k), crc([*x, 1][k:k + 512]))
            for d, x in ids.items() for k in range(0, len(x) + 1, 512)}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == want
    assert len(rows) == len(want)
    total = sum(len(x) + 1 for x in ids.values())
    assert check_packing(rows, 512) <= math.ceil(total / 512) + 1


def fewest_by_trying_all(pieces, capacity):
    """Exact by dynamic programming over subsets."""
    best = {0: (0, capacity)}
    for mask in range(1, 1 << len(pieces)):
        options = []
        for i, x in enumerate(pieces):
            if mask >> i & 1:
                bins, used = best[mask ^ 1 << i]
                options.append((bins, used + x) if used + x <= capacity else (bins + 1, x))
        best[mask] = min(options)
    return best[(1 << len(pieces)) - 1][0]


def test_bin_completion_finds_the_fewest_bins():
    rng = random.Random(3)
    beaten = 0
    for _ in range(60):
        pieces = [rng.randint(1, 60) for _ in range(10)]
        bins = packing.fewest_bins(dict(Counter(pieces)), 60)
        assert sum((Counter({x: filling.count(x) * n for x in set(filling)}) for filling, n in bins.items()),
                   Counter()) == Counter(pieces)
        assert sum(bins.values()) == fewest_by_trying_all(pieces, 60)
        beaten += sum(bins.values()) < sum(packing.best_fit(dict(Counter(pieces)), 60).values())
    assert sum(packing.fewest_bins(dict(Counter([6, 5, 5, 5, 4, 3, 3, 3, 2])), 12).values()) == 3
    hard = {44: 2, 24: 2, 22: 2, 21: 2, 17: 4, 8: 2}
    assert sum(packing.fewest_bins(hard, 100).values()) <= sum(packing.best_fit(hard, 100).values())


def test_undominated_fillings_are_all_listed():
    rng = random.Random(5)
    for _ in range(100):
        counts = Counter(rng.randint(1, 12) for _ in range(8))
        rest = sorted((counts - Counter([max(counts)])).elements())
        bins = {tuple(sorted((max(counts), *some), reverse=True)) for k in range(len(rest) + 1)
                for some in combinations(rest, k) if sum(some) <= 20 - max(counts)}
        want = {x for x in bins if not any(
            sum(x) - out < sum(x) - out + y <= 20 and y > out
            for out in (0, *x) for y in counts - Counter(x))}
        found = list(packing.fillings(counts, 20, 20, iter(range(100_000))))
        assert set(found) == want and len(found) == len(want)


def test_a_spent_search_keeps_best_fit():
    counts = {44: 2, 24: 2, 22: 2, 21: 2, 17: 4, 8: 2}
    assert packing.fewest_bins(counts, 100, steps=0) == packing.best_fit(counts, 100)


def test_packing_of_nothing(spark, vocabulary):
    assert packing.pack(packing.cut_pieces(spark.createDataFrame([], DOCUMENTS), vocabulary)).count() == 0


@pytest.mark.parametrize("leaf", [2, 7, 64, 4096])
def test_tree_encoding_equals_plain_encoding(leaf):
    rng = random.Random(leaf)
    encoder = byte_bpe.TreeEncoder(byte_bpe.rank_file(), leaf)
    signs = "ab1 .,'\n\t é👩  st"
    texts = [t or "" for t in odd_texts()] + [prose(rng, "fr", 300)] + [
        "".join(rng.choices(signs, k=rng.randint(1, 400))) for _ in range(300)]
    for text in texts:
        got = encoder.encode(text)
        assert got == encoder.short(text)
        assert encoder.decode(got) == text.encode()


def test_byte_bpe_over_a_table(spark):
    docs = spark.createDataFrame(mixed(), DOCUMENTS).withColumn("ids", F.lit(1))
    encoder = byte_bpe.TreeEncoder(byte_bpe.rank_file())
    full = {r["doc_id"]: r for r in byte_bpe.encoded(docs, byte_bpe.rank_file(), 64).collect()}
    for r in byte_bpe.encoded_digests(docs, byte_bpe.rank_file(), 64).collect():
        text = mixed()[r["doc_id"]][1] or ""
        plain = encoder.short(text)
        assert full[r["doc_id"]]["ids"] == plain and bytes(full[r["doc_id"]]["decoded"]) == text.encode()
        assert r["n_tokens"] == len(plain)
        assert r["ids_sha256"] == hashlib.sha256(np.array(plain, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
