"""Token alignment against the tokenizers' own results for whole texts."""

import hashlib
import os
import random
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from almacen.llm import alignment
from almacen.llm.word_ids import byte_letters
from tests.llm.corpus import DOCUMENTS, mixed, rows

SPACED = ["  two  spaces ", " a", "a ", " ", "\n  x\n y   z  q", "x▁y", "<s> </s> <unk> <0x0A>", "tab\t end", "a\x1c b"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    letters = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    letters.encode_special_tokens = True
    return letters, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def ends(tokens):
    return np.cumsum([len(token) for token in tokens]).tolist()


def aligned(docs, letters, pieces):
    byte = {letter: b for b, letter in byte_letters().items()} | {"Ġ": 0x20}
    texts, counts, most = {}, Counter(), defaultdict(int)
    for doc_id, text, *_ in docs:
        a, b = letters.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        bytes_a = [bytes(byte[c] for c in letters.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
                   pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            texts[doc_id] = 0, 0, [], ""
            continue
        ends_a, ends_b, start, groups, links = ends(bytes_a), ends(bytes_b), 0, [], []
        for end in sorted({*ends_a} & {*ends_b}):
            own_a, own_b = (ids[bisect_right(e, start):bisect_right(e, end)] for ids, e in ((a, ends_a), (b, ends_b)))
            groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
            links.append((own_a[-1], own_b[-1]))
            start = end
        counts.update(links)
        texts[doc_id] = len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(doc_id, n_a, n_b, len(links), groups, sum(counts[link] == most[link[1]] for link in links),
             sum(counts[link] for link in links)) for doc_id, (n_a, n_b, links, groups) in sorted(texts.items())]


@pytest.mark.parametrize("block_links", [50, 10**9])
def test_documents_match_whole_texts(spark, tokenizers, tmp_path, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "MOST_LINKS", block_links)
    docs = mixed(120)
    docs += [(len(docs) + i, text, None, None, None) for i, text in enumerate(SPACED)]
    frame = spark.createDataFrame([(*row, 1, 2) for row in docs], DOCUMENTS + ", block int, a int").repartition(3)
    stored = alignment.write_postings(frame, *alignment.vocabularies(), str(tmp_path / "postings"))
    assert sorted(map(tuple, alignment.align(stored).collect())) == aligned(docs, *tokenizers)


def test_postings_count_documents_and_links(spark):
    rng = random.Random(2)
    links = [(rng.choice([3, 70_000]), rng.choice([0, 9, 31_999]), rng.randrange(alignment.BLOCK)) for _ in range(9000)]
    links += [(5, 5, 4095)] * 700
    a, b, places = map(np.array, zip(*links))
    found = alignment.postings(a.astype(np.int64) << 32 | b, places)
    stored = spark.createDataFrame(list(zip(*[column.to_pylist() for column in found.values()])),
                                   "a int, b int, filled long, documents binary, planes binary")
    got = {(r["a"], r["b"]): (r["n_documents"], r["links"], r["best"]) for r in alignment.pair_scores(stored).collect()}
    times, held = Counter((x, y) for x, y, _ in links), Counter((x, y) for x, y, _ in set(links))
    assert got == {pair: (held[pair], n, n == max(m for (_, y), m in times.items() if y == pair[1])) for pair, n in times.items()}


def test_empty_table_and_null_texts(spark, tmp_path):
    vocabularies = alignment.vocabularies()
    empty = alignment.write_postings(spark.createDataFrame([], DOCUMENTS), *vocabularies, str(tmp_path / "empty"))
    assert alignment.align(empty).count() == 0
    nulls = [(None, *row[1:]) for row in rows([None, ""])]
    stored = alignment.write_postings(spark.createDataFrame(nulls, DOCUMENTS), *vocabularies, str(tmp_path / "nulls"))
    assert [tuple(row) for row in alignment.align(stored).collect()] == [(None, 0, 0, 0, "", 0, 0)] * 2
