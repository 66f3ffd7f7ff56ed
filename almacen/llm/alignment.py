"""Which tokens of two vocabularies stand for the same text, from postings of id pairs.

Two tokens are linked where they end at the same byte of a text.  Documents are
taken in blocks of up to 4,096.  For each pair of linked ids, a block keeps the
bitmap of the documents that hold the pair, and multiplicity planes: in plane j
lie the documents whose number of such links has bit j set.  The bitmap is the
planes merged by OR.  Both are stored without their empty 64-bit words.

Counting the set bits gives each pair's documents and links over the corpus.
The same postings then carry the pairs' scores back to their documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.byte_bpe import PATTERN
from almacen.llm.word_ids import byte_letters

BLOCK = 4096
WORDS = BLOCK // 64
#: Links after which a block is closed early, which bounds a task's memory.
MOST_LINKS = 2_000_000
#: Characters encoded at a time.
STEP = 1_000_000
#: Parts of texts a worker remembers before it starts afresh; only speed depends on it.
REMEMBERED = 300_000
#: From a space to the next one that a visible character stands before.
PARTS = re.compile(r" \s*+(?:\S++[^\S ]\s*+)*+\S*+")

DOCS = {"block": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
        "n_links": pa.int64(), "groups": pa.string()}
POSTINGS = {"a": pa.int32(), "b": pa.int32(), "filled": pa.int64(), "documents": pa.binary(), "planes": pa.binary()}
STORED = ("block long, place int, doc_id long, n_a long, n_b long, n_links long, groups string, "
          "a int, b int, filled long, documents binary, planes binary")


class TwoTokenizers:
    """Encodes and aligns texts by a byte-level BPE vocabulary (A) and a SentencePiece model (B).

    No token of either runs from a visible character over a space behind it,
    so a text's tokens are those of its parts between such places.  Parts are
    mostly words and repeat: each is encoded and aligned once and remembered.
    """

    def __init__(self, letters: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        spec = json.loads(letters)
        special = {token["content"] for token in spec["added_tokens"]}
        byte = {letter: b for b, letter in byte_letters().items()} | {"Ġ": 0x20}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece holds a space behind another character")
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.sizes_a = np.fromiter(map(len, self.bytes_a), np.int64)
        self.sizes_b = np.fromiter(map(len, self.bytes_b), np.int64)
        # An id as it is written inside its group and as the last of its side.
        self.written = [b"%d%s" % (i, end) for n, last in ((len(self.bytes_a), b"|"), (len(self.bytes_b), b";"))
                        for i in range(n) for end in (b",", last)]
        self.forget()

    def forget(self) -> None:
        #: Each part without its first space: its written groups, its links, its numbers of tokens of A and B.
        self.known: dict[str, tuple[bytes, bytes, int]] = {}
        #: Parts that the space behind them may belong to, and parts whose bytes do not come back.
        self.open, self.lost = {""}, set()

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes, int, int]]:
        """Each text's written groups, its links (``a << 32 | b``) and numbers of tokens, behind a space.

        A text has none if it is null or empty or if its bytes do not come back.
        """
        if len(self.known) > REMEMBERED:
            self.forget()
        parts = [(text or "").split(" ") for text in texts]
        self._learn(set().union(*parts))
        for i, own in enumerate(parts):
            if not self.open.isdisjoint(own):
                parts[i] = [part[1:] for part in PARTS.findall(" " + (texts[i] or ""))]
                self._learn(set(parts[i]))
        found = []
        for text, own in zip(texts, parts):
            if not text or not self.lost.isdisjoint(own):
                found.append((b"", b"", 0, 0))
                continue
            groups, links, sizes = zip(*map(self.known.__getitem__, own))
            size = sum(sizes)
            found.append((b"".join(groups)[:-1], b"".join(links), size >> 32, size & 0xFFFFFFFF))
        return found

    def _learn(self, parts: set[str]) -> None:
        new = list(parts.difference(self.known))
        ids_b = self.model.encode(new, num_threads=1)
        pairs = []
        for part, b in zip(new, ids_b):
            a, plain = self.encode_a(" " + part), b" " + part.encode()
            b = b or [self.model.piece_to_id("▁")]
            same = b"".join(map(self.bytes_a.__getitem__, a)) == plain == b"".join(map(self.bytes_b.__getitem__, b))
            pairs.append((a, b) if same else ([], []))
            if not same:
                self.lost.add(part)
            if part[-1:].isspace():
                self.open.add(part)
        a, b = (np.fromiter((i for ids in pairs for i in ids[side]), np.int64) for side in (0, 1))
        last_a, last_b, order = self._aligned(a, b)
        written, links = list(map(self.written.__getitem__, order.tolist())), (a[last_a] << 32 | b[last_b]).tobytes()
        ends_a = np.cumsum([len(ids[0]) for ids in pairs], dtype=np.int64)
        ends = 8 * np.append(0, np.cumsum(last_a))[ends_a]
        token = link = 0
        for part, (own_a, own_b), end in zip(new, pairs, ends.tolist()):
            stop = token + len(own_a) + len(own_b)
            self.known[part] = b"".join(written[token:stop]), links[link:end], len(own_a) << 32 | len(own_b)
            token, link = stop, end

    def _aligned(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token ends a group, and the written tokens of all groups in order.

        Both sides must stand for the same bytes.
        """
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.uint8)
        ends[ends_a] = 1
        ends[ends_b] |= 2
        last_a, last_b = ends[ends_a] == 3, ends[ends_b] == 3
        # A token stands behind all tokens of earlier groups, B's also behind A's of their own.
        through_a = np.flatnonzero(last_a) + 1
        before_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + through_a[np.cumsum(last_b) - last_b]] = 2 * (len(self.bytes_a) + b) + last_b
        return last_a, last_b, order


def _merged(size: int, at: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Words of ``size`` with ``bits`` merged by OR into the places ``at``, which never fall."""
    words = np.zeros(size, np.uint64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    if len(first):
        words[at[first]] = np.bitwise_or.reduceat(bits, first)
    return words


def _binaries(words: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that hold the words from each start to the next."""
    offsets = (np.append(starts, len(words)) * 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(words)])


def postings(pairs: np.ndarray, places: np.ndarray) -> dict[str, pa.Array]:
    """Bitmaps and planes of each distinct pair (``a << 32 | b``) linked in the documents at ``places``."""
    entries, times = np.unique(pairs << 12 | places, return_counts=True)
    pair, place = entries >> 12, entries & (BLOCK - 1)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    number = np.cumsum(np.diff(pair, prepend=-1) != 0) - 1
    word = number * WORDS + (place >> 6)
    new = np.diff(word, prepend=-1) != 0
    at, bits = np.cumsum(new) - 1, np.uint64(1) << (place & 63).astype(np.uint64)
    n_words = np.bincount(number[new], minlength=len(first))
    starts = np.cumsum(n_words) - n_words
    filled = np.bitwise_or.reduceat(np.uint64(1) << (place >> 6).astype(np.uint64), first) if len(first) else np.zeros(0, np.uint64)
    most = np.maximum.reduceat(times, first) if len(first) else np.zeros(0, np.int64)
    n_planes = np.ceil(np.log2(most + 1)).astype(np.int64)
    plane_starts = np.cumsum(n_words * n_planes) - n_words * n_planes
    planes = np.zeros(int((n_words * n_planes).sum()), np.uint64)
    for j in range(int(n_planes.max(initial=0))):
        held = np.flatnonzero(times >> j & 1)
        planes |= _merged(len(planes), (plane_starts + j * n_words - starts)[number[held]] + at[held], bits[held])
    return {"a": pa.array((pair[first] >> 32).astype(np.int32)), "b": pa.array((pair[first] & 0xFFFFFFFF).astype(np.int32)),
            "filled": pa.array(filled.view(np.int64)), "documents": _binaries(_merged(int(n_words.sum()), at, bits), starts),
            "planes": _binaries(planes, plane_starts)}


class _Block:
    """The documents and links of one block on their way to storage."""

    def __init__(self, number: int):
        self.number, self.docs, self.pairs, self.places, self.n_links = number, [], [], [], 0

    def add(self, tokenizers: TwoTokenizers, doc_ids: list, texts: list[str | None]) -> None:
        for doc_id, (groups, links, n_a, n_b) in zip(doc_ids, tokenizers.encode(texts)):
            self.places.append(np.full(len(links) // 8, len(self.docs)))
            self.pairs.append(links)
            self.n_links += len(links) // 8
            self.docs.append((self.number, len(self.docs), doc_id, n_a, n_b, len(links) // 8,
                              hashlib.sha256(groups).hexdigest() if groups else ""))

    def stored(self) -> Iterator[pa.RecordBatch]:
        docs = [pa.array(values, kind) for values, kind in zip(zip(*self.docs), DOCS.values())]
        yield _batch(dict(zip(DOCS, docs)), len(self.docs))
        found = postings(np.frombuffer(b"".join(self.pairs), np.int64), np.concatenate(self.places))
        n = len(found["a"])
        yield _batch({"block": pa.repeat(pa.scalar(self.number, pa.int64()), n)} | found, n)


def _batch(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(n, kind)) for name, kind in (DOCS | POSTINGS).items()],
                                      names=[*DOCS, *POSTINGS])


def vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """A tokenizer file's text and a SentencePiece model, read once where the job starts."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as letters, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        return letters.read(), pieces.read()


def write_postings(docs: DataFrame, letters: str, pieces: bytes, folder: str) -> DataFrame:
    """Store the documents and postings of ``docs`` (doc_id, text) in ``folder``.

    Rows with a ``place`` are documents, the others postings of a pair in a
    block.  A text has no tokens if it is null or empty or if its bytes behind
    a space do not come back from both token sequences.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TwoTokenizers(letters, pieces)
        number = TaskContext.get().partitionId() << 32
        block = _Block(number)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            ends = np.cumsum([len(text or "") + 1 for text in texts])
            start = 0
            while start < len(texts):
                end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STEP)) + 1
                end = min(end, start + BLOCK - len(block.docs), len(texts))
                block.add(tokenizers, doc_ids[start:end], texts[start:end])
                start = end
                if len(block.docs) == BLOCK or block.n_links >= MOST_LINKS:
                    yield from block.stored()
                    number += 1
                    block = _Block(number)
        if block.docs:
            yield from block.stored()

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, STORED).write.parquet(folder)
    return docs.sparkSession.read.schema(STORED).parquet(folder)


def pair_scores(stored: DataFrame) -> DataFrame:
    """Documents and links of each pair (a, b), and whether no other pair of b has more links."""
    planes = """aggregate(sequence(0, length(planes) div length(documents) - 1), 0L, (links, j) -> links + shiftleft(
        bitmap_count(substring(planes, int(j) * length(documents) + 1, length(documents))), int(j)))"""
    pairs = stored.where("a IS NOT NULL").groupBy("a", "b").agg(
        F.sum(F.bitmap_count("documents")).alias("n_documents"), F.sum(F.expr(planes)).alias("links"))
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n_documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _returned(block: pa.Table) -> pa.Table:
    """The documents of a block with what their links score."""
    docs = block.filter(block["place"].is_valid()).sort_by("place")
    held = block.filter(block["a"].is_valid()).select(["filled", "planes", "links", "best"]).combine_chunks()
    count_sum, n_best = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
    for i in range(0, held.num_rows, 50_000):
        part = held.slice(i, 50_000)
        filled = part["filled"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
        row, word = np.nonzero(np.unpackbits(filled, axis=1, bitorder="little"))
        n_words = np.bincount(row, minlength=part.num_rows)
        inside = np.arange(len(row)) - (np.cumsum(n_words) - n_words)[row]
        planes = np.frombuffer(b"".join(part["planes"].to_pylist()), np.uint8).reshape(-1, 8)
        sizes = np.array([len(x) // 8 for x in part["planes"].to_pylist()])
        starts = np.cumsum(sizes) - sizes
        links, best = part["links"].to_numpy(), part["best"].to_numpy(zero_copy_only=False)
        for j in range(int((sizes // n_words).max())):
            reach = np.flatnonzero(sizes[row] > j * n_words[row])
            of = row[reach]
            bits = np.unpackbits(planes[starts[of] + j * n_words[of] + inside[reach]], axis=1, bitorder="little")
            which, bit = np.nonzero(bits)
            place = word[reach][which] * 64 + bit
            np.add.at(count_sum, place, links[of][which] << j)
            np.add.at(n_best, place, best[of][which].astype(np.int64) << j)
    place = docs["place"].to_numpy()
    return docs.select(["doc_id", "n_a", "n_b", "n_links", "groups"]).append_column(
        "n_best", pa.array(n_best[place])).append_column("count_sum", pa.array(count_sum[place]))


def align(stored: DataFrame) -> DataFrame:
    """Per document of ``write_postings``: how its links score over the whole corpus.

    Returns doc_id, n_a, n_b (tokens), n_links, groups (SHA-256 of the aligned
    ids; empty without tokens), n_best (links whose pair is the most frequent
    of its B id) and count_sum (their pairs' links, added up).
    """
    scored = stored.where("a IS NOT NULL").select("block", "a", "b", "filled", "planes").join(
        pair_scores(stored).drop("n_documents"), ["a", "b"])
    docs = stored.where("place IS NOT NULL").select("block", *list(DOCS)[1:])
    return docs.unionByName(scored.drop("b"), allowMissingColumns=True).groupBy("block").applyInArrow(
        _returned, "doc_id long, n_a long, n_b long, n_links long, groups string, n_best long, count_sum long")
