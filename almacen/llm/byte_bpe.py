"""Byte-level BPE over long texts as a tree reduction.

A text is halved until its parts are short, the parts are encoded, and
neighbours are joined up the tree.  Joining re-encodes a window around the
seam, which grows until both its ends stand where every split of the text must
have a border: between a visible character and the white space after it.  No
match of the split pattern runs across such a place, whatever surrounds it, so
the ids outside the window are final.  Decoding joins the bytes of the halves.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
LEAF = 4096
WINDOW = 32

_encoders: dict[tuple[int, int], "TreeEncoder"] = {}


class TreeEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes, leaf: int = LEAF):
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes_of = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            self.bytes_of[rank] = token
        self.short = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges,
                                       special_tokens={}).encode_ordinary
        self.leaf = max(2, leaf)

    @classmethod
    def of(cls, ranks: bytes, leaf: int = LEAF) -> "TreeEncoder":
        key = hash(ranks), leaf
        if key not in _encoders:
            _encoders[key] = cls(ranks, leaf)
        return _encoders[key]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.short(text)
        seam = len(text) // 2
        return self.join(text, seam, self.encode(text[:seam]), self.encode(text[seam:]))

    def join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        """The ids of ``text`` from those of ``text[:seam]`` and ``text[seam:]``."""
        low, high, reach = 0, len(text), WINDOW
        while reach < len(text):
            before = [m.start() for m in BORDER.finditer(text, max(0, seam - reach), seam)]
            if before or seam <= reach:
                low = before[-1] if before else 0
                break
            reach *= 2
        reach = WINDOW
        while reach < len(text):
            after = BORDER.search(text, seam + 1, min(len(text), seam + reach))
            if after or seam + reach >= len(text):
                high = after.start() if after else len(text)
                break
            reach *= 2
        cut_left = self._taken(reversed(left), text[low:seam])
        cut_right = self._taken(right, text[seam:high])
        del left[len(left) - cut_left:]
        left += self.short(text[low:high])
        left += right[cut_right:]
        return left

    def _taken(self, ids: Iterable[int], window: str) -> int:
        """How many of the first ``ids`` the window's text takes up."""
        size, n = len(window.encode()), 0
        for token in ids:
            if size <= 0:
                break
            size -= len(self.bytes_of[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def rank_file(path: str | None = None) -> bytes:
    """A rank file's content, read once where the job starts and sent to the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, ranks: bytes, leaf: int = LEAF) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its ids and the bytes they decode to.

    A null or empty text has no ids and no bytes.
    """
    return _mapped(docs, ranks, leaf, "doc_id long, ids array<int>, decoded binary",
                   lambda ids, back: (ids, back), [pa.list_(pa.int32()), pa.binary()])


def encoded_digests(docs: DataFrame, ranks: bytes, leaf: int = LEAF) -> DataFrame:
    """Like ``encoded``, with the number of ids and SHA-256 sums in place of ids and bytes.

    Ids are summed as little-endian unsigned 32-bit integers.
    """
    def digest(ids: list[int], back: bytes) -> tuple:
        return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(back).hexdigest())

    return _mapped(docs, ranks, leaf, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                   digest, [pa.int64(), pa.string(), pa.string()])


def _mapped(docs: DataFrame, ranks: bytes, leaf: int, schema: str, result, kinds: list) -> DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder.of(ranks, leaf)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part, rows = batch.slice(i, 256), []
                for text in part.column(1).to_pylist():
                    ids = encoder.encode(text or "")
                    rows.append(result(ids, encoder.decode(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
