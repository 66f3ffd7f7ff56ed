"""One-permutation MinHash fingerprints of whole texts.

Each run of five words is hashed once.  The high bits of a hash choose one of
``BINS`` bins, which keeps its least hash.  Empty bins take the value of the
first filled bin in an order of their own, the same for every text.  The low
``KEEP`` bits of all bins make the fingerprint.  Two unlike values agree in
those bits by chance now and then; the likeness is corrected for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.order import BEFORE, BLOCK, OWN, PLACE, with_neighbours

WORDS, BINS, KEEP = 5, 512, 4
PART = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)
#: For each bin, the order in which it looks for a filled one.
_ORDER = np.argsort(_random.random((BINS, BINS)), axis=1).astype(np.int16)


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of each white-space separated word."""
    visible = np.concatenate([[False], raw > 0x20, [False]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = raw[visible[1:-1]]
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    return np.add.reduceat(_BYTE[letters] * _PLACE[place & 0xFFF], first) ^ sizes.astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprint(text: str) -> np.ndarray:
    """``BINS`` values of ``KEEP`` bits; none for a text without words.

    A text of fewer than five words is one run.
    """
    raw, words, at = np.frombuffer(text.encode(), np.uint8), [], 0
    while at < len(raw):
        stop = at + PART
        if stop < len(raw):  # move on to the end of the word
            tail = np.flatnonzero(raw[stop:] <= 0x20)
            stop = stop + int(tail[0]) if len(tail) else len(raw)
        words.append(_word_hashes(raw[at:stop]))
        at = stop
    words = np.concatenate(words) if words else np.empty(0, np.uint64)
    if not len(words):
        return np.empty(0, np.uint8)
    size = min(WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + _mixed(words[i:i + len(runs)])
    runs = np.sort(_mixed(runs))
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    least = np.searchsorted(runs, edges)
    filled = np.diff(least, append=len(runs)) > 0
    values = (runs[np.minimum(least, len(runs) - 1)] & np.uint64((1 << KEEP) - 1)).astype(np.uint8)
    for width in (8, BINS):
        empty = np.flatnonzero(~filled)
        if not len(empty):
            break
        if width == 8:
            source = np.arange(BINS)
        else:
            empty = empty[source[empty] == empty]
        seen = filled[_ORDER[empty, :width]]
        hit = seen.any(axis=1)
        source[empty[hit]] = _ORDER[empty[hit], seen[hit].argmax(axis=1)]
        if hit.all():
            break
    return values if filled.all() else values[source]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of five-word runs that two texts have in common."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    chance = 2.0 ** -KEEP
    return float(np.clip(((a == b).mean() - chance) / (1 - chance), 0, 1))


def packed(values: np.ndarray) -> str:
    """The fingerprint's bits as hexadecimal digits, one for each bin."""
    return (values[::2] << 4 | values[1::2]).tobytes().hex()


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and an edited copy of it.

    The copy's last half is replaced by the start of the next document in
    falling order of doc_id; the first follows the last.  A null text is
    empty.  A text without words has an empty fingerprint, which is like
    another empty one (1) and unlike all else (0).  Rows with one doc_id
    follow each other in an order set by their text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"))
    near = with_neighbours(rows, "key", wrap=True).where(F.col(PLACE) <= OWN).sortWithinPartitions(
        BLOCK, PLACE, "key", F.xxhash64("text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_text, next_print = "", fingerprint("")
        for batch in batches:
            out = []
            for doc_id, text, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                own = fingerprint(text)
                if place != BEFORE:
                    half = len(text) // 2
                    edited = text[:len(text) - half] + next_text[:half]
                    other = fingerprint(edited)
                    out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), packed(own),
                                packed(other), likeness(own, other), likeness(own, next_print)))
                next_text, next_print = text, own
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    return near.select("doc_id", "text", PLACE).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
