"""Phrases whose words stand together more often than chance, by Toivonen's sampling.

Phrases that are frequent in a sample of the texts are proposed.  A pass over
all texts counts every proposed phrase and the negative border: phrases that
were not proposed although everything inside them was.  A frequent phrase on
the border is a failure of the sample, for it may open longer phrases that are
not counted yet.  An expansion pass counts whatever the failures open, at every
length, which closes the search, and spells out all frequent phrases.

Proposed and frequent phrases reach the tasks as bitmaps of their hashes, of
fixed size however many there are.  The first pass counts hashes; a phrase that
gets through by chance is counted by its words in the second one, so results
are exact and the same for any sample.  A poor sample only costs more counting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.store import kept

#: Stands between pieces; no byte of a UTF-8 text has this value.
BREAK = b"\xff"
#: A-Z to a-z; the characters that end a piece to the break.
PLAIN = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Text bytes that a task counts at a time.
CHUNK = 8_000_000
#: Distinct phrases a task adds up before it hands them on.
HELD = 200_000
#: Bits of a phrase bitmap, as a power of two.
FILTER_BITS = 27
BUCKET = 8 * 4096


class PhraseSet:
    """A bitmap of phrase hashes: holds every phrase put in, and few others."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has a column ``hash``."""
        place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
        parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for part in parts:
            at = (part["bucket"] - 1) * BUCKET // 8
            bits[at:at + BUCKET // 8] = np.frombuffer(part["bits"], np.uint8)
        self.bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (self.bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _longer(prefix: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all words but the last, and of the last."""
    mixed = (prefix ^ (prefix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + last
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


class _Words:
    """The words of texts in one language by number; number 0 is the break between pieces."""

    def __init__(self, lang: str, blob: bytes):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[BREAK]
        tokens = blob.translate(PLAIN).replace(BREAK, b" \xff ").split()
        self.ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        self.words = list(numbers)
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))
        self.counts = np.bincount(self.ids, minlength=len(self.words))

    def spelled(self, places: np.ndarray, size: int) -> list[bytes]:
        """The phrases of ``size`` words at ``places``."""
        return list(map(b" ".join, zip(*[map(self.words.__getitem__, self.ids[places + i].tolist()) for i in range(size)])))

    def longer(self, phrase: np.ndarray, hashes: np.ndarray, take: np.ndarray, size: int) -> tuple:
        """First place, number at each place of ``take``, hash and count of the phrases of ``size`` words there.

        ``phrase`` numbers the phrases one word shorter, which have ``hashes``.
        """
        made, first, inverse, counts = np.unique(phrase[take] * len(self.words) + self.ids[take + size - 1],
                                                 return_index=True, return_inverse=True, return_counts=True)
        prefix, last = np.divmod(made, len(self.words))
        return take[first], inverse, _longer(hashes[prefix], self.hashes[last]), counts


def _spread(n: int, take: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.zeros(n, values.dtype)
    out[take] = values
    return out


def _border(texts: _Words, longest: int, proposed: PhraseSet | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of all proposed phrases and their border; of all phrases if none are proposed."""
    yield texts.hashes[1:], texts.counts[1:]
    known = proposed.holds(texts.hashes) if proposed else np.ones(len(texts.words), bool)
    known[0] = False
    phrase, hashes, known = texts.ids, texts.hashes, known[texts.ids]
    for size in range(2, longest + 1):
        take = np.flatnonzero(known[:-1] & known[1:])
        if not len(take):
            return
        _, inverse, hashes, counts = texts.longer(phrase, hashes, take, size)
        yield hashes, counts
        inside = proposed.holds(hashes)[inverse] if proposed else np.ones(len(take), bool)
        phrase, known = _spread(len(known) - 1, take, inverse), _spread(len(known) - 1, take, inside)


def _opened(texts: _Words, longest: int, proposed: PhraseSet, frequent: PhraseSet) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Size, words and counts of the frequent phrases and of those that the border's failures open."""
    known, good = proposed.holds(texts.hashes), frequent.holds(texts.hashes)
    known[0] = good[0] = False
    yield 1, [texts.words[i] for i in np.flatnonzero(good)], texts.counts[good]
    phrase, hashes, known, good = texts.ids, texts.hashes, known[texts.ids], good[texts.ids]
    for size in range(2, longest + 1):
        take = np.flatnonzero(good[:-1] & good[1:])
        if not len(take):
            return
        first, inverse, hashes, counts = texts.longer(phrase, hashes, take, size)
        counted = known[first] & known[first + 1]
        chosen = ~counted | frequent.holds(hashes)
        yield size, texts.spelled(first[chosen], size), counts[chosen]
        n = len(good) - 1
        phrase, good = _spread(n, take, inverse), _spread(n, take, chosen[inverse])
        known = _spread(n, take, (counted & proposed.holds(hashes))[inverse])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language joined into pieces of at least ``CHUNK`` bytes, and what is left."""
    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting[lang].append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(waiting[lang][-1])
            if size > CHUNK:
                yield from ((name, BREAK.join(texts)) for name, texts in waiting.items())
                waiting.clear()
                size = 0
    yield from ((name, BREAK.join(texts)) for name, texts in waiting.items())


def _frequent(docs: DataFrame, longest: int, least: int, proposed: PhraseSet | None = None) -> PhraseSet:
    """The phrases among ``proposed`` and their border that stand ``least`` times or more in ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, blob in _chunks(batches):
            for hashes, counts in _border(_Words(lang, blob), longest, proposed):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int32))],
                                                 names=["hash", "a"])

    return PhraseSet(docs.mapInArrow(run, "hash long, a int").groupBy("hash").agg(F.sum("a").alias("a"))
                     .where(F.col("a") >= least))


def _spelled(docs: DataFrame, longest: int, proposed: PhraseSet, frequent: PhraseSet) -> DataFrame:
    """Exact counts of the phrases of ``_opened``, with a row of size 0 for all words of a language."""
    def rows(found: dict[tuple[str, int], dict[bytes, int]]) -> Iterator[pa.RecordBatch]:
        for (lang, size), counts in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(counts)), pa.repeat(pa.scalar(size, pa.int32()), len(counts)),
                 pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["lang", "size", "phrase", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Frequent phrases come back in every chunk, so a task adds them up before it hands them on.
        found = defaultdict(lambda: defaultdict(int))
        for lang, blob in _chunks(batches):
            texts = _Words(lang, blob)
            found[lang, 0][b""] += int(texts.counts[1:].sum())
            for size, phrases, counts in _opened(texts, longest, proposed, frequent):
                own = found[lang, size]
                for phrase, count in zip(phrases, counts.tolist()):
                    own[phrase] += count
            if sum(map(len, found.values())) > HELD:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    return docs.mapInArrow(run, "lang string, size int, phrase binary, a long").groupBy("lang", "size", "phrase").agg(
        F.sum("a").alias("a"))


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, share: float = 1 / 16) -> DataFrame:
    """Every phrase of up to ``longest`` words that stands ``min_count`` times or more in a language.

    Returns lang, size, phrase (words joined by one space) and a, its exact
    number of occurrences, overlapping ones included.  A row of size 0 per
    language counts all its words.  ``docs`` has text and lang; a null text has no words and a null
    language reads as ``und``.  ``share`` of the rows make up the sample.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    proposed = _frequent(docs.sample(share, seed=1), longest - 1, max(2, round(min_count * share / 2)))
    counted = _spelled(docs, longest, proposed, _frequent(docs, longest, min_count, proposed))
    return kept(counted.where((F.col("a") >= min_count) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string")))


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(15,0)")


def _words(count: Column) -> Column:
    """The first words of a phrase, or its last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much they exceed chance.

    ``phrases`` are those of ``frequent_phrases``.  A phrase is cut in two at
    the place that makes it look most like chance: with l and r occurrences of
    its parts among n words, its score there is floor(1000 * a * n / (l * r)).
    A phrase that only ever stands inside a longer one is left out.  Counts up
    to 10^15 are exact.  Ties go to the more frequent phrase, then to the first in byte order.
    """
    whole = phrases.where("size > 1")
    part = phrases.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    longer = whole.where("size > 2").select("lang", "a", F.explode(F.array(
        _words(F.col("size") - 1), _words(1 - F.col("size"))
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    own = (whole.join(longer, ["lang", "phrase"], "left")
           .where(F.coalesce("inside", F.lit(0)) < F.col("a")).drop("inside"))
    cuts = (own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", _words(F.col("k")))
            .withColumn("right", _words(F.col("k") - F.col("size")))
            .join(part.withColumnsRenamed({"part": "left", "f": "l"}), ["lang", "left"])
            .join(part.withColumnsRenamed({"part": "right", "f": "r"}), ["lang", "right"])
            .join(phrases.where("size = 0").select("lang", F.col("a").alias("n")), "lang")
            .withColumns({f"_{c}": _exact(c) for c in "alrn"})
            .withColumn("score", F.expr("(_a * _n * 1000BD) div (_l * _r)")))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
