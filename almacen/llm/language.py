"""Predict a text's language in two steps: its family, then the language.

Texts are counted as hashed runs of two and three UTF-8 bytes, white space and
signs folded together.  Linear support vector machines, one for each pair of
classes, vote first for a family and then for a language of that family, so
close relatives are told apart by machines that saw only them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.llm.store import kept

#: Languages by family; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FEATURES = 2048
#: Labelled texts of each language that the machines are fitted on, about.
SAMPLE = 1000
UNDETERMINED = "und"
PART = 1 << 20


def family(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed byte runs, scaled to length 1."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    letter = (raw >= 0x80) | ((raw >= 0x61) & (raw <= 0x7A))
    raw = np.where(letter, raw, 0x20)
    raw = raw[np.append(True, (raw[1:] != 0x20) | (raw[:-1] != 0x20))] if len(raw) else raw
    counts = np.zeros(FEATURES)
    for i in range(0, len(raw), PART):
        part = raw[i:i + PART + 2].astype(np.uint32)
        two = part[:-1] << 8 | part[1:]
        three = two[:-1] << 8 | part[2:]
        for runs in (two[:PART], three[:PART]):
            counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(32 - 11), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / (np.linalg.norm(counts) or 1.0)


class Duels:
    """Linear machines for each pair of some classes, and their joint vote."""

    def __init__(self, classes: list[str]):
        self.classes = sorted(classes)
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), FEATURES))
        self.bias = np.zeros(len(self.pairs))

    def fit(self, rows: DataFrame, label: str) -> "Duels":
        for k, (a, b) in enumerate(self.pairs):
            pair = rows.where(F.col(label).isin(self.classes[a], self.classes[b])).select(
                "features", (F.col(label) == self.classes[b]).cast("double").alias("label"))
            model = LinearSVC(maxIter=30, regParam=1e-3, standardization=False).fit(pair)
            self.weights[k], self.bias[k] = model.coefficients.toArray(), model.intercept
        return self

    def vote(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most support and how sure the machines are, 0.5 to 1 for two classes."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights @ x + self.bias
        sure = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
        support = np.zeros(len(self.classes))
        for (a, b), p in zip(self.pairs, sure):
            support[a] += 1 - p
            support[b] += p
        best = int(support.argmax())
        return self.classes[best], float(support[best] / (len(self.classes) - 1))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> tuple[Duels, dict[str, Duels]] | None:
    """Machines for the families and for the languages of each family.

    Learns from ``labelled`` (doc_id, text, lang) where both text and lang are
    present: from about ``sample`` texts of each language, chosen by a hash of
    doc_id.  None if there is nothing to learn from.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    part = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, sample / n))) for k, n in counts.items()])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([features(t) for t in rows.column(1).to_pylist()],
                                              pa.list_(pa.float64()))], names=["lang", "features"])

    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20))
    groups = defaultdict(list)
    for lang in counts:
        groups[family(lang)].append(lang)
    of = F.coalesce(*[F.when(F.col("lang").isin(langs), F.lit(name)) for name, langs in groups.items()])
    rows = kept(chosen.select("lang", "text").mapInArrow(measure, "lang string, features array<double>").select(
        "lang", of.alias("family"), array_to_vector("features").alias("features")))
    return Duels(list(groups)).fit(rows, "family"), {
        name: Duels(langs).fit(rows.where(F.col("family") == name), "lang") for name, langs in groups.items()}


def predict(docs: DataFrame, machines: tuple[Duels, dict[str, Duels]] | None,
            keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns ``keep`` of ``docs``.

    Only ``text`` is looked at.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if there are no machines.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    # A text that is kept is not handed over twice.
    rows = docs.select(*keep, *([] if "text" in keep else ["text"]))
    place, schema = rows.columns.index("text"), docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def name(text: str | None) -> tuple[str, float]:
        if machines is None or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = features(text)
        group, sure = machines[0].vote(x)
        lang, surer = machines[1][group].vote(x)
        return lang, sure * surer

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                langs, scores = zip(*(name(text.as_py()) for text in part.column(place)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(langs), pa.array(scores)], names=[*keep, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
