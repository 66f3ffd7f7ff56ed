"""Clean a table of documents and pack it into training sequences.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm import language, packing, secret_scan, simhash
from almacen.llm.store import table
from almacen.llm.word_ids import vocabulary_text
from almacen.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts without one (null or no letters) go.

    Where no labelled text is there to learn from, ``lang`` stays as it is.
    """
    machines = language.fit(docs.where(~language.held_out(F.col("doc_id"))))
    if machines is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    named = language.predict(docs, machines).where(F.col("lang_pred") != language.UNDETERMINED)
    return named.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the least doc_id.

    Rows are told apart by doc_id and text together, so documents without a
    doc_id, or with one that another text has too, are kept like any other.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = (rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
             .select(F.col("first.doc_id").alias("_first_id"), F.col("first._row").alias("_first_row")))
    same = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_row") == F.col("_first_row"))
    return rows.join(first, same, "left_semi").dropDuplicates(["doc_id", "_row"]).select(*docs.columns)


def without_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out the credentials that look live; every document stays."""
    return secret_scan.redact(docs, owner="source", repository="source")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in as few sequences as possible."""
    return packing.pack(packing.cut_pieces(docs, vocabulary_text()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", known_language),
    ("near_dedup", one_of_each),
    ("secret_scan", without_credentials),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored as Parquet before the next reads it."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
