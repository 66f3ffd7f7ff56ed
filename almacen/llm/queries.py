"""The corpus operators applied to whole tables, as queries of (session, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.llm import (alignment, byte_bpe, collocations, fingerprints, language, license_scan, packing, page_text,
                         secret_scan, sequence_files, sharding, simhash, top_products)
from almacen.llm.store import table
from almacen.llm.word_ids import vocabulary_text
from almacen.session import run_dir

SHARDS = 8
#: Key phrases of the licences whose every place is reported.
LICENSES = ("under the mit license", "apache license version 2", "cc by nc")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with those that stay with one source marked live."""
    found = secret_scan.scan(table(spark, folder, "documents"), owner="source", repository="source")
    base = F.filter("spans", lambda s: s["kind"] < len(secret_scan.CREDENTIALS))

    def count(k: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")

    counts = {f"n_{kind}": count(k) for k, kind in enumerate(secret_scan.KINDS)}
    n_live = counts.pop("n_live")
    return found.select("doc_id", *[n.alias(name) for name, n in counts.items()],
                        F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
                        secret_scan.written(F.col("spans")).alias("spans"), n_live.alias("n_live"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum in the sequence files written for the corpus."""
    files = sequence_files.write_sequences(
        table(spark, folder, "documents"), vocabulary_text(), run_dir(spark, "sequences"))
    return sequence_files.read_documents(files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = language.held_out(F.col("doc_id"))
    machines = language.fit(docs.where(~held))
    return language.predict(docs.select("doc_id", held.alias("held_out"), "text"), machines, ["doc_id", "held_out"])


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", top_products.scaled(F.col("embedding")).alias("vector"))
    return top_products.nearest_by_product(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to eight shards of near equal bytes, tokens and rows, copies together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"\S+")).alias("tokens"), F.xxhash64(text).alias("copy_of"))
    return sharding.shard(docs, F.col("copy_of"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in as few sequences as possible."""
    return packing.pack(packing.cut_pieces(table(spark, folder, "documents"), vocabulary_text()))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edited_likeness(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    return byte_bpe.encoded_digests(table(spark, folder, "documents"), byte_bpe.rank_file())


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that exceed chance the most, among those found 100 times or more."""
    return collocations.collocations(collocations.frequent_phrases(table(spark, folder, "documents")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its links are."""
    stored = alignment.write_postings(
        table(spark, folder, "documents"), *alignment.vocabularies(), run_dir(spark, "alignment"))
    return alignment.align(stored).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document, and the places of three common notices."""
    found = license_scan.scan(table(spark, folder, "documents"))
    base = F.filter("notices", lambda notice: notice["phrase"].isin(*LICENSES))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base")["start"].cast("long").alias("first_word"),
        F.array_max("base")["start"].cast("long").alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda notice: notice["share"])), F.lit(0.0)).alias("score"))
