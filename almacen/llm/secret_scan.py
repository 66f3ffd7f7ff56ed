"""Find credentials in texts and tell copied examples from owners' live ones.

Patterns find candidate credentials.  Their hashes are then counted over the
whole corpus: a value that several owners carry in texts of their own is an example
that went around, while one that stays with a single owner looks live.  Copies
of one document are one text, whoever holds them, so copying a document does
not make its credential an example.  The plan holds DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.llm.store import kept

#: Kind, pattern, group of the value, least length of the value, in order of report.
CREDENTIALS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
)
#: Some text that every candidate holds, to pass over clean texts quickly.
SIGN = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}"
#: The kind given to the value of a credential that stays with few owners.
LIVE = "live"
KINDS = [*(kind for kind, *_ in CREDENTIALS), LIVE]

#: Words in a run, by which copies of a document are known.
RUN = 5
#: Each of these orders the runs of a text in another way; the first run in each order makes up its sketch.
ORDERS = [(2 * i + 1) * 0x9E3779B97F4A7C15 % (1 << 63) for i in range(15)]

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, kind: int) -> Column:
    """Code-point spans of one kind, leftmost and not overlapping.

    Splitting at the pattern gives the texts between the matches; running
    lengths of both give the places.
    """
    _, pattern, group, least = CREDENTIALS[kind]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(x["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda done: done["spans"])


def _sketch(text: Column, owner: Column) -> Column:
    """One hash for each of ``ORDERS``; two texts agree in about the share of word runs they have in common.

    A text of fewer than ``RUN`` words is too short to show that it was copied, so it counts as its owner's own.
    """
    words = F.split(F.trim(text), r"\s+")
    runs = F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (RUN - 1)), lambda i: F.xxhash64(F.slice(w, i, RUN))))

    def first(run: Column, order: int) -> Column:
        return F.array_min(F.transform(run, lambda x: x.bitwiseXOR(F.lit(order))))

    firsts = F.transform(runs, lambda run: F.array(*[first(run, order) for order in ORDERS]))
    return F.when(F.size(words) >= RUN, firsts[0]).otherwise(F.array_repeat(F.xxhash64(owner), len(ORDERS)))


def _examples(hits: DataFrame, spread: DataFrame, max_owners: int) -> DataFrame:
    """The ``hash`` of each value that over ``max_owners`` owners carry in texts of their own.

    The owner with the most texts around a value accounts for all copies of
    them; each text that this owner lacks speaks for one more.  Most places
    of the sketches must agree that these are too many for a live value.
    """
    shared = spread.where(F.col("owners") > max_owners).select("hash")
    texts = (hits.select("hash", "owner", "sketch").distinct().join(shared, "hash")
             .select("hash", "owner", F.posexplode("sketch").alias("place", "origin")).distinct())
    lead = (texts.groupBy("hash", "place", "owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("hash", "place").agg(F.max("n").alias("lead")))
    origins = (texts.select("hash", "place", "origin").distinct()
               .groupBy("hash", "place").agg(F.count(F.lit(1)).alias("origins")))
    return (lead.join(origins, ["hash", "place"]).groupBy("hash")
            .agg(F.count_if(F.col("origins") - F.col("lead") + 1 > max_owners).alias("apart"))
            .where(2 * F.col("apart") > len(ORDERS)).select("hash", F.lit(True).alias("example")))


def scan(docs: DataFrame, owner: str, repository: str, max_owners: int = 1) -> DataFrame:
    """The credentials of every row of ``docs`` (doc_id, text and the two named columns).

    Returns doc_id, ``text_hash`` and ``spans``, an array of (start, kind,
    end, repositories, owners) in order of place and kind, for each row,
    repeated ones too.  A value found with at most ``max_owners`` owners,
    not counting those that only hold copies of another's documents, gets a
    span of kind ``live`` besides; null owners count as one owner.
    A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.when(text.rlike(SIGN), F.concat(*[_spans(text, k) for k in range(len(CREDENTIALS))])).otherwise(
        F.array().cast(f"array<{SPAN}>"))
    holder = F.coalesce(F.col(owner).cast("string"), F.lit(""))
    rows = kept(docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), holder.alias("owner"),
        F.when(text.rlike(SIGN), _sketch(text, holder)).alias("sketch"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.transform(found, lambda s: F.struct(
            s["start"], s["kind"], s["end"], F.length(s["value"]).alias("size"), F.sha2(s["value"], 256).alias("hash"))
        ).alias("found")))
    hits = rows.where(F.size("found") > 0).select("doc_id", "text_hash", "owner", "repository", "sketch", F.inline("found"))
    # Each owner and repository counts once for a value, however many rows repeat it.
    spread = (hits.select("hash", "owner", "repository").distinct().groupBy("hash")
              .agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")))
    spread = spread.join(_examples(hits, spread, max_owners), "hash", "left")
    own = F.struct("start", "kind", "end", "repositories", "owners")
    live = F.struct((F.col("end") - F.col("size")).alias("start"), F.lit(len(CREDENTIALS)).alias("kind"), "end",
                    "repositories", "owners")
    judged = (hits.join(spread, "hash")
              .select("doc_id", "text_hash", F.explode(F.when(
                  F.col("example").isNull(), F.array(own, live)).otherwise(F.array(own))).alias("span"))
              .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.array_sort(F.collect_set("span")).alias("spans")))
    return (rows.select("doc_id", "text_hash")
            .join(judged, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "text_hash", F.coalesce(
                "spans", F.array().cast("array<struct<start:int,kind:int,end:int,repositories:bigint,owners:bigint>>")
            ).alias("spans")))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, owner: str, repository: str, mask: str = "[credential]") -> DataFrame:
    """``docs`` with the live-looking credentials in ``text`` replaced by ``mask``.

    Every row and column stays; ``n_chars``, where there is one, follows the
    text.  Copied examples stay as they are.
    """
    live = scan(docs, owner, repository).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.filter("spans", lambda s: s["kind"] == len(CREDENTIALS)).alias("_live")
    ).where(F.size("_live") > 0).dropDuplicates(["_id", "_hash"])
    text, start = F.col("text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    # Live spans of one text are disjoint or share their end; a later start inside the last span adds nothing.
    clean = F.aggregate(
        "_live", start,
        lambda done, s: F.when(s["start"] >= done["at"], F.struct(
            s["end"].alias("at"),
            F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)).alias("out"))
        ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = docs.join(live, F.col("doc_id").eqNullSafe(F.col("_id")) & (
        F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")), "left")
    joined = joined.withColumn("text", F.when(F.col("_live").isNotNull(), clean).otherwise(text))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(
            F.col("_live").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)
