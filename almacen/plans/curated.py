"""Silver layer: typed rows, rule counts, curation with quarantine.

Everything here is a pure DataFrame-to-DataFrame transformation, so the
batch jobs, the streaming merge and the reports all run the same plan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.casts import date_key
from almacen.operators.conform import conform, names_where
from almacen.operators.latest import latest_by_key
from almacen.operators.quality import failed_rules, violation_counts
from almacen.plans.model import CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed

RAW_PREFIX = "raw__"
LANDING_COLUMNS = ("source_file", "landed_at")


def typed(feed: Feed, raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row in the feed's fixed schema plus ``bad_columns``."""
    out = conform(raw, feed.fields, keep=keep)
    if feed is ORDERS:
        cols = feed.columns
        out = out.select(*cols, date_key(F.col("fecha_pedido")).alias("id_tiempo"),
                         "bad_columns", *keep)
    return out


def stored_columns(feed: Feed) -> list[str]:
    """Columns of the curated (stored) table of a feed."""
    return feed.columns + (["id_tiempo"] if feed is ORDERS else [])


def checked(feed: Feed, raw: DataFrame, curation_rules: bool = True) -> DataFrame:
    """Typed rows with the raw values kept and ``reasons`` for rejection.

    reasons lists every rule the converted row breaks, then
    ``conversion:<column>`` for every value that did not convert.
    """
    raw_cols = [c for c in raw.columns]
    src = raw.select(*raw_cols, *[F.col(c).alias(RAW_PREFIX + c) for c in raw_cols])
    t = typed(feed, src, keep=tuple(RAW_PREFIX + c for c in raw_cols))
    rules = list(feed.rules) + (list(feed.extra_rules) if curation_rules else [])
    conv = names_where({f"conversion:{f.name}": F.array_contains("bad_columns", f.name) for f in feed.fields})
    out = t.withColumn("reasons", F.concat(failed_rules(rules), conv))
    return _evaluated(out)


def _evaluated(rows: DataFrame) -> DataFrame:
    """``rows`` with every column evaluated once.

    A later filter cannot be pushed below a generator, so it reads the computed
    values instead of repeating every conversion inside the filter.
    """
    return rows.select(F.inline(F.array(F.struct(*[F.col(c) for c in rows.columns]))))


def accepted(feed: Feed, raw: DataFrame) -> DataFrame:
    """Rows that convert cleanly and pass every curation rule.

    These are the rows of ``checked`` without ``reasons``; the raw values are
    not carried along and no reason is put into words.
    """
    passes = reduce(and_, [r.passes() for r in (*feed.rules, *feed.extra_rules)], F.size("bad_columns") == 0)
    rows = typed(feed, raw).select(*stored_columns(feed), passes.alias("accepted"))
    return _evaluated(rows).where("accepted").drop("accepted")


def quarantine(feed: Feed, raw: DataFrame) -> DataFrame:
    """Rejected raw rows, with their raw values, landing file and reasons."""
    raw_cols = raw.columns
    rej = checked(feed, raw).where(F.size("reasons") > 0)
    return rej.select(*[F.col(RAW_PREFIX + c).alias(c) for c in raw_cols], "reasons")


def curate(feed: Feed, raw: DataFrame) -> DataFrame:
    """The stored table: latest accepted version of each key."""
    return latest_by_key(accepted(feed, raw), feed.key, "audit_timestamp")


def rule_counts(feed: Feed, raw: DataFrame) -> DataFrame:
    """Violations per silver rule over every raw row, repeats counted."""
    return violation_counts(typed(feed, raw), feed.rules)


def feed(name: str) -> Feed:
    return FEEDS[name]


__all__ = ["CUSTOMERS", "PRODUCTS", "ORDERS", "ORDER_ITEMS", "typed", "checked", "accepted",
           "quarantine", "curate", "rule_counts", "stored_columns"]
