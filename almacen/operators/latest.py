"""Keep the latest version of each key (type 1 slowly changing data).

The winner per key has the greatest sequence value; a NULL sequence ranks
below any value; ties go to the row greater in the remaining columns,
compared in schema order, each descending with NULLs last.  This is exactly
the maximum of ``struct(sequence, rest...)`` under Spark's struct ordering
(NULL sorts lowest), so the merge is one aggregate: every executor reduces
its own rows per key before the shuffle (partial aggregation), which keeps a
hot key from flooding a single task, and the result does not depend on the
order or batching in which versions arrive.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str] | str, sequence: str | None) -> DataFrame:
    """One row per ``keys``: the greatest ``sequence``, ties broken by the rest.

    With ``sequence=None`` the remaining columns alone decide.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c != sequence]
    order = ([F.col(sequence).alias("__seq")] if sequence else []) + [F.col(c) for c in rest]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("__w"))
    seq = [F.col("__w.__seq").alias(sequence)] if sequence else []
    return best.select(*[F.col(k) for k in keys], *seq,
                       *[F.col(f"__w.{c}").alias(c) for c in rest]).select(*cols)


def merge_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str] | str,
                 sequence: str | None) -> DataFrame:
    """``latest_by_key(current ∪ changes)`` without re-aggregating untouched keys.

    The changes are reduced to one row per key first; stored rows whose key
    the changes do not touch pass through an anti join unchanged, and only
    touched keys are re-aggregated.  The changes' key set is usually small,
    so adaptive execution broadcasts it and the stored table is read once,
    without being shuffled; a large change set falls back to shuffle joins.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fresh = latest_by_key(changes, keys, sequence)
    touched = fresh.select(*keys)
    untouched = current.join(touched, keys, "left_anti")
    contested = current.join(touched, keys, "left_semi").unionByName(fresh)
    return untouched.unionByName(latest_by_key(contested, keys, sequence))


def compare_latest(current: DataFrame, changes: DataFrame, key: str, sequence: str) -> DataFrame:
    """What merging ``changes`` into ``current`` does to each key of ``changes``.

    Both have one row per key.  ``change`` is ``inserted`` if the key is new,
    ``updated`` if any column of its stored row will differ, or ``unchanged``.
    Stored rows of other keys are neither shuffled nor compared.
    """
    row = F.struct(sequence, *[c for c in changes.columns if c not in (key, sequence)]).alias("row")
    stored = current.join(changes.select(key), key, "left_semi").select(key, row, F.lit(True).alias("stored"))
    both = stored.unionByName(changes.select(key, row, F.lit(False).alias("stored")))
    found = both.groupBy(key).agg(F.max("row").alias("after"), F.max(F.when(F.col("stored"), F.col("row"))).alias("before"))
    return found.select(key, F.when(F.col("before").isNull(), "inserted")
                        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged")
                        .otherwise("updated").alias("change"))
