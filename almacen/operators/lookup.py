"""Dimension lookups: left joins that keep every fact row.

A side is broadcast only when its size is bounded by construction (the
caller passes ``bounded_rows``, e.g. a calendar whose size follows from its
date range) and below ``max_broadcast_rows``.  Other sides are left to the
planner: adaptive execution measures the shuffled side at run time and
switches to a broadcast join only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise the join stays a
sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def left_lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
                bounded_rows: int | None = None) -> DataFrame:
    right = dim
    if bounded_rows is not None and bounded_rows <= MAX_BROADCAST_ROWS:
        right = F.broadcast(dim)
    return left.join(right, left[left_key] == right[dim_key], "left")
