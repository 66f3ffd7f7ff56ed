"""Version histories: one version per key and time, periods and changes."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.operators.latest import latest_by_key


def versions(df: DataFrame, key: str, sequence: str) -> DataFrame:
    """One row per (key, non-NULL sequence): ties go to the greater row."""
    return latest_by_key(df.where(F.col(sequence).isNotNull()), [key, sequence], None)


def validity_periods(df: DataFrame, key: str, sequence: str,
                     attributes: Sequence[str]) -> DataFrame:
    """Type 2 periods: a version opens a period only when an attribute changed.

    Attributes compare NULL-safely.  ``valid_to`` is the next period's
    ``valid_from`` (NULL for the current one).
    """
    v = versions(df.select(key, sequence, *attributes), key, sequence)
    w = Window.partitionBy(key).orderBy(sequence)
    attrs = F.struct(*[F.col(a) for a in attributes])
    prev = F.lag(attrs).over(w)
    opens = v.withColumn("__opens", prev.isNull() | ~prev.eqNullSafe(attrs)).where("__opens")
    periods = opens.withColumn("valid_to", F.lead(sequence).over(w))
    return periods.select(key, *attributes, F.col(sequence).alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))
