"""What was in force on a day, from entries that each replace the one before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_entry_in_force(df: DataFrame, key: str, day: str, entries: DataFrame, entry_key: str, began: str,
                        columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the entry of ``key`` that began last by the end of ``day``.

    They are NULL where the key or the day is, or where nothing had begun yet.
    No row is added or lost.  Entries are looked up once for each distinct key
    and day, so neither a key with many rows nor one with many entries is
    joined row by entry; the looked-up days of a key number at most its days.
    """
    found, when = F.struct(*columns), F.col(began)
    last_of_day = (entries.where(F.col(entry_key).isNotNull() & when.isNotNull())
                   .groupBy(F.col(entry_key).alias("_key"), when.cast("date").alias("_day"))
                   .agg(F.max_by(found, when).alias("_entry")))
    asked = df.select(F.col(key).alias("_key"), F.col(day).alias("_day")).where("_key IS NOT NULL AND _day IS NOT NULL").distinct()
    so_far = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = (last_of_day.join(asked.withColumn("_asked", F.lit(True)), ["_key", "_day"], "full")
                .withColumn("_entry", F.last("_entry", ignorenulls=True).over(so_far))
                .where("_asked AND _entry IS NOT NULL").drop("_asked"))
    return (df.join(in_force, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left")
            .select(*df.columns, *[F.col(f"_entry.{c}").alias(c) for c in columns]))
