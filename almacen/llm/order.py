"""Order and numbering over whole tables without gathering them in one task.

``with_neighbours`` cuts a table into blocks of rows that follow one another
in key order and lends each block the rows just outside it, so a task can
compare every row with the row before or after it.  ``numbered`` numbers the
rows of each group without gaps, whatever share of the table one group holds.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, PLACE = "_block", "_place"
BEFORE, OWN, AFTER = 0, 1, 2


def partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_neighbours(df: DataFrame, key: str, wrap: bool = False,
                    blocks: int | None = None) -> DataFrame:
    """Add ``_block`` and ``_place`` and lend each block its two outer neighbours.

    ``key`` is an orderable column without nulls.  Rows with ``_place`` OWN
    belong to the block; the row before it has BEFORE and the row after it
    AFTER.  With ``wrap`` the last row of the table comes before the first one
    and the first after the last.  The result is dealt out by block; sort it by
    block, place and key within the partitions.  Cut keys are those of ``blocks`` rows with the
    smallest hashes, so they are the same in every run, and both they and the
    rows to lend number at most a few for each block.
    """
    count = blocks or 8 * partitions(df)
    keys = df.select(key)
    chosen = keys.distinct().orderBy(F.xxhash64(key), key).limit(count).collect()
    cuts = sorted(row[0] for row in chosen)[1:]

    @F.pandas_udf("int")
    def block_of(values: pd.Series) -> pd.Series:
        if cuts and not isinstance(cuts[0], str):
            return pd.Series(np.searchsorted(np.array(cuts), values.to_numpy(), side="right"))
        return pd.Series([bisect.bisect_right(cuts, v) for v in values], dtype="int32")

    placed = df.withColumn(BLOCK, block_of(F.col(key)))
    ends = sorted(tuple(row) for row in keys.withColumn(BLOCK, block_of(F.col(key))).groupBy(BLOCK)
                  .agg(F.min(key), F.max(key)).collect())
    lent = []
    for i, (block, _, _) in enumerate(ends):
        if i or wrap:
            lent.append((ends[i - 1][2], block, BEFORE))
        if i + 1 < len(ends) or wrap:
            lent.append((ends[(i + 1) % len(ends)][1], block, AFTER))
    own = F.struct(F.col(BLOCK).alias("b"), F.lit(OWN).alias("p"))
    if lent:
        kind = df.schema[key].dataType.simpleString()
        extra = df.sparkSession.createDataFrame(lent, f"k {kind}, b int, p int").groupBy("k").agg(
            F.collect_list(F.struct("b", "p")).alias("_lent"))
        placed = placed.join(F.broadcast(extra), F.col(key) == F.col("k"), "left").drop("k")
        places = F.concat(F.array(own), F.coalesce("_lent", F.array().cast("array<struct<b:int,p:int>>")))
        placed = placed.withColumn("_at", F.explode(places)).drop("_lent")
    else:
        placed = placed.withColumn("_at", own)
    placed = placed.withColumn(BLOCK, F.col("_at.b")).withColumn(PLACE, F.col("_at.p")).drop("_at")
    return placed.repartition(partitions(df), BLOCK)


def numbered(df: DataFrame, group: str, by: list[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    Each group is dealt into pieces by a hash of ``by``; rows are numbered
    inside a piece and moved up by the rows of the group's earlier pieces, so
    no task holds a whole group.  ``df`` is read twice: store it first if it
    is costly to make.
    """
    pieces = partitions(df)
    cut = df.withColumn("_cut", F.pmod(F.xxhash64(*by), F.lit(pieces)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy(group, "_cut").count()
              .select(F.col(group).alias("_g"), F.col("_cut").alias("_c"),
                      F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(group, "_cut").orderBy(*by)
    return (cut.withColumn("_n", F.row_number().over(inside) - 1)
            .join(before, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_cut") == F.col("_c")))
            .withColumn(name, (F.col("_n") + F.col("_before")).cast("long"))
            .drop("_cut", "_n", "_g", "_c", "_before"))
