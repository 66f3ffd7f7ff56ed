"""Streaming removal of repeated records, keeping each record's first arrival.

Each micro-batch is reduced to one row per distinct record (NULL equals
NULL), keeping the earliest ``(arrival time, source)``; the reduction is a
grouped aggregate, so a record repeated many times collapses on each
executor before the shuffle.  Records already stored by earlier batches are
removed with a NULL-safe anti join against the stored table, and the
survivors are written as the batch's own partition, so a batch replayed
after a crash overwrites its output instead of duplicating it.  The stored
table is the dedup state: it survives restarts with the stream checkpoint.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.sources import files


def first_arrivals(batch: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    first = F.min(F.struct(*[F.col(c) for c in arrival])).alias("__first")
    return (batch.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in arrival]))


def dedup_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int,
                keys: Sequence[str], arrival: Sequence[str]) -> None:
    fresh = first_arrivals(batch, keys, arrival)
    done = [d for d in files.list_dirs(spark, target) if d.startswith("batch_id=")]
    earlier = [d for d in done if int(d.split("=", 1)[1]) < batch_id]
    if earlier:
        seen = spark.read.schema(fresh.schema).parquet(*[f"{target}/{d}" for d in earlier])
        # Find the batch's records among those already stored: the batch is
        # the small side (broadcast by adaptive execution), so the stored
        # records are scanned once without a shuffle.
        batch_keys = fresh.select(*keys)
        cond = reduce(lambda a, b: a & b, [seen[k].eqNullSafe(batch_keys[k]) for k in keys])
        known = seen.select(*keys).join(batch_keys, cond, "left_semi")
        back = reduce(lambda a, b: a & b, [fresh[k].eqNullSafe(known[k]) for k in keys])
        fresh = fresh.join(known, back, "left_anti")
    fresh.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


def dedup_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                 keys: Sequence[str], arrival: Sequence[str] = ("landed_at", "source_file")) -> None:
    """Append first arrivals of records new in ``stream`` to ``target`` (availableNow)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        dedup_batch(spark, batch, target, batch_id, keys, arrival)

    query = (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_deduplicated(spark: SparkSession, target: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(target).select(*[f.name for f in schema.fields])
