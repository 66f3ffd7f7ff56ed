"""Event-time counts of order versions per UTC day and status, with a watermark.

Two plans with one meaning:

* :func:`run_status_by_day` is the Structured Streaming job: a 2-day event
  time watermark, 1-day tumbling windows, state checkpointed with the
  stream, and the number of rows dropped as too late read from the stream's
  progress reports.  It emits each window's count as it changes (update
  mode) into a result table, so the table is complete at the end of the
  stream, and drops rows whose window ended at or before the watermark.
* :func:`status_by_day` computes the same result as one batch plan when each
  landing time is one micro-batch: the watermark in force for a landing is
  the greatest event time of all earlier landings minus the delay.  The
  per-landing maxima form a table with one row per landing (bounded by the
  landing calendar, not by the data), which is broadcast to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.functions.casts import to_int, to_utc_timestamp_text, utc_day
from almacen.sources import files

DAY_MICROS = 86_400_000_000


def order_events(raw: DataFrame) -> DataFrame:
    """Order versions with a key and a version time that converts."""
    dtypes = dict((f.name, f.dataType) for f in raw.schema.fields)
    ev = raw.select(to_int(F.col("order_id"), dtypes["order_id"]).alias("order_id"),
                    to_utc_timestamp_text(F.col("audit_timestamp"), dtypes["audit_timestamp"])
                    .alias("event_time"), "estado_pedido", "landed_at")
    return ev.where(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())


def _window_end_micros(ts) -> F.Column:
    return (F.floor(F.unix_micros(ts) / DAY_MICROS) + 1) * DAY_MICROS


def status_by_day(raw: DataFrame, delay_days: int = 2) -> tuple[DataFrame, DataFrame]:
    """(counts per day and status, rows dropped as late) for landing-ordered batches."""
    ev = order_events(raw)
    per_landing = ev.groupBy("landed_at").agg(F.max("event_time").alias("mx"))
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_landing.select(
        "landed_at",
        (F.unix_micros(F.max("mx").over(earlier)) - delay_days * DAY_MICROS).alias("wm"))
    tagged = ev.join(marks, "landed_at").withColumn(
        "late", F.col("wm").isNotNull() & (_window_end_micros(F.col("event_time")) <= F.col("wm")))
    kept = tagged.where(~F.col("late"))
    counts = kept.groupBy(utc_day(F.col("event_time")).alias("event_day"), "estado_pedido").agg(
        F.count(F.lit(1)).alias("versions"))
    dropped = tagged.agg(F.count_if("late").alias("dropped_late"))
    return counts, dropped


def status_by_day_stream(events: DataFrame, delay: str = "2 days") -> DataFrame:
    """The streaming aggregate: counts per 1-day window and status."""
    return (events.withWatermark("event_time", delay)
            .groupBy(F.window("event_time", "1 day"), "estado_pedido")
            .agg(F.count(F.lit(1)).alias("versions")))


def _snapshots(spark: SparkSession, result: str) -> list[int]:
    return sorted(int(d.split("=", 1)[1]) for d in files.list_dirs(spark, result)
                  if d.startswith("v="))


def read_status_by_day(spark: SparkSession, result: str) -> DataFrame:
    """The latest snapshot of the result table."""
    return spark.read.parquet(f"{result}/v={_snapshots(spark, result)[-1]:08d}")


def run_status_by_day(spark: SparkSession, events: DataFrame, result: str, checkpoint: str,
                      delay: str = "2 days") -> int:
    """Run the stream over everything new; returns rows dropped as late in this run.

    ``result`` keeps one snapshot per micro-batch (``v=<batch>``): the previous
    snapshot with this batch's updated windows replacing their counts.  A
    replayed batch rewrites its own snapshot from the one before it.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(utc_day(F.col("window.start")).alias("event_day"), "estado_pedido",
                            "versions")
        earlier = [v for v in _snapshots(spark, result) if v < batch_id]
        if earlier:
            current = spark.read.parquet(f"{result}/v={earlier[-1]:08d}")
            cond = ((current["event_day"] == rows["event_day"]) &
                    current["estado_pedido"].eqNullSafe(rows["estado_pedido"]))
            rows = current.join(rows.select("event_day", "estado_pedido"), cond,
                                "left_anti").unionByName(rows)
        rows.write.mode("overwrite").parquet(f"{result}/v={batch_id:08d}")

    query = (status_by_day_stream(events, delay).writeStream.outputMode("update")
             .foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    per_batch: dict[int, int] = {}
    for progress in query.recentProgress:
        n = sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators or [])
        per_batch[progress.batchId] = max(per_batch.get(progress.batchId, 0), n)
    return sum(per_batch.values())
