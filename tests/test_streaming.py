"""The watermarked streaming job and its batch plan agree, micro-batch by micro-batch."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from almacen.streaming.watermark import (order_events, read_status_by_day, run_status_by_day,
                                         status_by_day)

SCHEMA = ("order_id bigint, audit_timestamp string, estado_pedido string, landed_at timestamp")


def _landing(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 2, 0, 0)


# Made-up order versions for the test: one landing per day, with a version
# that lands days after its event time and one that is just in time.
ROWS = [
    (1, "2024-01-01 10:00:00", "en_proceso", _landing(2)),
    (2, "2024-01-01T11:00:00Z", "completado", _landing(2)),
    (3, "2024-01-05 09:00:00", "completado", _landing(6)),
    (4, "2024-01-02 23:59:59", None, _landing(6)),         # wm 12-30 11:00: kept
    (5, "2024-01-01 08:00:00", "cancelado", _landing(7)),   # wm 01-03 09:00, ends 01-02: dropped
    (6, "2024-01-02 08:00:00", "cancelado", _landing(7)),   # ends 01-03 00:00: dropped
    (7, "2024-01-03 08:00:00", "en_proceso", _landing(7)),  # ends 01-04 00:00: kept
    (None, "2024-01-04 08:00:00", "en_proceso", _landing(7)),
    (8, "not a time", "en_proceso", _landing(7)),
    (9, "2024-01-09 00:00:00", "completado", _landing(9)),
    (9, "2024-01-09 00:00:00", "completado", _landing(9)),
]


def test_stream_matches_batch_plan(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    base = tempfile.mkdtemp(prefix="status-")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    stream = (spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").parquet(incoming))
    dropped = 0
    for i, day in enumerate(sorted({r[3] for r in ROWS})):
        raw.where(F.col("landed_at") == F.lit(day)).write.parquet(f"{incoming}/landing{i}")
        dropped += run_status_by_day(spark, order_events(stream), f"{base}/result",
                                     f"{base}/checkpoint")
    # A restart with nothing new changes nothing.
    dropped += run_status_by_day(spark, order_events(stream), f"{base}/result", f"{base}/checkpoint")
    streamed = sorted(tuple(r) for r in read_status_by_day(spark, f"{base}/result").collect())
    counts, late = status_by_day(raw)
    planned = sorted(tuple(r) for r in counts.collect())
    assert streamed == planned
    assert late.first()["dropped_late"] == 2
    # The stream's own metric counts late rows where its state operators drop
    # them; it must see the late rows, though its tally is per operator.
    assert dropped >= 2
