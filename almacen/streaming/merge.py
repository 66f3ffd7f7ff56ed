"""Type 1 merge of newly landed raw rows into a stored (silver) table.

A checkpointed stream over the raw table hands each micro-batch of new rows
to ``foreachBatch``, which

1. casts the rows to the feed's fixed schema and checks the rules;
2. in ``fail`` mode raises, naming every failing rule with its count,
   before anything is written, so the stored table stays unchanged and the
   batch stays uncommitted; in ``quarantine`` mode writes rejected rows with
   their reasons to the quarantine table (one folder per batch, overwritten
   if the batch is replayed);
3. reduces accepted rows to the latest version of each key (``latest_by_key``)
   and merges them into the stored table, which is not rewritten.

The merge is idempotent (taking a maximum twice changes nothing), so a batch
replayed after a crash between the write and the checkpoint commit gives
the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.operators.latest import compare_latest, latest_by_key
from almacen.operators.quality import enforce
from almacen.plans import curated
from almacen.plans.model import Feed
from almacen.sources import files
from almacen.sources.keyed import KeyedStore
from almacen.sources.tables import TableStore

SILVER_PROPERTIES = {"quality": "silver"}


def merge_batch(feed: Feed, batch: DataFrame, store: KeyedStore, name: str,
                mode: str = "quarantine", quarantine: TableStore | None = None,
                batch_id: int = 0, compared: bool = False) -> None:
    """Check, route and merge one batch of raw rows into ``store.name``.

    The batch is typed and checked once and kept (memory, then disk) while
    the rule counts, the quarantine, the change log and the merge read it.
    With ``compared`` the table ``<name>_log`` also tells which keys the batch
    inserts, updates or leaves as they are.  That log is written before the
    merge and only once, so a replayed batch does not change it.
    """
    if mode == "fail":
        rows = curated.typed(feed, batch)
    else:
        # Raw values are stored for rejected rows only; the merge needs no others.
        rows = curated.checked(feed, batch)
        rejected = F.size("reasons") > 0
        rows = rows.select(*curated.stored_columns(feed), "reasons",
                           *[F.when(rejected, F.col(curated.RAW_PREFIX + c)).alias(curated.RAW_PREFIX + c) for c in batch.columns])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if mode == "fail":
            conversions = {f"conversion:{f.name}": F.array_contains("bad_columns", f.name)
                           for f in feed.fields}
            enforce(rows, feed.rules, f"{store.schema}.{name}", extra=conversions)
            accepted = rows.select(*curated.stored_columns(feed))
        else:
            if quarantine is not None:
                aside = rows.where(rejected).select(
                    *[F.col(curated.RAW_PREFIX + c).alias(c) for c in batch.columns], "reasons")
                quarantine.append_folder(aside, f"{name}_quarantine", f"batch_id={batch_id}")
            accepted = rows.where(F.size("reasons") == 0).select(*curated.stored_columns(feed))
        # The keys this batch touched: a change log for incremental consumers.
        store.append_folder(accepted.select(feed.key).where(F.col(feed.key).isNotNull()).distinct(),
                            f"{name}_changes", f"batch_id={batch_id}")
        latest = latest_by_key(accepted, feed.key, "audit_timestamp")
        if compared:
            stored = store.read(name) if store.exists(name) else latest.limit(0)
            store.append_once(compare_latest(stored, latest, feed.key, "audit_timestamp"), f"{name}_log", f"batch={batch_id}")
        store.merge(latest, name, feed.key, "audit_timestamp",
                    comment=feed.comment, properties=SILVER_PROPERTIES)
    finally:
        rows.unpersist()


def merge_stream(spark: SparkSession, stream: DataFrame, feed: Feed, store: KeyedStore,
                 name: str, checkpoint: str, mode: str = "quarantine",
                 quarantine: TableStore | None = None) -> None:
    """Run the merge over everything new in ``stream`` (an availableNow trigger)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(feed, batch, store, name, mode, quarantine, batch_id)

    query = (stream.writeStream.foreachBatch(run)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def raw_file_stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """Stream over ``<folder>/<table>.parquet``, a folder of part files or one file."""
    path = f"{folder}/{table}.parquet"
    if files.is_dir(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", f"{table}.parquet")
            .parquet(folder))
