"""Exactly-once streaming sinks for Parquet files and `Store` tables."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.sources import files
from earshot.sources.scratch import short_lived
from earshot.sources.store import Store

BatchWriter = Callable[[Store, DataFrame, Mapping[str, Any]], None]

_CHECKPOINT = "_checkpoint"
# Folders that a running stream wrote and later replaced are kept this many batches for readers.
GRACE_BATCHES = 16

# State is never evicted, so keep it on disk in RocksDB instead of Spark's default on-heap store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """A job's trigger interval and maximum number of files per micro-batch.

    Without an `interval`, such as ``"1 minute"``, the job processes all available files and stops.
    """

    interval: str | None = None
    max_files: int = 10_000


def start_file_sink(
    df: DataFrame, folder: str, trigger: TriggerConfig, *partition_by: str
) -> StreamingQuery:
    """Append `df` to the Parquet table in `folder` with Spark's file sink."""
    writer = (
        _build_writer(df, folder, trigger)
        .format("parquet")
        .partitionBy(list(partition_by))
    )
    return _start(writer.option("path", str(folder)), df.sparkSession)


def start_store_sink(
    df: DataFrame, folder: str, trigger: TriggerConfig, write_batch: BatchWriter
) -> StreamingQuery:
    """Pass each micro-batch to `write_batch(store, batch_df, commit_properties)`.

    The callback must commit at most once, passing `commit_properties` as the commit's properties.
    This stores the batch ID atomically with the data, so a batch replayed after a restart is
    skipped. The stream deletes folders it wrote and later replaced, so they do not accumulate.
    """
    spark = df.sparkSession
    has_batches = "batch_id" in Store(spark, folder).properties
    if has_batches and not files.exists(spark, files.join_path(folder, _CHECKPOINT)):
        raise FileNotFoundError(f"{folder} holds batches but has lost its checkpoint")

    last_used_batch: dict[str, int] = {}

    def remove_stale_folders(store: Store, batch_id: int) -> None:
        in_use = store.used_folders() & {*last_used_batch, *store.written_folders}
        last_used_batch.update(dict.fromkeys(in_use, batch_id))
        for path in [
            path
            for path, last_id in last_used_batch.items()
            if batch_id - last_id > GRACE_BATCHES
        ]:
            files.remove_run_folder(spark, path)
            del last_used_batch[path]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, folder)
        if batch_id > store.properties.get("batch_id", -1):
            with short_lived(spark):
                write_batch(store, batch_df, {"batch_id": batch_id})
            remove_stale_folders(store, batch_id)
        else:
            # A replayed batch must still be computed for Spark's state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()

    return _start(_build_writer(df, folder, trigger).foreachBatch(process_batch), spark)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _build_writer(
    df: DataFrame, folder: str, trigger: TriggerConfig
) -> DataStreamWriter:
    writer = df.writeStream.option(
        "checkpointLocation", files.join_path(folder, _CHECKPOINT)
    )
    if trigger.interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger.interval)


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with `_STATE_SETTINGS` as defaults, then restore the session config."""
    with _start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
