"""Streaming sinks. Every sink recovers from a restart without losing or duplicating rows."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemalake.sources.folders import RollingFolder, glob_escaped
from hemalake.sources.stores import read_published

# Deduplication keeps state for every record, which is too large for the JVM heap. These defaults apply
# unless the session overrides them.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_conf_lock = threading.Lock()


def start_append_sink(
    stream_df: DataFrame, sink_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table, readable with `read_append_sink`.

    With a ``trigger_interval`` such as '5 minutes', the query keeps running. Without one, it processes all
    available data and stops, which suits scheduled jobs.
    """
    writer = stream_df.writeStream.format("parquet").option("path", f"{sink_dir}/rows")
    return _start_query(stream_df.sparkSession, writer, sink_dir, trigger_interval)


def read_append_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(glob_escaped(f"{sink_dir}/rows"))


def start_snapshot_sink(
    aggregated_df: DataFrame,
    sink_dir: str,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to a streaming aggregate and publish it on every update. See `read_snapshot_sink`."""
    snapshots = RollingFolder(aggregated_df.sparkSession, f"{sink_dir}/current")

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        with snapshots.publishing() as version_path:
            transform(batch_df).write.parquet(version_path)

    return _start_query(
        aggregated_df.sparkSession,
        aggregated_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot),
        sink_dir,
        trigger_interval,
    )


def read_snapshot_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_published(spark, f"{sink_dir}/current")


def start_foreach_batch(
    stream_df: DataFrame,
    sink_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        sink_dir,
        trigger_interval,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    sink_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(ROCKSDB_STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced and each has its own state store, so 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the config can be restored immediately afterwards.
    with _conf_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.option("checkpointLocation", f"{sink_dir}/progress").start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
