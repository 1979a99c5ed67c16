"""Helpers for starting checkpointed streaming queries with a file or foreachBatch sink."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwright.functions.payloads import LOSSLESS_JSON_OPTIONS
from tickwright.session import SHUFFLE_PARTITIONS_KEY, scoped_settings, get_task_count

# For stateful queries that emit nothing when the watermark advances: state eviction can wait for
# the next batch with data, which avoids running a no-data micro-batch after each one.
SKIP_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# State grows with the feed, so default to RocksDB (off-heap, spills to disk) unless the session overrides it.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_STORE_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once semantics."""
    options = LOSSLESS_JSON_OPTIONS if file_format == "json" else {}
    writer = (
        df.writeStream.format(file_format)
        .options(path=path, **options)
        .partitionBy(*partition_by)
    )
    return _start_query(df, writer, checkpoint, every, settings)


def stream_to_batches(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and a unique batch name that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id:010d}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(df, writer, checkpoint, every, settings)


def _start_query(
    df: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None,
    settings: Mapping[str, str] | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = df.sparkSession
    state_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    # A query snapshots the session configuration at startup and uses it for its whole run.
    with scoped_settings(
        spark,
        {
            SHUFFLE_PARTITIONS_KEY: str(get_task_count(spark)),
            **state_conf,
            **(settings or {}),
        },
    ):
        return writer.option("checkpointLocation", checkpoint).start()
