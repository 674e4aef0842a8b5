"""Shared streaming utilities for query startup and deduplication."""

import threading
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State is never evicted, so store it on disk and checkpoint changelogs instead of snapshots.
# Row count tracking is disabled because it adds a read for every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_location: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, using the RocksDB state store unless the session overrides it.

    A query copies the session config at startup, so the defaults applied here are unset afterwards.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Stateful shuffles are never coalesced, and the default 200 state stores are excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_location)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows across all micro-batches of a stream.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the row's state.
    Rows are first deduplicated within each Arrow batch to reduce shuffle volume.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
