"""Helpers for running streaming queries.

Each job stores its checkpoints and tables under one `state_dir` and resumes from it. If `every` is
omitted, the job processes all available data and returns; with a trigger interval such as '1 minute'
it runs until stopped.

No stream uses a watermark, because rows can arrive months late and must still be counted. Streaming
state therefore holds only keys, and is stored in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotledger.session import PARTITIONS_SETTING, shuffle_partitions

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, applying default state settings only where the session has not set its own."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = {**STATE_SETTINGS, PARTITIONS_SETTING: str(shuffle_partitions(spark))}
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with _session_settings(spark, missing_settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    state_dir: str,
    every: str | None = None,
) -> None:
    """Call `handler` with each micro-batch and its ID. After a restart, the last batch may be replayed unchanged."""

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but joins within the batch need it for skewed keys.
        with _session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_aqe)
    start(
        stream.sparkSession, writer, f"{state_dir}/checkpoint", every
    ).awaitTermination()
