"""Start streaming queries with checkpoints in the lake's state folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakequay.config import Lake
from lakequay.session import SHUFFLE_PARTITIONS, preferring, task_count
from lakequay.sources.storage import qualify_path

# Late records are always accepted, so state cannot expire. Keep it on disk in RocksDB and
# checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start or resume the query ``name``. The session's own state settings take precedence."""
    spark = stream_df.sparkSession
    checkpoint = qualify_path(spark, lake.state_folder(f"checkpoints/{name}"))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        configure_sink(stream_df.writeStream)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with preferring(
        spark, _STATE_SETTINGS | {SHUFFLE_PARTITIONS: str(task_count(spark))}
    ):
        return writer.start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``handler``, which must be idempotent."""

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(
            lambda batch_df, _: handler(batch_df)
        )

    return start(stream_df, configure_sink, lake, name, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
