"""Consumers of the message stream: the relay, the archive and two continuously updated tables."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakequay.config import Lake
from lakequay.operators import delivery, events
from lakequay.operators.events import RECORD_KEY
from lakequay.plans.outbox import enqueue
from lakequay.sources.ledger import KeyedTable, Ledger
from lakequay.sources.message_log import MessageLog, to_kafka
from lakequay.streaming.runner import for_each_batch, start


def relay_messages(
    records_df: DataFrame, lake: Lake, recipient: str, every: str | None = None
) -> StreamingQuery:
    """Enqueue each decodable record from the user topic once in the outbox for ``recipient``."""

    def enqueue_batch(batch_df: DataFrame) -> None:
        enqueue(batch_df, lake, recipient, F.lit(1))

    messages_df = delivery.get_decodable_records(records_df, lake.topics.user).drop(
        "sent_at"
    )
    return for_each_batch(
        messages_df, enqueue_batch, lake, f"relay-{quote(recipient, safe='')}", every
    )


def event_archive(spark: SparkSession, lake: Lake) -> Ledger:
    """Return the archive of deduplicated, decoded and classified records."""
    schema = """topic string, partition_no bigint, record_offset bigint, sent_at timestamp,
        text string, code string, file_name string"""
    return Ledger(
        spark, lake.state_folder("event_archive"), schema, sort_by=["sent_at"]
    )


def archive_events(
    records_df: DataFrame, lake: Lake, topics: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Append records from ``topics`` to the archive, deduplicating against its existing rows."""

    def archive_batch(batch_df: DataFrame) -> None:
        archive = event_archive(batch_df.sparkSession, lake)
        archive.add(archive.unseen(batch_df, RECORD_KEY, rising=["sent_at"]))

    classified_df = events.classify_records(
        records_df.filter(F.col("topic").isin(*topics))
    )
    return for_each_batch(classified_df, archive_batch, lake, "archive_events", every)


def file_statuses(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table holding each file's latest status."""
    schema = "file_name string, code string, sent_at timestamp, message_count bigint"
    return KeyedTable(spark, lake.state_folder("file_statuses"), schema, ["file_name"])


def track_statuses(
    records_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`file_statuses`. Late records are counted but never overwrite newer ones."""
    table = file_statuses(records_df.sparkSession, lake)
    statuses_df = events.latest_status(records_df)
    return for_each_batch(statuses_df, table.upsert, lake, "track_statuses", every)


def outcome_counts(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table of record counts per hour, topic and code."""
    schema = "hour_start timestamp, topic string, code string, message_count bigint"
    key_cols = ["hour_start", "topic", "code"]
    return KeyedTable(spark, lake.state_folder("outcome_counts"), schema, key_cols)


def count_outcomes(
    records_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain :func:`outcome_counts`, including the current hour and late records."""
    table = outcome_counts(records_df.sparkSession, lake)
    counts_df = events.hourly_outcomes(records_df)
    return for_each_batch(counts_df, table.upsert, lake, "count_outcomes", every)


def forward_to_kafka(
    spark: SparkSession, lake: Lake, bootstrap_servers: str, every: str | None = None
) -> StreamingQuery:
    """Forward the message log to Kafka, at least once. Requires Spark's Kafka connector."""

    def configure_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        )

    return start(
        to_kafka(MessageLog(spark, lake).stream()),
        configure_sink,
        lake,
        "forward_to_kafka",
        every,
    )
