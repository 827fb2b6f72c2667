"""Queries on status messages and their delivery to the user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakequay.operators import delivery, events
from lakequay.operators.quantiles import compute_quantiles
from lakequay.plans.outbox import requeue_undelivered
from lakequay.queries.inputs import LAKE, create_scratch_lake
from lakequay.sources.snapshot import read_table, stream_table
from lakequay.streaming import alerts
from lakequay.streaming import messages as consumers

RECIPIENT = "chat-1"


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's processing runs and the stage each run reached."""
    return events.file_runs(read_table(spark, data_dir, "topic_messages"))


def lost_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were reported to users as stored but are missing from the raw zone."""
    records = read_table(spark, data_dir, "topic_messages")
    return events.find_lost_uploads(
        records, read_table(spark, data_dir, "raw_files"), LAKE
    )


def turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of the latency from landing to completed conversion."""
    latencies_df = events.conversion_latencies(
        read_table(spark, data_dir, "topic_messages")
    )
    return compute_quantiles(
        latencies_df, "converted_day", ["turnaround_ms"], "conversion_count"
    )


def intake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's landed files that completed ingestion or dropped out at each stage."""
    return events.daily_funnel(status_history(spark, data_dir))


def _load_delivery_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, data_dir, "topic_messages")
    return records, read_table(spark, data_dir, "delivery_log")


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency and counts of attempted, delivered and redelivered user messages."""
    return delivery.daily_delivery_metrics(
        *_load_delivery_logs(spark, data_dir), LAKE.topics.user
    )


def relay_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relay outage periods and the number of user messages lost in each."""
    return delivery.find_outages(
        *_load_delivery_logs(spark, data_dir), LAKE.topics.user
    )


def relay_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery progress and resume offset for each partition of the user topic."""
    return delivery.summarize_partition_offsets(
        *_load_delivery_logs(spark, data_dir), LAKE.topics.user
    )


def relay_catch_up(
    spark: SparkSession, data_dir: str, recipient: str = RECIPIENT
) -> DataFrame:
    """Requeue and return the undelivered user messages."""
    return requeue_undelivered(
        *_load_delivery_logs(spark, data_dir), create_scratch_lake(spark), recipient
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into the archive of classified events, and return the archive."""
    lake = create_scratch_lake(spark)
    records = stream_table(spark, data_dir, "topic_messages")
    topics = [lake.topics.user, lake.topics.admin]
    consumers.archive_events(records, lake, topics).awaitTermination()
    return consumers.event_archive(spark, lake).read()


def latest_file_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a table of each file's latest status, and return it."""
    lake = create_scratch_lake(spark)
    records = stream_table(spark, data_dir, "topic_messages")
    consumers.track_statuses(records, lake).awaitTermination()
    return consumers.file_statuses(spark, lake).read()


def outcome_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message stream into counts per hour, topic and code, and return them."""
    lake = create_scratch_lake(spark)
    records = stream_table(spark, data_dir, "topic_messages")
    consumers.count_outcomes(records, lake).awaitTermination()
    return consumers.outcome_counts(spark, lake).read()


def stalled_conversions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages, and return an alert for each validated file not converted in time."""
    lake = create_scratch_lake(spark)
    records = stream_table(spark, data_dir, "topic_messages")
    alerts.track_waits(records, lake).awaitTermination()
    return alerts.stalled_conversions(spark, lake)
