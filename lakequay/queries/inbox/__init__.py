"""Queries on pending inbox uploads and how they will be ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.operators import notices, suggest, uploads
from lakequay.queries import inputs
from lakequay.queries.inputs import LAKE
from lakequay.session import checkpoint
from lakequay.sources.snapshot import read_table, stream_table
from lakequay.streaming.inbox import known_arrivals, track_arrivals


def oldest_files(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the ``k`` pending uploads with the earliest modification time."""
    return uploads.oldest_uploads(read_table(spark, data_dir, "inbox_files"), k)


def clean_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending path with its normalized file name and upload count."""
    uploads_by_path = inputs.load_pending_uploads(spark, data_dir).groupBy(
        "path", "raw_name", "renamed"
    )
    return uploads_by_path.agg(F.count("*").alias("upload_count"))


def plan_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending upload's queue position, normalized name and destination."""
    return uploads.plan_upload_paths(inputs.load_pending_uploads(spark, data_dir), LAKE)


def detect_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which pending uploads match an existing entry in the target folder."""
    targets_df = read_table(spark, data_dir, "target_entries")
    return uploads.detect_overwrites(
        inputs.load_pending_uploads(spark, data_dir), targets_df
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differently named uploads that normalize to one name and would overwrite each other."""
    return uploads.find_name_collisions(inputs.load_pending_uploads(spark, data_dir))


def ignored_inbox_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that will never be ingested, with the reason."""
    return uploads.ignored_entries(read_table(spark, data_dir, "inbox_files"))


def inbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending file count, byte count and next file at each inbox poll."""
    return uploads.compute_backlog(read_table(spark, data_dir, "inbox_polls"))


def growing_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls that listed a file still being written, to help choose a quiet period."""
    return uploads.find_growing_files(read_table(spark, data_dir, "inbox_polls"))


def daily_intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploaded files, renames, rows and bytes by day and validation status."""
    return uploads.daily_summary(inputs.load_uploads_with_status(spark, data_dir))


def status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message that ingesting the pending uploads would send (dry run)."""
    status_df = inputs.load_uploads_with_status(spark, data_dir).drop(
        "header", "columns", "curated_columns"
    )
    status_df = checkpoint(status_df)
    targets_df = read_table(spark, data_dir, "target_entries")
    outcomes_df = uploads.with_outcomes(
        status_df, targets_df, order=uploads.OLDEST_FIRST
    )
    messages_df = (
        notices.landing_messages(status_df, LAKE.topics)
        .union(notices.validation_messages(status_df, notices.UPLOAD, LAKE.topics))
        .union(notices.outcome_messages(outcomes_df, notices.UPLOAD, LAKE.topics))
    )
    return messages_df.select(
        F.col("subject_id").alias("file_id"), "seq", "topic", "code", "text"
    )


def suggest_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the time and speed columns of each upload from values alone."""
    return suggest.suggest_columns(
        read_table(spark, data_dir, "raw_files"),
        inputs.load_pending_uploads(spark, data_dir),
        read_table(spark, data_dir, "file_lines"),
        LAKE.rules,
    )


def watch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox polls into a table of arrivals, including re-uploads."""
    lake = inputs.create_scratch_lake(spark)
    track_arrivals(
        stream_table(spark, data_dir, "inbox_polls"), lake
    ).awaitTermination()
    return known_arrivals(spark, lake)
