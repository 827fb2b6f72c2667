"""Snapshot a live ingestion pipeline as the input tables for ``lakequay.queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import Inbox, Lake
from lakequay.functions import names
from lakequay.plans import state
from lakequay.session import checkpoint
from lakequay.sources import csv_files, datasets, listing, snapshot
from lakequay.sources.message_log import MessageLog


def live_tables(spark: SparkSession, inbox: Inbox, lake: Lake) -> dict[str, DataFrame]:
    """Return the snapshot tables by name, backed by the live folders. Content is read lazily.

    The inbox is polled once, and each subfolder appears as a single entry with a trailing slash.
    """
    inbox_poll = listing.inbox_entries(spark, inbox).selectExpr(
        "*",
        "if(is_file, name, name || '/') AS path",
        "stored_at AS modified_at",
        "now() AS arrived_at",
        "now() AS polled_at",
    )
    inbox_poll = checkpoint(inbox_poll)
    raw_files = listing.list_raw_files(spark, lake).withColumn(
        "file_id", F.xxhash64("path")
    )
    file_columns = ["file_id", "uri", "byte_count"]
    pending_files = inbox_poll.filter(names.is_pending(F.col("path"))).select(
        file_columns
    )
    tables = {
        "inbox_files": inbox_poll,
        "inbox_polls": inbox_poll,
        "raw_files": raw_files,
        "file_lines": csv_files.read_lines(
            pending_files.union(raw_files.select(file_columns))
        ),
        "target_entries": listing.list_target_entries(spark, lake.curated_folder),
        "curated_rows": datasets.read_datasets(
            datasets.list_datasets(spark, lake.curated_folder)
        ),
        "validation_requests": state.validation_requests(spark, lake).read(),
        "conversion_requests": state.conversion_requests(spark, lake).read(),
        "topic_messages": MessageLog(spark, lake).read(),
        "delivery_log": state.delivery_log(spark, lake).read(),
    }
    return {name: snapshot.conform_to_schema(df, name) for name, df in tables.items()}


def take_snapshot(spark: SparkSession, inbox: Inbox, lake: Lake, folder: str) -> None:
    """Write the :func:`live_tables` to ``folder``. An existing snapshot is never overwritten."""
    for name, df in live_tables(spark, inbox, lake).items():
        df.write.parquet(snapshot.table_path(folder, name))
