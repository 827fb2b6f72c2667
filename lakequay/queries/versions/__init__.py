"""Queries on how pending uploads affect the files and datasets they replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.operators import profile, versions
from lakequay.plans.history import record_versions
from lakequay.queries.inputs import (
    LAKE,
    load_uploads_with_status,
    create_scratch_lake,
    load_pending_uploads,
)
from lakequay.sources.snapshot import read_table


def unchanged_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish unchanged re-uploads from actual updates."""
    return versions.classify_upload_changes(
        load_pending_uploads(spark, data_dir),
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "file_lines"),
        LAKE,
    )


def overwrite_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each pending overwrite would keep, add and remove."""
    return versions.row_diff(
        load_uploads_with_status(spark, data_dir),
        read_table(spark, data_dir, "file_lines"),
        read_table(spark, data_dir, "curated_rows"),
        LAKE.rules,
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that each re-upload adds to or drops from its dataset."""
    curated_df = read_table(spark, data_dir, "curated_rows")
    return versions.detect_schema_drift(
        load_uploads_with_status(spark, data_dir), curated_df
    )


def stale_after_bad_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that will keep serving stale rows because their latest upload is rejected."""
    targets_df = read_table(spark, data_dir, "target_entries")
    return versions.find_stale_datasets(
        load_uploads_with_status(spark, data_dir), targets_df
    )


def dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each dataset's version history: source upload and validity period."""
    convertible_df = load_uploads_with_status(spark, data_dir).filter(
        profile.is_convertible()
    )
    return record_versions(convertible_df, create_scratch_lake(spark))


def expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files and datasets replaced more than 72 hours before the latest arrival."""
    arrivals_df = read_table(spark, data_dir, "inbox_files")
    (last_arrival_micros,) = arrivals_df.agg(F.max(F.unix_micros("arrived_at"))).first()
    replaced_df = versions.replaced_versions(
        load_uploads_with_status(spark, data_dir),
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "target_entries"),
        LAKE,
    )
    return versions.filter_expired_versions(
        replaced_df, F.timestamp_micros(F.lit(last_arrival_micros).cast("long"))
    )
