"""Inputs shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakequay.config import Lake
from lakequay.operators import profile
from lakequay.operators.uploads import pending_uploads
from lakequay.session import scratch_folder
from lakequay.sources.snapshot import read_table

# The folders, rules and topics that the paths and records of a snapshot refer to.
LAKE = Lake()


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with the snapshot's folder layout under the shared folder."""
    return Lake(storage=scratch_folder(spark, "lake"))


def load_pending_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_uploads(read_table(spark, data_dir, "inbox_files"))


def load_uploads_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "file_lines")
    return profile.with_status(
        profile.profile_lines(load_pending_uploads(spark, data_dir), lines_df),
        LAKE.rules,
    )


def load_raw_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "file_lines")
    return profile.profile_lines(read_table(spark, data_dir, "raw_files"), lines_df)
