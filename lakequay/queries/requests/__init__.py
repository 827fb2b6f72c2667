"""Queries on the validation and conversion request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakequay.operators import notices, profile, requests
from lakequay.queries.inputs import LAKE, load_raw_profiles, create_scratch_lake
from lakequay.sources.snapshot import read_table


def check_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validation requests without a path, which need admin attention."""
    return requests.find_requests_without_path(
        read_table(spark, data_dir, "validation_requests")
    )


def check_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths requested for validation that are missing from the raw zone."""
    return requests.find_missing_paths(
        read_table(spark, data_dir, "validation_requests"),
        read_table(spark, data_dir, "raw_files"),
    )


def double_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validation requests duplicated within a minute, a sign of overlapping runs."""
    return requests.find_double_triggers(
        read_table(spark, data_dir, "validation_requests")
    )


def conversion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each conversion request to its preceding validation request, if any."""
    return requests.build_conversion_lineage(
        read_table(spark, data_dir, "conversion_requests"),
        read_table(spark, data_dir, "validation_requests"),
    )


def contested_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversion targets shared by different files, where each overwrites the previous one."""
    return requests.find_conflicting_targets(
        read_table(spark, data_dir, "conversion_requests")
    )
