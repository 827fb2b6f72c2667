"""Profiling and data quality queries for the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.operators import diagnostics, profile, zones
from lakequay.operators.quantiles import compute_quantiles
from lakequay.queries.inputs import LAKE, load_raw_profiles
from lakequay.sources.snapshot import read_table


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's header, column names, row count and size."""
    files_df = profile.with_header_columns(
        load_raw_profiles(spark, data_dir), LAKE.rules.separator
    )
    return files_df.select(
        "path",
        "header",
        F.when(F.col("header").isNotNull(), F.array_join("columns", "|")).alias(
            "column_names"
        ),
        F.size("columns").alias("column_count"),
        "row_count",
        "byte_count",
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw file's columns to their normalized Parquet names."""
    return diagnostics.column_mapping(load_raw_profiles(spark, data_dir), LAKE.rules)


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone's distinct headers and whether validation and conversion accept each."""
    return diagnostics.header_layouts(load_raw_profiles(spark, data_dir), LAKE.rules)


def column_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that break conversion because their normalized names are empty or collide."""
    return diagnostics.find_column_collisions(
        load_raw_profiles(spark, data_dir), LAKE.rules
    )


def malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in valid files that conversion would silently pad, truncate or keep as bad data."""
    lines_df = read_table(spark, data_dir, "file_lines")
    return diagnostics.malformed_rows(
        load_raw_profiles(spark, data_dir), lines_df, LAKE.rules
    )


def recording_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated timestamps, out-of-order timestamps and gaps in each validated recording."""
    lines_df = read_table(spark, data_dir, "file_lines")
    return diagnostics.summarize_timestamp_deltas(
        load_raw_profiles(spark, data_dir), lines_df, LAKE.rules
    )


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each missing required column in each invalid file, so its export can be fixed."""
    return diagnostics.rejection_causes(load_raw_profiles(spark, data_dir), LAKE.rules)


def required_columns_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the accepted files and rows that requiring it would reject."""
    return diagnostics.requirement_impact(
        load_raw_profiles(spark, data_dir), LAKE.rules
    )


def file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file size and row count quantiles per validation status, for capacity planning."""
    status_df = profile.with_status(load_raw_profiles(spark, data_dir), LAKE.rules)
    return compute_quantiles(
        status_df, "status", ["byte_count", "row_count"], "file_count"
    )


def reconcile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unconverted files, stale datasets and orphaned datasets."""
    return zones.reconcile(
        read_table(spark, data_dir, "raw_files"),
        read_table(spark, data_dir, "target_entries"),
    )


def audit_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored dataset has exactly the columns and rows of its raw file."""
    return zones.audit(
        load_raw_profiles(spark, data_dir),
        read_table(spark, data_dir, "file_lines"),
        read_table(spark, data_dir, "curated_rows"),
        LAKE.rules,
    )
