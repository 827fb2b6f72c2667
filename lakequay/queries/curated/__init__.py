"""Queries on the contents of the curated datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakequay.operators import curated
from lakequay.plans import typed_copies
from lakequay.plans.reports import send_reports
from lakequay.queries.inputs import create_scratch_lake
from lakequay.sources import datasets
from lakequay.sources.snapshot import read_table


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each dataset, overwrite it with the same rows and count values read back per column."""
    curated_df = read_table(spark, data_dir, "curated_rows")
    folder = create_scratch_lake(spark).curated_folder
    datasets.write_datasets(curated_df, folder)
    datasets.write_datasets(curated_df, folder)
    return curated.column_completeness(
        datasets.read_datasets(datasets.list_datasets(spark, folder))
    )


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usage and completeness of each column name across datasets."""
    return curated.column_catalog(read_table(spark, data_dir, "curated_rows"))


def column_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per dataset and column, to detect channels stuck at one value."""
    return curated.estimate_distinct_counts(read_table(spark, data_dir, "curated_rows"))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each string column and count the values that would fail the cast."""
    return curated.infer_column_types(read_table(spark, data_dir, "curated_rows"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and speed range of each dataset."""
    return curated.dataset_summary(read_table(spark, data_dir, "curated_rows"))


def prescribed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report template for each dataset, store the reports and send them to the user."""
    return send_reports(
        read_table(spark, data_dir, "curated_rows"), create_scratch_lake(spark)
    )


def typed_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed copy of each dataset and read back all values, including quarantined ones."""
    folder = create_scratch_lake(spark).curated_folder
    typed_copies.write_typed_copies(read_table(spark, data_dir, "curated_rows"), folder)
    return typed_copies.read_stored_values(spark, folder)
