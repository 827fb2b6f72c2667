"""Ingestion snapshots stored as Parquet tables of listings, file contents, requests and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakequay.sources.storage import without_globs

_RECORD_SCHEMA = "topic string, partition_no bigint, record_offset bigint"

SCHEMAS = {
    "inbox_files": "file_id bigint, path string, modified_at timestamp, arrived_at timestamp",
    "raw_files": "path string, file_id bigint, modified_at timestamp",
    "file_lines": "file_id bigint, line_no bigint, line string",
    "target_entries": (
        "path_suffix string, entry_type string, byte_count bigint, modified_at timestamp"
    ),
    "curated_rows": "dataset string, cells array<struct<name: string, value: string>>",
    "inbox_polls": "polled_at timestamp, path string, modified_at timestamp, byte_count bigint",
    "validation_requests": "request_id bigint, requested_at timestamp, path_to_file string",
    "conversion_requests": (
        "request_id bigint, requested_at timestamp, path_to_source_file string, "
        "path_to_target_file string, source_file string, target_file string, "
        "file_resave_status string"
    ),
    "topic_messages": f"{_RECORD_SCHEMA}, sent_at timestamp, record_key binary, record_value binary",
    "delivery_log": f"{_RECORD_SCHEMA}, attempted_at timestamp, http_status int",
}


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Project ``df`` onto the schema of ``table_name``. Expects all of the table's columns."""
    return df.to(StructType.fromDDL(SCHEMAS[table_name]))


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a snapshot table from ``folder``. The table may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        without_globs(table_path(folder, table_name))
    )


def stream_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a snapshot table as a stream. Uses a glob, as file streams reject single-file paths."""
    pattern = f"{without_globs(str(folder))}/{{{table_name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(pattern)
