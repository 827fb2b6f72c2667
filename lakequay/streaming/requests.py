"""Process streams of validation and conversion requests using the batch jobs.

Those jobs track processed requests in their own tables, so the streaming queries are stateless.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakequay.config import Lake
from lakequay.operators.joins import filter_by_batch_keys, salt_from_columns
from lakequay.operators.requests import REQUEST_ORDER
from lakequay.plans import state
from lakequay.plans.conversion import convert_requests
from lakequay.plans.validation import validate_requests
from lakequay.sources.ledger import KeyedTable
from lakequay.streaming.runner import for_each_batch


def path_validation_results(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the table holding the latest validation result for each requested path."""
    schema = """path_to_file string, status string, missing_columns string, request_count bigint,
        last_request_id bigint"""
    return KeyedTable(
        spark, lake.state_folder("path_verdicts"), schema, ["path_to_file"]
    )


def _latest_result_per_path(results_df: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*REQUEST_ORDER, "status", "missing_columns")).alias("last")
    per_path_df = results_df.groupBy("path_to_file").agg(
        latest, F.count("*").alias("request_count")
    )
    return per_path_df.select(
        "path_to_file",
        "last.status",
        "last.missing_columns",
        "request_count",
        F.col("last.request_id").alias("last_request_id"),
    )


def serve_validations(
    requests_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Process each validation request once and upsert the latest result for each requested path."""

    def validate_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        validate_requests(batch_df, lake)
        table = path_validation_results(spark, lake)
        results_df = state.request_verdicts(spark, lake).read_history()
        results_df = results_df.dropna(subset=["path_to_file"])
        if not table.is_empty():
            results_df = filter_by_batch_keys(
                results_df, batch_df, ["path_to_file"], salt_from_columns("request_id")
            )
        table.upsert(_latest_result_per_path(results_df))

    return for_each_batch(requests_df, validate_batch, lake, "serve_validations", every)


def serve_conversions(
    requests_df: DataFrame,
    lake: Lake,
    output: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Process each conversion request once. A late request never overwrites a newer one's output."""
    convert_batch = partial(convert_requests, lake=lake, output=output)
    return for_each_batch(requests_df, convert_batch, lake, "serve_conversions", every)
