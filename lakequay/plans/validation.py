"""CSV validation jobs. Failed checks are returned as rows; only storage errors raise."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import CsvRules, Lake
from lakequay.operators import notices, profile
from lakequay.operators.requests import build_conversion_requests, request_verdicts
from lakequay.plans import state
from lakequay.session import checkpoint
from lakequay.sources import csv_files, listing
from lakequay.sources.message_log import MessageLog
from lakequay.sources.snapshot import SCHEMAS


def check_nonempty(spark: SparkSession, source: str) -> DataFrame:
    """Return ``name``, ``row_count`` and ``passed`` for a CSV file or each one in a folder."""
    files_df = listing.list_csv_files(spark, source).select("name", "uri", "byte_count")
    return csv_files.profile_files(files_df).select(
        "name", "row_count", (F.col("row_count") > 0).alias("passed")
    )


def check_required_columns(
    spark: SparkSession, source: str, rules: CsvRules = CsvRules()
) -> DataFrame:
    """Return ``name``, ``passed`` and ``missing_columns`` for a CSV or each one in a folder."""
    headers_df = csv_files.peek_files(listing.list_csv_files(spark, source))
    return profile.with_layout(headers_df, rules).select(
        "name", F.col("missing_columns").isNull().alias("passed"), "missing_columns"
    )


def check_files(
    spark: SparkSession, source: str, rules: CsvRules = CsvRules()
) -> DataFrame:
    """Run the non-empty and required-column checks, reading only the start of each file.

    Returns ``name``, ``status`` and ``missing_columns``.
    """
    headers_df = checkpoint(csv_files.peek_files(listing.list_csv_files(spark, source)))
    status_df = profile.with_status(headers_df, rules, F.col("has_rows"))
    return status_df.select("name", "status", "missing_columns")


def validate_paths(spark: SparkSession, paths: Sequence[str], lake: Lake) -> DataFrame:
    """Validate a small list of raw files on demand and return the results."""
    now = datetime.now(UTC)
    requests = [(secrets.randbits(63), now, path) for path in paths]
    return validate_requests(
        spark.createDataFrame(requests, SCHEMAS["validation_requests"]), lake
    )


def validate_requests(requests: DataFrame, lake: Lake) -> DataFrame:
    """Process new validation requests and return their results.

    Each file is read once, even if it is requested multiple times. Every result is stored and
    published, and each request that passes validation is forwarded as a conversion request.
    """
    spark = requests.sparkSession
    verdicts = state.request_verdicts(spark, lake)

    def validate_new_requests() -> DataFrame:
        new_requests_df = verdicts.unseen(
            requests, ["request_id"], rising=["requested_at"]
        )
        files_df = listing.find_raw_files(
            new_requests_df.selectExpr("path_to_file AS path"), lake
        )
        status_df = profile.with_status(csv_files.profile_files(files_df), lake.rules)
        targets_df = listing.list_target_entries(spark, lake.curated_folder)
        return request_verdicts(new_requests_df, status_df, targets_df, lake)

    def publish_results(run_id: str, verdicts_df: DataFrame) -> None:
        messages_df = notices.validation_messages(
            verdicts_df, notices.VALIDATION_REQUEST, lake.topics
        )
        MessageLog(spark, lake, "validation").publish(
            messages_df, f"validation-{run_id}"
        )
        state.conversion_requests(spark, lake).add(
            build_conversion_requests(verdicts_df), run_id
        )

    return verdicts.read(verdicts.serve(validate_new_requests, publish_results))
