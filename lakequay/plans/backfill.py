"""Backfill missing or stale datasets from the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.functions.messages import CONVERTED_CODES
from lakequay.operators import notices, profile
from lakequay.operators.zones import find_files_to_convert
from lakequay.plans import state
from lakequay.plans.conversion import convert_to_datasets
from lakequay.session import checkpoint
from lakequay.sources import csv_files, listing
from lakequay.sources.message_log import MessageLog


def backfill_raw_zone(spark: SparkSession, lake: Lake) -> DataFrame:
    """Validate and convert raw files whose dataset is missing or stale. No other file is opened.

    A rejected file remains a candidate, but the user is notified only once. Returns ``path``,
    ``reason``, ``status``, ``converted`` and the ``row_count`` written for each candidate file.
    """
    results_log = state.backfill_verdicts(spark, lake)
    is_converted = F.col("outcome").isin(*CONVERTED_CODES).eqNullSafe(True)

    def validate_files() -> DataFrame:
        targets = listing.list_target_entries(spark, lake.curated_folder)
        candidates = find_files_to_convert(listing.list_raw_files(spark, lake), targets)
        files_with_status = profile.with_status(
            csv_files.profile_files(candidates), lake.rules
        )
        return files_with_status.withColumn(
            "outcome", profile.outcome(F.col("reason") == "stale")
        )

    def convert_and_notify(run_id: str, results: DataFrame) -> None:
        # Files replaced since validation are deferred to the next run.
        unchanged = checkpoint(listing.unchanged_files(results))
        convert_to_datasets(
            unchanged.filter(is_converted), lake.curated_folder, lake.rules.separator
        )
        # Notify on every conversion, but only once per file version for a rejection.
        files_to_report = unchanged.withColumn(
            "file_id", F.xxhash64("path", "stored_at", F.when(is_converted, run_id))
        )
        messages = notices.validation_messages(
            files_to_report, notices.RAW_FILE, lake.topics
        ).union(
            notices.outcome_messages(files_to_report, notices.RAW_FILE, lake.topics)
        )
        MessageLog(spark, lake, "backfill").publish(messages)

    return results_log.read(
        results_log.serve(validate_files, convert_and_notify)
    ).select(
        "path",
        "reason",
        "status",
        is_converted.alias("converted"),
        F.when(is_converted, F.col("row_count")).otherwise(0).alias("row_count"),
    )
