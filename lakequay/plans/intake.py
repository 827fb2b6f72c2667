"""End-to-end ingestion in one application: land, validate, convert and report every upload.

Each step processes the whole batch, but the result is equivalent to processing uploads
sequentially. Validation results are persisted before any dataset is written, so a resumed run
does not mistake its own writes for earlier versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakequay.config import Inbox, Lake
from lakequay.operators import notices, profile
from lakequay.operators.sequence import last_per_key
from lakequay.operators.uploads import ARRIVAL_ORDER, with_outcomes
from lakequay.plans import landing, state
from lakequay.plans.conversion import convert_to_datasets
from lakequay.session import checkpoint
from lakequay.sources import datasets, listing
from lakequay.sources.message_log import MessageLog


def ingest_uploads(
    uploads: DataFrame,
    lake: Lake,
    release: landing.Release | None = None,
    log: MessageLog | None = None,
    listed: Inbox | None = None,
    then: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Ingest the uploads that have not been processed yet. See :func:`ingest_inbox`.

    ``listed`` is the source inbox if ``uploads`` is its listing. The ``then`` callback receives
    each run ID and the uploads that run wrote, and is called again if it is interrupted.
    """
    spark = uploads.sparkSession
    verdicts = state.upload_verdicts(spark, lake)
    log = log or MessageLog(spark, lake, "intake")

    def validate(landed_df: DataFrame) -> DataFrame:
        copies_df = landed_df.withColumn("uri", landing.copy_uri(spark, lake))
        status_df = profile.with_status(copies_df, lake.rules)
        # Checkpoint because with_outcomes uses these rows twice and would re-read every header.
        return with_outcomes(
            checkpoint(status_df.drop("header", "columns", "curated_columns")),
            listing.list_target_entries(spark, lake.curated_folder),
            verdicts.history(),
        )

    def convert(verdicts_df: DataFrame) -> None:
        convert_to_datasets(
            verdicts_df.filter("written"), lake.curated_folder, lake.rules.separator
        )

    def validate_and_convert(run_id: str, landed_df: DataFrame) -> None:
        verdicts_df = verdicts.once(run_id, lambda: validate(landed_df))
        log.publish(
            notices.validation_messages(verdicts_df, notices.UPLOAD, lake.topics),
            f"verdict-{run_id}",
        )
        verdicts.step(run_id, "converted", lambda: convert(verdicts_df))
        log.publish(
            notices.outcome_messages(verdicts_df, notices.UPLOAD, lake.topics),
            f"outcome-{run_id}",
        )
        if then is not None:
            then(run_id, verdicts_df.filter("written"))

    run_ids = landing.land_uploads(
        uploads, lake, validate_and_convert, log, release, listed
    )
    return verdicts.read(run_ids).select(
        "file_id", "raw_name", "status", "row_count", "missing_columns", "outcome"
    )


def ingest_inbox(
    spark: SparkSession,
    inbox: Inbox,
    lake: Lake,
    release: landing.Release | None = None,
    log: MessageLog | None = None,
) -> DataFrame:
    """Resume any interrupted run, then ingest the inbox's pending uploads.

    An invalid file does not block the others: it replaces its raw copy but leaves its dataset
    unchanged. Returns ``file_id``, ``raw_name``, ``status``, ``row_count``, ``missing_columns`` and
    ``outcome`` for the uploads processed by this call.
    """
    return ingest_uploads(listing.list_uploads(spark, inbox), lake, release, log, inbox)


def current_datasets(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each ingested ``dataset`` with its current source ``file_id`` and its ``uri``."""
    written_df = state.upload_verdicts(spark, lake).read_history().filter("written")
    latest_df = last_per_key(
        written_df.select("dataset", *ARRIVAL_ORDER), ["dataset"], ARRIVAL_ORDER
    )
    uri = datasets.dataset_uri(spark, lake.curated_folder)
    return latest_df.select("dataset", "file_id", uri.alias("uri"))
