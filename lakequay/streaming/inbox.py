"""Watch an inbox and keep the lake zones up to date.

Spark's file stream source tracks files by path, so it would miss a re-upload with the same name. It
also skips old and empty files. Here, an arrival is keyed by path, modification time and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakequay.config import Inbox, Lake
from lakequay.functions import names
from lakequay.operators.joins import filter_by_batch_keys
from lakequay.plans.intake import ingest_inbox, ingest_uploads
from lakequay.plans.landing import Release
from lakequay.plans.reports import ingest_and_report
from lakequay.sources.ledger import Ledger
from lakequay.sources.listing import find_uploads
from lakequay.streaming.runner import for_each_batch

_ARRIVAL_KEY = ["path", "modified_at", "byte_count"]


def watch_inbox(
    spark: SparkSession,
    inbox: Inbox,
    lake: Lake,
    release: Release | None = None,
    every: str = "5 seconds",
    report_to: str | None = None,
) -> StreamingQuery:
    """Poll the inbox folder on each trigger and ingest files that have no receipt yet.

    If ``report_to`` is set, that recipient gets a report on each dataset as it is written.
    """

    def poll_inbox(_: DataFrame) -> None:
        if report_to is None:
            ingest_inbox(spark, inbox, lake, release)
        else:
            ingest_and_report(spark, inbox, lake, report_to, release)

    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_batch(ticks_df, poll_inbox, lake, "watch_inbox", every)


def ingest_arrivals(
    arrivals_df: DataFrame,
    inbox: Inbox,
    lake: Lake,
    release: Release | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest uploads from a stream of arrival events, without listing the inbox.

    ``arrivals_df`` has ``file_id``, ``path``, ``modified_at`` and ``arrived_at``. Events may be
    duplicated or out of order: each zone keeps the upload with the latest arrival time. An upload
    missing from the inbox is recorded as a failed copy.
    """

    def ingest_batch(batch_df: DataFrame) -> None:
        ingest_uploads(find_uploads(batch_df, inbox), lake, release)

    return for_each_batch(arrivals_df, ingest_batch, lake, "ingest_arrivals", every)


def _observation_ledger(spark: SparkSession, lake: Lake) -> Ledger:
    """Return the ledger of arrival observations.

    Each arrival has one ``announced`` row, plus a correction whenever a late poll backdates it.
    """
    schema = """path string, modified_at timestamp, byte_count bigint, first_seen_at timestamp,
        announced boolean"""
    return Ledger(spark, lake.state_folder("arrivals"), schema)


def _earliest_per_arrival(
    df: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    return df.groupBy(_ARRIVAL_KEY).agg(F.min(timestamp_col).alias(output_col))


def track_arrivals(
    polls_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the arrivals table from a stream of inbox listings."""
    pending_df = polls_df.filter(names.is_pending(F.col("path"))).dropna(
        subset=_ARRIVAL_KEY
    )

    def record_arrivals(batch_df: DataFrame) -> None:
        ledger = _observation_ledger(batch_df.sparkSession, lake)
        updates_df = _earliest_per_arrival(
            batch_df, "polled_at", "first_seen_at"
        ).withColumn("announced", F.lit(True))
        if (history_df := ledger.history()) is not None:
            existing_df = _earliest_per_arrival(
                filter_by_batch_keys(history_df, batch_df, _ARRIVAL_KEY),
                "first_seen_at",
                "known_since",
            )
            updates_df = (
                updates_df.join(existing_df, _ARRIVAL_KEY, "left")
                .withColumn("announced", F.col("known_since").isNull())
                .filter(
                    F.col("announced") | (F.col("first_seen_at") < F.col("known_since"))
                )
            )
        ledger.add(updates_df)

    return for_each_batch(pending_df, record_arrivals, lake, "track_arrivals", every)


def known_arrivals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return every recorded arrival with the time of the earliest poll that listed it."""
    return _earliest_per_arrival(
        _observation_ledger(spark, lake).read_history(),
        "first_seen_at",
        "first_seen_at",
    )


def stream_arrivals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return a deduplicated stream of tracked arrivals for :func:`ingest_arrivals`."""
    announced_df = _observation_ledger(spark, lake).stream().filter("announced")
    return announced_df.select(
        F.xxhash64(*_ARRIVAL_KEY).alias("file_id"),
        "path",
        "modified_at",
        F.col("first_seen_at").alias("arrived_at"),
    )
