"""Alerts for files that passed validation but were not reported as converted in time.

Each ``validated`` record starts a conversion wait. A stream-stream join would need a watermark and
drop late records, which must still resolve a wait and clear its alert. Instead, the relevant events
are stored in a table, and each micro-batch recomputes the waits that its records may affect.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakequay.config import Lake
from lakequay.functions.messages import OUTCOME_CODES
from lakequay.operators.events import RECORD_KEY, conversion_waits, file_events
from lakequay.operators.joins import lowest, filter_by_batch_keys, salt_from_columns
from lakequay.sources.ledger import KeyedTable, Ledger
from lakequay.streaming.runner import for_each_batch

DEADLINE = timedelta(minutes=15)

_RECORD_SCHEMA = (
    "topic string, partition_no bigint, record_offset bigint, file_name string"
)


def _wait_event_ledger(spark: SparkSession, lake: Lake) -> Ledger:
    schema = f"{_RECORD_SCHEMA}, sent_at timestamp, seq int, code string"
    return Ledger(spark, lake.state_folder("wait_events"), schema, sort_by=["sent_at"])


def _waits_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    schema = f"""{_RECORD_SCHEMA}, validated_at timestamp, due_at timestamp, converted boolean,
        failure_reported boolean"""
    return KeyedTable(spark, lake.state_folder("conversion_waits"), schema, RECORD_KEY)


def _recompute_affected_waits(
    batch_df: DataFrame, history_df: DataFrame, deadline: timedelta
) -> DataFrame:
    """Recompute the waits a batch may have started or resolved, from all events since they began."""
    recent_df = history_df.filter(
        F.col("sent_at") >= lowest(batch_df, "sent_at") - F.lit(deadline)
    )
    return conversion_waits(
        filter_by_batch_keys(
            recent_df, batch_df, ["file_name"], salt_from_columns(*RECORD_KEY)
        ),
        deadline,
    )


def track_waits(
    records_df: DataFrame,
    lake: Lake,
    deadline: timedelta = DEADLINE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the conversion waits table that :func:`stalled_conversions` reads."""

    def upsert_waits(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        event_ledger = _wait_event_ledger(spark, lake)
        waits_table = _waits_table(spark, lake)
        event_ledger.add(event_ledger.unseen(batch_df, RECORD_KEY, rising=["sent_at"]))
        if waits_table.is_empty():
            waits_df = conversion_waits(event_ledger.read_history(), deadline)
        else:
            waits_df = _recompute_affected_waits(
                batch_df, event_ledger.read_history(), deadline
            )
        waits_table.upsert(
            waits_df.withColumn("due_at", F.col("validated_at") + F.lit(deadline))
        )

    events_df = file_events(records_df).filter(
        F.col("code").isin("validated", *OUTCOME_CODES)
    )
    return for_each_batch(events_df, upsert_waits, lake, "track_waits", every)


def stalled_conversions(
    spark: SparkSession, lake: Lake, now: datetime | None = None
) -> DataFrame:
    """Return the waits that timed out before ``now`` without a conversion.

    If ``now`` is omitted, the input is assumed complete and every open wait counts as overdue.
    """
    unconverted_df = _waits_table(spark, lake).read().filter(~F.col("converted"))
    overdue_df = (
        unconverted_df if now is None else unconverted_df.filter(F.col("due_at") < now)
    )
    return overdue_df.drop("due_at", "converted")
