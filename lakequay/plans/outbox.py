"""The outbox: user messages queued for a chat sender, which runs outside Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.operators.delivery import find_undelivered
from lakequay.plans import state
from lakequay.session import checkpoint

_POSITION_COLUMNS = ["partition_no", "record_offset"]


def enqueue(records: DataFrame, lake: Lake, recipient: str, attempt_no: Column) -> None:
    """Enqueue records for ``recipient``, skipping delivery attempts that are already queued."""
    outbox = state.outbox(records.sparkSession, lake)
    entries_df = records.withColumns(
        {"recipient": F.lit(recipient), "try_no": attempt_no.cast("int")}
    )
    outbox.add(
        outbox.unseen(
            entries_df,
            [*_POSITION_COLUMNS, "recipient", "try_no"],
            rising=_POSITION_COLUMNS,
        )
    )


def requeue_undelivered(
    records: DataFrame, delivery_log: DataFrame, lake: Lake, recipient: str
) -> DataFrame:
    """Requeue undelivered user messages and return them with the ``reason``.

    Idempotent: a message is queued once per failed attempt, so a rerun adds nothing until another
    delivery attempt fails.
    """
    undelivered_df = checkpoint(
        find_undelivered(records, delivery_log, lake.topics.user)
    )
    enqueue(undelivered_df, lake, recipient, F.col("attempt_count") + 1)
    return undelivered_df
