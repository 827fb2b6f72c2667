"""Reconcile a topic's records with the delivery log to check which reached the chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.functions import messages, times
from lakequay.operators.events import RECORD_KEY
from lakequay.operators.sequence import with_window_columns

_DELIVERED_STATUS = 200


def _decode_records(records: DataFrame, topic: str) -> DataFrame:
    text = messages.decode_text(F.col("record_value")).alias("text")
    return records.filter(F.col("topic") == topic).select(*RECORD_KEY, "sent_at", text)


def get_decodable_records(records: DataFrame, topic: str) -> DataFrame:
    """Return a topic's valid UTF-8 records with their decoded ``text``. Supports streaming."""
    return _decode_records(records, topic).filter(F.col("text").isNotNull())


def _with_attempts(
    records: DataFrame, delivery_log: DataFrame, topic: str
) -> DataFrame:
    """Deduplicate records and join their delivery attempt statistics (null if never attempted)."""
    attempts = delivery_log.filter(F.col("topic") == topic).distinct()
    is_delivered = F.col("http_status") == _DELIVERED_STATUS
    attempt_stats = attempts.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("attempt_count"),
        F.count_if(is_delivered).alias("delivery_count"),
        F.max("attempted_at").alias("last_attempted_at"),
        F.min(F.when(is_delivered, F.col("attempted_at"))).alias("delivered_at"),
    )
    return records.distinct().join(attempt_stats, list(RECORD_KEY), "left")


def find_undelivered(
    records: DataFrame, delivery_log: DataFrame, topic: str
) -> DataFrame:
    """Return a topic's decodable records that were never delivered."""
    status_df = _with_attempts(
        get_decodable_records(records, topic).drop("sent_at"), delivery_log, topic
    )
    return status_df.filter(F.col("delivered_at").isNull()).select(
        "partition_no",
        "record_offset",
        "text",
        F.when(F.col("attempt_count") > 0, "failed")
        .otherwise("never_tried")
        .alias("reason"),
        F.coalesce("attempt_count", F.lit(0)).alias("attempt_count"),
        "last_attempted_at",
    )


def daily_delivery_metrics(
    records: DataFrame, delivery_log: DataFrame, topic: str
) -> DataFrame:
    """Return attempted, delivered and redelivered record counts and latency per UTC send date."""
    status_df = _with_attempts(
        _decode_records(records, topic).drop("text"), delivery_log, topic
    )
    delay = times.micros_between(F.col("sent_at"), F.col("delivered_at"))
    # Use an exact decimal sum so the mean does not depend on task completion order.
    total_delay = F.sum(delay.cast("decimal(20, 0)")).cast("double")
    return status_df.groupBy(times.utc_day(F.col("sent_at")).alias("sent_day")).agg(
        F.count("*").alias("message_count"),
        F.count("attempt_count").alias("tried_count"),
        F.count(delay).alias("delivered_count"),
        F.count_if(F.col("delivery_count") > 1).alias("twice_count"),
        (F.try_divide(total_delay, F.count(delay)) / 1e6).alias("mean_delay_seconds"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def find_outages(records: DataFrame, delivery_log: DataFrame, topic: str) -> DataFrame:
    """Find runs of consecutive decodable records, in send order, with no delivery attempt.

    Records in a run share ``tried_before``, the running count of attempted records before them.
    """
    status_df = _with_attempts(
        get_decodable_records(records, topic).drop("text"), delivery_log, topic
    )
    order_cols = ["sent_at", "partition_no", "record_offset"]
    flagged = status_df.select(
        *order_cols, F.col("attempt_count").isNotNull().alias("tried")
    )
    with_totals = with_window_columns(
        flagged, [], order_cols, totals={"tried_before": F.col("tried").cast("int")}
    )
    unattempted = with_totals.filter(~F.col("tried"))
    return unattempted.groupBy("tried_before").agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("message_count"),
    )


def summarize_partition_offsets(
    records: DataFrame, delivery_log: DataFrame, topic: str
) -> DataFrame:
    """Count the records, missing offsets and undelivered records in each partition.

    A sender that resumes at ``resume_offset`` will not skip any undelivered decodable record.
    """
    decoded = _decode_records(records, topic).select(
        *RECORD_KEY, F.col("text").isNotNull().alias("readable")
    )
    offset = F.col("record_offset")
    is_pending = F.col("readable") & F.col("delivered_at").isNull()
    status_df = _with_attempts(decoded, delivery_log, topic)
    return status_df.groupBy("partition_no").agg(
        F.count("*").alias("record_count"),
        (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("missing_count"),
        F.count_if(is_pending).alias("undelivered_count"),
        F.coalesce(F.min(F.when(is_pending, offset)), F.max(offset) + 1).alias(
            "resume_offset"
        ),
    )
