"""Per-file events, statuses and metrics derived from the message log.

A broker may deliver a record more than once; rows with the same ``RECORD_KEY`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.functions import messages, names, times
from lakequay.operators.columns import with_computed_once
from lakequay.operators.sequence import with_window_columns

RECORD_KEY = ("topic", "partition_no", "record_offset")
MESSAGE_ORDER = ("sent_at", "seq", *RECORD_KEY)
# End states of a run, determined by the code of its last message.
_FUNNEL_END_STATES = (
    ("unchecked_count", ["landed"]),
    ("rejected_count", ["not_found", "empty", "invalid"]),
    ("unconverted_count", ["validated"]),
    ("failed_count", ["conversion_failed"]),
    ("converted_count", messages.CONVERTED_CODES),
)


def classify_records(records: DataFrame) -> DataFrame:
    """Parse records into ``text``, ``code``, ``seq`` and ``file_name``. Supports streaming."""
    text = F.col("text")
    body = F.col("said")
    code = F.col("code")
    decoded = records.select(
        *RECORD_KEY,
        "sent_at",
        messages.decode_text(F.col("record_value")).alias("text"),
    ).withColumn("said", messages.message_body(text))
    return with_computed_once(decoded, "code", messages.message_code(body)).select(
        *RECORD_KEY,
        "sent_at",
        text,
        code,
        messages.message_seq(code).alias("seq"),
        messages.message_file(text, body, code).alias("file_name"),
    )


def file_events(records: DataFrame) -> DataFrame:
    """Return records that reference a file, without their text. Does not deduplicate."""
    file_records = classify_records(records).filter(F.col("file_name").isNotNull())
    return file_records.select("file_name", *MESSAGE_ORDER, "code")


def file_runs(records: DataFrame) -> DataFrame:
    """Sessionize file events into runs starting at each ``landed`` event, with their last status."""
    events = file_events(records).filter(F.col("code") != "renamed").distinct()
    starts_run = (F.col("code") == "landed").cast("int")
    numbered = with_window_columns(
        events, ["file_name"], MESSAGE_ORDER, totals={"run_no": starts_run}
    )
    runs = numbered.filter(F.col("run_no") > 0).groupBy("file_name", "run_no")
    return runs.agg(
        F.min("sent_at").alias("landed_at"),
        F.max_by("code", F.struct(*MESSAGE_ORDER)).alias("last_code"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("message_count"),
    )


def daily_funnel(runs: DataFrame) -> DataFrame:
    """Count :func:`file_runs` per UTC landing day, in total and by end state."""
    state_counts = (
        F.count_if(F.col("last_code").isin(*codes)).alias(name)
        for name, codes in _FUNNEL_END_STATES
    )
    landed_day = times.utc_day(F.col("landed_at")).alias("landed_day")
    return runs.groupBy(landed_day).agg(F.count("*").alias("run_count"), *state_counts)


def find_lost_uploads(
    records: DataFrame, raw_files: DataFrame, lake: Lake
) -> DataFrame:
    """Find files that were reported as landed but are missing from the raw zone."""
    landed_events = file_events(records).filter(F.col("code") == "landed").distinct()
    landed_files = landed_events.groupBy("file_name").agg(
        F.count("*").alias("landed_count"), F.max("sent_at").alias("last_landed_at")
    )
    return landed_files.join(
        raw_files,
        names.join_path(lake.raw, F.col("file_name")) == F.col("path"),
        "left_anti",
    )


def conversion_latencies(records: DataFrame) -> DataFrame:
    """Return each conversion's UTC day and latency in milliseconds since its file last landed."""
    is_landed = F.col("code") == "landed"
    is_converted = F.col("code").isin(*messages.CONVERTED_CODES)
    windowed = with_window_columns(
        file_events(records).filter(is_landed | is_converted).distinct(),
        keys=["file_name"],
        order=MESSAGE_ORDER,
        previous={"landed_at": F.when(is_landed, F.col("sent_at"))},
    )
    latency_micros = times.micros_between(F.col("landed_at"), F.col("sent_at"))
    return windowed.filter(is_converted & F.col("landed_at").isNotNull()).select(
        times.utc_day(F.col("sent_at")).alias("converted_day"),
        F.floor(latency_micros / 1000).alias("turnaround_ms"),
    )


def conversion_waits(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Flag whether a conversion or failure followed each ``validated`` event within ``timeout``.

    Expects deduplicated file events. Only the file's next conversion and next failure matter, so
    no self-join is needed.
    """
    code, sent_at = F.col("code"), F.col("sent_at")
    windowed = with_window_columns(
        events,
        keys=["file_name"],
        order=MESSAGE_ORDER,
        following={
            "converted": F.when(code.isin(*messages.CONVERTED_CODES), sent_at),
            "failure_reported": F.when(code == "conversion_failed", sent_at),
        },
    )
    timeout_micros = timeout // timedelta(microseconds=1)
    on_time_flags = (
        (times.micros_between(sent_at, F.col(name)) <= timeout_micros)
        .eqNullSafe(True)
        .alias(name)
        for name in ("converted", "failure_reported")
    )
    return windowed.filter(code == "validated").select(
        *RECORD_KEY, "file_name", sent_at.alias("validated_at"), *on_time_flags
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from grouped.aggregate([]).to_batches()


def _deduplicate_records(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``RECORD_KEY``.

    Streaming drops duplicates only after the shuffle, so each Arrow batch is deduplicated first
    to reduce shuffle volume.
    """
    if events.isStreaming:
        events = events.mapInArrow(_deduplicate_batches, events.schema.toNullable())
    return events.dropDuplicates(list(RECORD_KEY))


def latest_status(records: DataFrame) -> DataFrame:
    """Return the latest message and the message count for each file. Supports streaming."""
    events = _deduplicate_records(file_events(records))
    per_file = events.groupBy("file_name").agg(
        F.max(F.struct(*MESSAGE_ORDER, "code")).alias("last"),
        F.count("*").alias("message_count"),
    )
    return per_file.select("file_name", "last.code", "last.sent_at", "message_count")


def hourly_outcomes(records: DataFrame) -> DataFrame:
    """Count distinct records per UTC hour, topic and code. Supports streaming."""
    hour_start = times.utc_hour(F.col("sent_at")).alias("hour_start")
    events = _deduplicate_records(
        classify_records(records).select(*RECORD_KEY, hour_start, "code")
    )
    return events.groupBy("hour_start", "topic", "code").agg(
        F.count("*").alias("message_count")
    )
