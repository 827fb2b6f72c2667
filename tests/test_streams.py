"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays.

All messages and uploads are synthetic.
"""

from __future__ import annotations

import random
import time
from pathlib import Path

import pytest
from lakequay.plans import conversion, intake, outbox
from lakequay.sources.snapshot import SCHEMAS, read_table
from lakequay.streaming import alerts, messages
from lakequay.streaming import inbox as arrivals
from tests import awkward
from tests.files import timestamp_at, write_file, make_recording_csv, rows, read_speeds


class FileStreamSource:
    """An append-only Parquet table, read as a stream with one file per micro-batch."""

    def __init__(self, spark, folder: Path, table: str):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(self.folder))

    def add(self, *new_rows: tuple) -> None:
        file_index = len(list(self.folder.iterdir()))
        awkward.write_table(
            self.folder / f"{file_index}.parquet", self.table, list(new_rows)
        )


def delete_last_commit(lake) -> None:
    """Simulate a crash between processing and committing a micro-batch, forcing a replay."""
    (commits_dir,) = Path(lake.state_folder("checkpoints")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def make_kafka_record(offset: int, minute: float, text: str) -> tuple:
    return "user", 0, offset, timestamp_at(minute), None, text.encode()


def test_repeated_records_are_deduplicated_before_shuffle(spark, lake, tmp_path):
    source = FileStreamSource(spark, tmp_path, "topic_messages")
    source.add(
        *[make_kafka_record(0, 0, "a: not found")] * 50_000,
        make_kafka_record(1, 1, "a: no data rows"),
    )
    query = messages.track_statuses(source.stream, lake)
    query.awaitTermination()
    statuses_df = messages.file_statuses(spark, lake).read()
    assert rows(statuses_df, "code", "message_count") == [("empty", 2)]
    metrics = {
        op.operatorName: op.customMetrics for op in query.lastProgress.stateOperators
    }
    assert metrics["dedupe"]["numDroppedDuplicateRows"] < 50


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_conversion(
    spark, lake, tmp_path
):
    def get_alerts(now=None):
        return rows(
            alerts.stalled_conversions(spark, lake, now),
            "file_name",
            "failure_reported",
        )

    source = FileStreamSource(spark, tmp_path, "topic_messages")
    source.add(
        *(
            make_kafka_record(offset, 0, f"{name}: passed validation")
            for offset, name in enumerate("abc")
        )
    )
    alerts.track_waits(source.stream, lake).awaitTermination()
    assert get_alerts(now=timestamp_at(15)) == []
    assert get_alerts(now=timestamp_at(16)) == [
        ("a", False),
        ("b", False),
        ("c", False),
    ]
    source.add(
        make_kafka_record(3, 15, "a: written to a.parquet"),
        make_kafka_record(4, 15.001, "b: written to b.parquet"),
        make_kafka_record(5, 15, "c: conversion failed"),
    )
    alerts.track_waits(source.stream, lake).awaitTermination()
    assert get_alerts() == [("b", False), ("c", True)]


def test_repeated_polls_emit_one_arrival_per_upload(spark, inbox, lake, tmp_path):
    file_size = write_file(inbox.folder, "a.csv", make_recording_csv(1)).stat().st_size
    source = FileStreamSource(spark, tmp_path, "inbox_polls")
    for minute in (5, 6, 4):
        source.add((timestamp_at(minute), "a.csv", timestamp_at(), file_size))
        arrivals.track_arrivals(source.stream, lake).awaitTermination()
    assert len(list(Path(lake.state_folder("arrivals")).iterdir())) == 2
    arrivals_stream = arrivals.stream_arrivals(spark, lake)
    arrivals.ingest_arrivals(arrivals_stream, inbox, lake).awaitTermination()
    assert read_speeds(lake.curated_folder) == {"a": ["1"]}
    assert intake.ingest_inbox(spark, inbox, lake).isEmpty()
