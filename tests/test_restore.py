"""Tests for point-in-time restore of overwritten raw files and datasets."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from lakequay.cli import main
from lakequay.plans.backfill import backfill_raw_zone
from lakequay.plans.intake import ingest_inbox
from lakequay.plans.restore import restore_versions
from lakequay.sources.datasets import read_columns
from tests.files import (
    timestamp_at,
    write_file,
    read_raw_zone,
    make_recording_csv,
    rows,
)

LONG_NAME = "п" * 125


@pytest.fixture
def before_overwrite(spark, inbox, lake) -> datetime:
    """Return a time between ingesting two datasets (speed 1) and those plus a third (speed 2)."""
    for name in ("a", LONG_NAME):
        write_file(inbox.folder, f"{name}.csv", make_recording_csv(1))
    ingest_inbox(spark, inbox, lake)
    restore_point = datetime.now(UTC)
    for name in ("a", "new", LONG_NAME):
        write_file(inbox.folder, f"{name}.csv", make_recording_csv(2), minute=1)
    ingest_inbox(spark, inbox, lake)
    return restore_point


def assert_speeds(spark, lake, *speeds):
    expected = list(zip(("a", "new", LONG_NAME), map(str, speeds)))
    assert rows(read_columns(spark, lake.curated_folder, ["Vпр"])) == expected
    assert read_raw_zone(lake) == {
        f"{name}.csv": make_recording_csv(speed).encode() for name, speed in expected
    }


def test_single_dataset_can_be_rolled_back_and_forward(spark, lake, before_overwrite):
    main(
        ["restore", before_overwrite.isoformat(), "a", "--storage", lake.storage], spark
    )
    assert_speeds(spark, lake, 1, 2, 2)
    assert rows(restore_versions(spark, lake, datetime.now(UTC)), "dataset") == [
        ("a",),
        ("a",),
    ]
    assert_speeds(spark, lake, 2, 2, 2)


def test_restore_on_empty_lake_returns_no_rows(spark, lake):
    assert rows(restore_versions(spark, lake, timestamp_at())) == []
