"""Tests for raw zone landing and end-to-end ingestion. The malformed uploads are synthetic."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from lakequay.plans import backfill, intake
from lakequay.sources import datasets, storage
from tests.awkward import LONG_NAME
from tests.files import (
    HEADER,
    timestamp_at,
    write_file,
    read_raw_zone,
    make_recording_csv,
    remove_originals,
    rows,
    read_speeds,
)

MIXED_INBOX_FILES = {
    "a b.csv": make_recording_csv("first"),
    "a_b.csv": make_recording_csv("second"),
    "a  b.csv": "Time\nthird\n",
    "clash.csv": f"{HEADER};x y;X_y\n1\n",
    " _hidden.csv": make_recording_csv(1),
    "known.csv": make_recording_csv("again"),
    "zero.csv": "",
}
MIXED_INBOX_MESSAGES = sorted(
    [
        "a b.csv: renamed to a_b.csv",
        "a  b.csv: renamed to a_b.csv",
        " _hidden.csv: renamed to _hidden.csv",
        *(
            f"{stem}.csv: stored in the raw zone"
            for stem in ("_hidden", "clash", "known", "zero")
        ),
        *["a_b.csv: stored in the raw zone"] * 3,
        *(
            f"{stem}.csv: passed validation"
            for stem in ("a_b", "a_b", "_hidden", "clash", "known")
        ),
        "a_b.csv: missing columns <Vпр>",
        "zero.csv: no data rows",
        "a_b.csv: written to a_b.parquet",
        "a_b.csv: replaced a_b.parquet",
        "known.csv: replaced known.parquet",
        "_hidden.csv: conversion failed",
        "clash.csv: conversion failed",
    ]
)


@pytest.fixture
def mixed_inbox(inbox, lake):
    for minute, (name, content) in enumerate(MIXED_INBOX_FILES.items()):
        write_file(inbox.folder, name, content, minute)
    write_file(lake.curated_folder, "known.txt", "")
    return inbox


def test_interrupted_run_completes_before_new_upload_is_ingested(spark, inbox, lake):
    def interrupt(_):
        raise InterruptedError

    write_file(inbox.folder, "a.csv", make_recording_csv("good"), minute=5)
    with pytest.raises(InterruptedError):
        intake.ingest_inbox(spark, inbox, lake, release=interrupt)
    write_file(inbox.folder, "a.csv", "Time\nbad\n", minute=-50_000)
    results = rows(
        intake.ingest_inbox(spark, inbox, lake, remove_originals), "status", "outcome"
    )
    assert results == [("invalid", None), ("validated", "converted")]
    assert read_raw_zone(lake) == {"a.csv": b"Time\nbad\n"}
    assert read_speeds(lake.curated_folder) == {"a": ["good"]}


def test_detects_existing_datasets_with_long_or_escaped_names(spark, inbox, lake):
    stems = ["%~x", LONG_NAME]
    for minute, outcome in enumerate(["converted", "converted_overwrite"]):
        for stem in stems:
            write_file(inbox.folder, f"{stem}.csv", make_recording_csv(minute), minute)
        assert (
            rows(intake.ingest_inbox(spark, inbox, lake), "outcome") == [(outcome,)] * 2
        )
    stored_df = datasets.read_columns(spark, lake.curated_folder, ["Vпр"])
    assert rows(stored_df) == [(stem, "1") for stem in stems]
    assert backfill.backfill_raw_zone(spark, lake).isEmpty()
