"""Tests for snapshots of a live ingestion pipeline. The malformed uploads are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from lakequay.plans.capture import live_tables, take_snapshot
from lakequay.plans.intake import ingest_inbox
from lakequay.queries.catalogue import QUERIES
from lakequay.sources.snapshot import SCHEMAS
from tests.files import write_file, make_recording_csv, rows


def test_snapshot_queries_reflect_ingestion_results(spark, inbox, lake, tmp_path):
    write_file(
        inbox.folder,
        "same.csv",
        "\N{BYTE ORDER MARK}Time;Vпр;H (m)\r\n\r\nt;1\r\nt;2;3;4\r\n",
    )
    write_file(inbox.folder, "tampered.csv", make_recording_csv(1))
    write_file(inbox.folder, "zero.csv", "")
    write_file(inbox.folder, "sub/a.csv", make_recording_csv(1))
    ingest_inbox(spark, inbox, lake)
    write_file(lake.raw_folder, "tampered.csv", make_recording_csv(2))
    write_file(inbox.folder, "new.csv", make_recording_csv(3))
    snapshot_dir = str(tmp_path / "snapshot")
    take_snapshot(spark, inbox, lake, snapshot_dir)

    def run_query(name, *columns):
        return rows(QUERIES[name](spark, snapshot_dir), *columns)

    audit_rows = run_query("audit_datasets", "dataset", "state")
    assert audit_rows == [("same", "equal"), ("tampered", "other_rows")]
    assert run_query("malformed_rows", "line_no", "fault") == [
        (3, "short"),
        (4, "long"),
    ]
    assert run_query("ignored_inbox_entries", "path", "reason") == [
        ("sub/", "subfolder")
    ]
    assert run_query("status_history", "last_code") == [
        ("converted",),
        ("converted",),
        ("empty",),
    ]
    assert run_query("latest_file_status_stream", "code") == run_query(
        "status_history", "last_code"
    )
    assert run_query("unchanged_uploads", "state") == [
        ("changed",),
        ("new",),
        *[("unchanged",)] * 2,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        take_snapshot(spark, inbox, lake, snapshot_dir)


def test_live_tables_are_empty_before_first_ingestion(spark, inbox, lake):
    tables = live_tables(spark, inbox, lake)
    assert {name: table.count() for name, table in tables.items()} == dict.fromkeys(
        SCHEMAS, 0
    )
