"""Tests for file listings, job state tables and the shared checkpoint directory."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from lakequay import Inbox
from lakequay.session import checkpoint, preferring, shared_folder
from lakequay.sources import listing, storage
from lakequay.sources.csv_blocks import LineCounter
from lakequay.sources.ledger import KeyedTable, Ledger
from tests.files import timestamp_at, write_file, rows


def test_manifest_lists_pending_files_with_names_unchanged(spark, inbox):
    for minute, name in enumerate(
        ["a b%20[1]+.csv", "A.v2.csv", "x.CSV", "_x.csv", "sub/x.csv"]
    ):
        write_file(inbox.folder, name, "12345"[:minute], minute)
    Path(inbox.folder, "folder.csv").mkdir()
    manifest = listing.file_manifest(spark, inbox).toArrow().sort_by("path").to_pylist()
    assert [tuple(row.values()) for row in manifest] == [
        ("A.v2.csv", "A.v2", 1, timestamp_at(1)),
        ("a b%20[1]+.csv", "a b%20[1]+", 0, timestamp_at(0)),
    ]


def test_manifest_percent_encodes_non_utf8_file_names(spark, inbox):
    write_file(inbox.folder, os.fsdecode("полёт.csv".encode("cp1251")), "12")
    write_file(inbox.folder, "полёт.csv", "")
    manifest = rows(listing.file_manifest(spark, inbox), "path", "byte_count")
    assert manifest == [("%EF%EE%EB%B8%F2.csv", 2), ("полёт.csv", 0)]


def test_numbered_inbox_lists_multiple_uploads_of_same_path(spark, inbox):
    for path in [
        "1/a.csv",
        "2/a.csv",
        "3/sub/a.csv",
        "04/a.csv",
        "other/a.csv",
        "a.csv",
    ]:
        write_file(inbox.folder, path, "")
    uploads_df = listing.list_uploads(spark, Inbox(inbox.folder, numbered=True))
    assert rows(uploads_df, "file_id", "path") == [(1, "a.csv"), (2, "a.csv")]


def test_quiet_period_skips_recent_uploads_but_not_far_future_mtimes(spark, inbox):
    write_file(inbox.folder, "old.csv", "")
    write_file(inbox.folder, "ahead.csv", "", minute=30_000_000)
    write_file(inbox.folder, "growing.csv", "").touch()
    uploads_df = listing.list_uploads(
        spark, Inbox(inbox.folder, quiet_period=timedelta(hours=1))
    )
    assert rows(uploads_df, "path") == [("ahead.csv",), ("old.csv",)]


def test_single_folder_listing_is_distributed_across_tasks(spark, tmp_path):
    for i in range(400):
        write_file(tmp_path, str(i), "")
    entries_df = listing.folder_entries(spark, str(tmp_path))
    assert rows(entries_df.selectExpr("int(name)")) == [(i,) for i in range(400)]
    counts_df = (
        entries_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in rows(counts_df)) < 100


def test_missing_inbox_is_empty_but_other_storage_errors_raise(spark, inbox):
    assert listing.file_manifest(spark, inbox).isEmpty()
    Path(inbox.folder).write_text("not a folder")
    with pytest.raises(PythonException, match="NotADirectoryError"):
        listing.file_manifest(spark, inbox)


def test_list_csv_files_raises_for_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        listing.list_csv_files(spark, str(tmp_path / "mistyped.csv"))


def test_listing_of_unknown_size_is_not_broadcast(spark, tmp_path, capsys):
    large_df = spark.range(10**9).selectExpr("string(id) AS name")
    large_df.join(listing.list_csv_files(spark, str(tmp_path)), "name").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_paths_are_qualified_but_never_decoded(spark):
    assert storage.qualify_path(spark, "/a b/%20#?/") == "file:///a b/%20#?"
    assert storage.qualify_path(spark, "hdfs://node:8020/a/") == "hdfs://node:8020/a"
    assert storage.resolve_filesystem("file:///a b/%20#?")[1] == "/a b/%20#?"


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_promotion_resumes_from_any_step_and_keeps_old_version(
    spark, tmp_path, moves_done
):
    staged, live, retired = (tmp_path / name for name in ("staged", "live", "retired"))
    (live if moves_done == 0 else retired).write_text("old")
    (live if moves_done == 2 else staged).write_text("new")
    uris = [tuple(f"file:{path}" for path in (staged, live, retired))]
    storage.promote_all(spark.createDataFrame(uris, ["staged", "live", "retired"]))
    assert (staged.exists(), live.read_text(), retired.read_text()) == (
        False,
        "new",
        "old",
    )


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_preferred_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_ledger_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "id long")
    assert not ledger.add(spark.range(0), "none")
    assert ledger.add(spark.range(3), "first")
    assert not ledger.add(spark.range(9), "first")
    with pytest.raises(Exception, match="lost halfway"):
        ledger.add(
            spark.range(99).selectExpr(
                "if(id < 98, id, raise_error('lost halfway')) AS id"
            )
        )
    assert ledger.batches() == ["first"]
    parquet_df = spark.read.parquet(str(tmp_path))
    assert rows(ledger.read()) == rows(parquet_df, "id") == [(0,), (1,), (2,)]
    assert rows(ledger.unseen(spark.range(2, 4), ["id"], rising=["id"])) == [(3,)]


def test_interrupted_run_is_replayed_from_stored_input_before_new_run(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "id long")
    attempted_batches = []

    def process_batch(run, batch_df):
        attempted_batches.append(rows(batch_df))
        if len(attempted_batches) == 1:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ledger.serve(lambda: spark.range(1), process_batch)
    assert len(ledger.serve(lambda: spark.range(1, 2), process_batch)) == 2
    assert ledger.serve(lambda: spark.range(0), process_batch) == []
    assert attempted_batches == [[(0,)], [(0,)], [(1,)]]


def test_keyed_table_reads_few_files_after_many_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key long, value long", ["key"])
    for version in range(20):
        keys_df = spark.range(version, version + 2, 1, 1)
        table.upsert(keys_df.selectExpr("id AS key", f"{version}L AS value"))
    assert rows(table.read()) == [(key, min(key, 19)) for key in range(21)]
    assert len(table.read().inputFiles()) < 8


def test_ledger_history_is_compacted_and_survives_batch_deletion(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "id long")
    file_counts = []
    for i in range(120):
        batch_dir = tmp_path / f"batch={ledger.next_batch()}"
        batch_dir.mkdir()
        pq.write_table(pa.table({"id": [i]}), batch_dir / "part-0.parquet")
        file_counts.append(len(ledger.history().inputFiles()))
    assert max(file_counts) < 20
    assert rows(ledger.history()) == rows(ledger.read()) == [(i,) for i in range(120)]
    shutil.rmtree(tmp_path / f"batch={ledger.batches()[0]}")
    assert rows(ledger.unseen(spark.range(121), ["id"])) == [(120,)]


@given(
    st.booleans(),
    st.lists(st.sampled_from([b"a", b" ", b"\n", b"\r"])),
    st.integers(1, 5),
)
def test_line_counts_sum_to_total_for_any_split_size(has_bom, chars, part_bytes):
    body = b"".join(chars)
    content = b"\xef\xbb\xbf" * has_bom + body
    total = 0
    for start in range(0, len(content), part_bytes):
        counter = LineCounter(pa.BufferReader(content), start)
        counter.add(start, content[start : start + 1])
        counter.add(start + 1, content[start + 1 : start + part_bytes])
        total += counter.count
    assert total == sum(bool(line.strip()) for line in body.splitlines())
