"""Tests for inbox cleanup, header repair, and typed and compacted copies of the curated zone."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

from lakequay.plans import clearing, compaction, typed_copies
from lakequay.sources import datasets
from lakequay.sources.snapshot import SCHEMAS
from tests.files import read_dataset, write_file, read_raw_zone, remove_originals, rows

READING_ROWS = [
    (
        "a",
        [
            ("Time", "2024-02-05 23:59:59.999"),
            ("n", "+7"),
            ("x", "1,5"),
            ("none", None),
        ],
    ),
    (
        "a",
        [
            ("Time", "2024-02-06 00:00:00.000"),
            ("n", "-8"),
            ("x", "2e1"),
            ("none", None),
        ],
    ),
    ("a", [("Time", "13:47"), ("n", "?"), ("x", None), ("none", None)]),
    ("b", [("Time", "2024-02-06 12:00:00.000")]),
]


def test_clear_inbox_removes_only_uploads_with_identical_raw_copy(spark, inbox, lake):
    for name, content in {"a_b.csv": "same", "zero.csv": ""}.items():
        write_file(lake.raw_folder, name, content)
    uploads = {"a b.csv": "same", "a  b.csv": "sane", "a_b.csv": "same", "zero.csv": ""}
    for minute, (path, content) in enumerate(
        {**uploads, "new.csv": "", "x/y/a.csv": ""}.items()
    ):
        write_file(inbox.folder, path, content, minute)
    retained = [
        ("a  b.csv", "differs", 0),
        ("a_b.csv", "queued", 0),
        ("new.csv", "no_copy", 0),
        ("x/y/a.csv", "ignored", 0),
    ]
    removed = [("a b.csv", "removed", 4), ("zero.csv", "removed", 0)]
    for expected in (sorted(retained + removed), retained):
        states_df = clearing.clear_inbox(spark, inbox, lake, remove_originals)
        assert rows(states_df.drop("file_id")) == expected
    assert read_raw_zone(lake) == {"a_b.csv": b"same", "zero.csv": b""}


def test_typed_copy_preserves_rows_and_columns_and_overwrites_previous_copy(
    spark, tmp_path
):
    input_df = spark.createDataFrame(READING_ROWS, SCHEMAS["curated_rows"]).coalesce(1)
    for _ in range(2):
        cast_failures_df = typed_copies.write_typed_copies(input_df, str(tmp_path))
    assert rows(cast_failures_df) == [
        ("a", "Time", "timestamp", "13:47"),
        ("a", "n", "bigint", "?"),
    ]
    stored_columns = read_dataset(tmp_path / "a.parquet")
    assert stored_columns.pop("Time")[1:] == [datetime(2024, 2, 6, tzinfo=UTC), None]
    assert stored_columns == {
        "n": [7, -8, None],
        "x": [1.5, 20.0, None],
        "none": [None] * 3,
    }
    schema = spark.read.parquet(str(tmp_path / "a.parquet")).schema.simpleString()
    assert schema == "struct<Time:timestamp,n:bigint,x:double,none:string>"


def test_compaction_is_idempotent_and_writes_one_file_per_day(spark, lake):
    input_df = spark.createDataFrame(READING_ROWS, SCHEMAS["curated_rows"])
    datasets.write_datasets(input_df, lake.curated_folder)
    for _ in range(2):
        compacted_df = compaction.compact_datasets(
            spark, lake.curated_folder, f"{lake.storage}/days"
        )
    first_day = date(2024, 2, 5)
    second_day = date(2024, 2, 6)
    expected = [(None, "a"), (first_day, "a"), (second_day, "a"), (second_day, "b")]
    assert rows(compacted_df, "recording_day", "dataset") == expected
    assert len(list(Path(lake.storage, "days").glob("*/part-*"))) == 3
