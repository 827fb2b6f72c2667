"""Tests for curated zone datasets and the conversion jobs that write them."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lakequay.functions.names import with_curated_names
from lakequay.plans import conversion
from lakequay.session import preferring
from lakequay.sources import csv_files, datasets, parquet_parts
from lakequay.sources.snapshot import SCHEMAS, read_table
from tests.files import (
    read_dataset,
    write_file,
    read_raw_zone,
    make_recording_csv,
    rows,
    read_speeds,
)


def write_test_datasets(spark, folder, *named_rows):
    cells = [(name, list(row.items())) for name, row in named_rows]
    datasets.write_datasets(
        spark.createDataFrame(cells, SCHEMAS["curated_rows"]), str(folder)
    )


def test_datasets_round_trip(spark, awkward_dir, tmp_path):
    input_df = read_table(spark, awkward_dir, "curated_rows")
    datasets.write_datasets(input_df, str(tmp_path))
    stored_df = datasets.read_datasets(datasets.list_datasets(spark, str(tmp_path)))
    assert sorted(map(repr, stored_df.collect())) == sorted(
        map(repr, input_df.collect())
    )


def test_write_overwrites_only_target_datasets(spark, tmp_path):
    write_test_datasets(
        spark, tmp_path, ("a", {"old": "1"}), ("a", {"old": "2"}), ("b", {"x": None})
    )
    write_test_datasets(spark, tmp_path, ("a", {"z": "", "new": "3"}))
    assert read_dataset(tmp_path / "b.parquet") == {"x": [None]}
    stored_df = spark.read.parquet(str(tmp_path / "a.parquet"))
    assert (stored_df.dtypes, rows(stored_df)) == (
        [("z", "string"), ("new", "string")],
        [("", "3")],
    )
    (part_file,) = (tmp_path / "a.parquet").iterdir()
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
    (old_version_dir,) = tmp_path.glob("_versions/*/old/*")
    assert sorted(read_dataset(old_version_dir)["old"]) == ["1", "2"]


def test_failed_write_leaves_datasets_unchanged(spark, tmp_path):
    write_test_datasets(spark, tmp_path, ("0", {"x": "old"}))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id || '.parquet' AS target",
        "0 AS part",
        "array('x') AS columns",
        "array(if(id < 7, 'new', raise_error('lost halfway'))) AS fields",
    )
    with pytest.raises(Exception, match="lost halfway"):
        datasets.write_targets(failing_df, str(tmp_path))
    assert [read_dataset(path) for path in tmp_path.glob("*.parquet")] == [
        {"x": ["old"]}
    ]


def test_skewed_dataset_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 50)) AS dataset",
        "array(struct('Vпр' AS name, md5(string(id)) AS value)) AS cells",
    )
    with preferring(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        datasets.write_datasets(skewed_df, str(tmp_path))
    assert len(list((tmp_path / "hot.parquet").iterdir())) >= 4
    assert (
        len(set(read_speeds(tmp_path)["hot"]))
        == len(read_speeds(tmp_path)["hot"])
        == 30_000
    )


def test_staged_datasets_are_sharded_across_directories(
    spark, tmp_path, stopped_before_writes
):
    with stopped_before_writes():
        write_test_datasets(
            spark, tmp_path, *((str(i), {"x": "1"}) for i in range(200))
        )
    parents = [
        staged.parent for staged in tmp_path.rglob("*.parquet") if staged.is_dir()
    ]
    assert len(parents) == 200 and max(map(parents.count, parents)) < 20


def test_field_splitting_is_batched_across_small_files(tmp_path, monkeypatch):
    files = [
        {"target": str(i), "part": 0, "columns": ["a", "b"], "separator": separator}
        | {"lines": [f"{i}{separator}x\ny{separator}lost", "short"][: i % 3]}
        for i, separator in enumerate(";" * 10 + "," * 10)
    ]
    monkeypatch.setattr(pc, "split_pattern", Mock(wraps=pc.split_pattern))
    batch = pa.RecordBatch.from_pylist(files)
    (counts,) = parquet_parts.write_parts(f"file://{tmp_path}/new", ["target"], [batch])
    assert counts["row_count"].to_pylist() == [i % 3 for i in range(20)]
    for i, file in enumerate(files):
        full_columns = {"a": [str(i), "short"], "b": [f"x{file['separator']}y", None]}
        expected = {name: values[: i % 3] for name, values in full_columns.items()}
        assert read_dataset(tmp_path / "new" / str(i)) == expected
    assert pc.split_pattern.call_count == 2


def test_selected_columns_are_read_by_name_across_schemas(spark, tmp_path):
    assert datasets.read_columns(spark, str(tmp_path / "none"), ["x"]).columns == [
        "dataset",
        "x",
    ]
    write_test_datasets(spark, tmp_path, ("007", {"x": "replaced"}))
    write_test_datasets(
        spark,
        tmp_path,
        ("007", {"x": "1", "y.z": "2"}),
        ("k=v +", {"w": "3", "X": "4"}),
    )
    union_df = datasets.read_columns(spark, str(tmp_path), ["x", "y.z"])
    assert rows(union_df) == [("007", "1", "2"), ("k=v +", "4", None)]


def test_large_file_converts_to_multiple_parts_preserving_row_order(spark, tmp_path):
    values = [f"{n:0100d}" for n in range(100_000)]
    source = write_file(tmp_path, "big.txt", make_recording_csv(*values))
    target = tmp_path / "out" / "x.parquet"
    assert rows(conversion.csv_to_parquet(spark, str(source), str(target))) == [
        ("x", 100_000)
    ]
    assert len(list(target.iterdir())) == 3
    assert read_dataset(target)["Vпр"] == values
    write_file(tmp_path, "big.txt", "H (m);a  b\n")
    conversion.csv_to_parquet(spark, str(source), str(target))
    assert read_dataset(target) == {"H_m": [], "a__b": []}


def test_short_rows_are_null_padded_to_wide_header(spark, tmp_path):
    values = list(map(str, range(3000)))
    header = ";".join(f"c{n}" for n in range(300))
    source = write_file(tmp_path, "wide.csv", "\n".join([header, *values]))
    target = tmp_path / "w.parquet"
    conversion.csv_to_parquet(spark, str(source), str(target))
    assert read_dataset(target) == {
        "c0": values,
        **{f"c{n}": [None] * 3000 for n in range(1, 300)},
    }


def test_dataframe_conversion_matches_conversion_job(spark, tmp_path):
    source = write_file(tmp_path, "a [1].csv", "Time; a.b  (c);`d`;\n007;12,5\n;;;x\n")
    job_path = tmp_path / "job.parquet"
    table_path = tmp_path / "table.parquet"
    conversion.csv_to_parquet(spark, str(source), str(job_path))
    datasets.write_table(
        with_curated_names(csv_files.read_file(spark, str(source))), str(table_path)
    )
    stored_df = spark.read.parquet(str(table_path))
    assert list(stored_df.toArrow().to_pydict().items()) == list(
        read_dataset(job_path).items()
    )
    datasets.write_table(stored_df.select("Time").dropna(), str(table_path))
    assert rows(spark.read.parquet(str(table_path))) == [("007",)]


def test_replace_datasets_only_updates_those_with_convertible_uploads(
    spark, inbox, lake
):
    write_test_datasets(
        spark,
        lake.curated_folder,
        *((name, {"Vпр": "old", "x": ""}) for name in ("a_b", "c")),
    )
    write_file(inbox.folder, "a b.csv", make_recording_csv("newer"), minute=2)
    write_file(inbox.folder, "a_b.csv", make_recording_csv("older"), minute=1)
    write_file(inbox.folder, "c.csv", "Time\n1\n")
    write_file(inbox.folder, "d.csv", make_recording_csv("first"))
    for expected_action in ("added", "replaced"):
        actions = rows(
            conversion.replace_datasets(spark, inbox, lake), "dataset", "action"
        )
        assert actions == [("a_b", "replaced"), ("c", "kept"), ("d", expected_action)]
        assert read_speeds(lake.curated_folder) == {
            "a_b": ["newer"],
            "c": ["old"],
            "d": ["first"],
        }
    assert list(read_dataset(Path(lake.curated_folder, "a_b.parquet"))) == [
        "Time",
        "Vпр",
    ]


def test_recovers_other_separators_without_modifying_raw_files(spark, lake):
    write_file(lake.raw_folder, "comma.csv", 'Time,Vпр\nt,"1,5"\n')
    write_file(lake.raw_folder, "tab.csv", "Time\tVпр\n\t\nt\t2;5\n")
    write_file(lake.raw_folder, "both.csv", "Time,Vпр,\tTime\tVпр\nt,3,\tt\t4\n")
    write_file(lake.raw_folder, "valid.csv", make_recording_csv(5))
    write_file(lake.raw_folder, "empty.csv", "Time,Vпр\n")
    raw_before = read_raw_zone(lake)
    recovered = rows(
        conversion.recover_other_separators(spark, lake), "dataset", "separator"
    )
    assert recovered == [("both", "comma"), ("comma", "comma"), ("tab", "tab")]
    assert read_speeds(lake.curated_folder) == {
        "both": ["3"],
        "comma": ["1,5"],
        "tab": ["2;5"],
    }
    assert read_raw_zone(lake) == raw_before
