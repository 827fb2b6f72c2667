"""Tests for the command-line interface."""

from __future__ import annotations

import os

import pytest

from lakequay.cli import main
from lakequay.queries.catalogue import QUERIES
from lakequay.streaming.messages import file_statuses
from tests.files import write_file, make_recording_csv, rows, read_speeds

RELEASE_ARGS = ["--release", "tests.files:remove_originals"]


def test_check_fails_if_any_file_is_invalid(spark, tmp_path, capsys):
    valid_csv = write_file(tmp_path, "good.csv", make_recording_csv(1))
    comma_csv = write_file(tmp_path, "commas.csv", "a,b\n1,2\n")
    assert main(["check", str(valid_csv)], spark) == 0
    assert (
        main(["check", str(comma_csv), "--separator", ",", "--required", "b"], spark)
        == 0
    )
    assert main(["check", str(tmp_path)], spark) == 1
    assert "<Time>, <Vпр>" in capsys.readouterr().out


def test_convert_accepts_relative_paths(spark, tmp_path, monkeypatch):
    write_file(tmp_path, "a.csv", make_recording_csv(1))
    monkeypatch.chdir(tmp_path)
    assert main(["convert", "a.csv", "out/b.parquet"], spark) == 0
    assert read_speeds(tmp_path / "out") == {"b": ["1"]}


def test_raw_file_is_validated_and_converted_on_request(spark, lake):
    write_file(lake.raw_folder, "a.csv", make_recording_csv(1))
    for command in (
        ["validate", "/lake/raw/a.csv", "/lake/raw/b.csv"],
        ["serve-conversions"],
    ):
        assert main([*command, "--storage", lake.storage], spark) == 0
    assert read_speeds(lake.curated_folder) == {"a": ["1"]}


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in QUERIES.values())


def test_file_with_misspelt_header_is_repaired_typed_and_compacted(
    spark, lake, tmp_path
):
    write_file(lake.raw_folder, "a.csv", "TIME;Vпр\n2024-02-05 13:45:10.250;1,5\n")
    for command in (
        ["repair"],
        ["type", f"{tmp_path}/typed"],
        ["compact", f"{tmp_path}/days"],
    ):
        assert main([*command, "--storage", lake.storage], spark) == 0
    assert read_speeds(tmp_path / "typed") == {"a": [1.5]}
    assert (tmp_path / "days" / "recording_day=2024-02-05").is_dir()
