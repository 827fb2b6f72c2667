"""Tests for file checks and batch processing of validation and conversion requests."""

from __future__ import annotations

import pytest

from lakequay import CsvRules
from lakequay.plans import conversion, validation
from lakequay.sources import storage
from lakequay.sources.snapshot import SCHEMAS
from tests.files import HEADER, timestamp_at, write_file, make_recording_csv, rows


@pytest.fixture(autouse=True)
def raw_files(lake):
    write_file(lake.raw_folder, "good.csv", make_recording_csv(1, 2))
    write_file(lake.raw_folder, "_bare.csv", f"{HEADER}\n")
    write_file(lake.raw_folder, "other.csv", "time;Vпр\n;\n")
    write_file(lake.raw_folder, "zero.csv", "")


def make_validation_requests_df(spark, *paths):
    requests = [
        (request_id, timestamp_at(request_id), path)
        for request_id, path in enumerate(paths)
    ]
    return spark.createDataFrame(requests * 2, SCHEMAS["validation_requests"])


def test_validation_checks_accept_folder_or_single_file(spark, lake):
    assert rows(validation.check_nonempty(spark, lake.raw_folder)) == [
        ("_bare.csv", 0, False),
        ("good.csv", 2, True),
        ("other.csv", 1, True),
        ("zero.csv", 0, False),
    ]
    assert rows(validation.check_required_columns(spark, lake.raw_folder)) == [
        ("_bare.csv", True, None),
        ("good.csv", True, None),
        ("other.csv", False, "<Time>"),
        ("zero.csv", False, "<Time>, <Vпр>"),
    ]
    custom_rules = CsvRules(required=("z", "Time", "a"))
    result_df = validation.check_required_columns(
        spark, f"{lake.raw_folder}/good.csv", custom_rules
    )
    assert rows(result_df) == [("good.csv", False, "<z>, <a>")]


def test_conversion_without_output_folder_does_not_overwrite_outside_zone(spark, lake):
    unrelated_file = write_file(lake.storage, "other/sales.parquet/part-0", "not ours")
    targets = ["/other/sales.parquet", "/lake/curated/../../other/sales.parquet"]
    for target in targets:
        result_df = conversion.convert_path(spark, "/lake/raw/good.csv", target, lake)
        assert rows(result_df, "outcome") == [("converted",)]
    assert unrelated_file.read_text() == "not ours"
    stored_targets = rows(
        conversion.converted_targets(spark, lake), "path_to_target_file", "row_count"
    )
    assert stored_targets == [(target, 2) for target in sorted(targets)]
