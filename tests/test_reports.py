"""Tests for dataset reports. The readings are synthetic."""

from __future__ import annotations

import pytest
from lakequay.plans.reports import (
    build_dataset_reports,
    ingest_and_report,
    report_changes,
)
from lakequay.queries import curated
from lakequay.queries.expected import expected_sql
from lakequay.sources.datasets import list_datasets, read_datasets, write_datasets
from lakequay.sources.snapshot import SCHEMAS, read_table
from tests.compare import assert_same_rows, run_sql
from tests.files import rows

FLIGHT_ROWS = [
    ("flight", [("Time", "2024-02-05 13:45:10.250"), ("Vпр", "100,5"), ("Note", None)]),
    ("flight", [("Time", "2024-02-05 13:46:11.000"), ("Vпр", "200"), ("Note", None)]),
    ("flight", [("Time", "13:47"), ("Vпр", None), ("Note", None)]),
]
TEXT_ONLY_ROWS = [("notes", [("Note", "only text")])]


def curated_rows(spark, records):
    return spark.createDataFrame(records, SCHEMAS["curated_rows"])


def test_renders_report_template_for_each_dataset(spark):
    reports = dict(
        rows(
            build_dataset_reports(curated_rows(spark, FLIGHT_ROWS + TEXT_ONLY_ROWS)),
            "dataset",
            "report",
        )
    )
    assert reports["flight"].splitlines() == [
        "flight: report",
        "Rows: 3 in 3 columns, 55.6 % filled",
        "Time: 2024-02-05 13:45:10.250 to 2024-02-05 13:46:11.000 (60.75 s), usable in 2 rows",
        "Speed: 100.5 to 200.0, mean 150.25, usable in 2 rows",
    ]
    assert "Speed: n/a to n/a, mean n/a, usable in 0 rows" in reports["notes"]


def test_report_metrics_match_reference_sql_for_edge_case_datasets(spark, awkward_dir):
    expected_metrics = run_sql(
        expected_sql(curated.dataset_summary), awkward_dir
    ).drop_columns("mean_speed")
    reports_df = curated.prescribed_report(spark, awkward_dir)
    assert_same_rows(reports_df.select(expected_metrics.column_names), expected_metrics)
    for dataset, row_count, report in rows(
        reports_df, "dataset", "row_count", "report"
    ):
        assert report.startswith(f"{dataset}: report\nRows: {row_count} in ")


def test_reports_from_pruned_columns_match_reports_from_full_rows(
    spark, awkward_dir, tmp_path
):
    input_df = read_table(spark, awkward_dir, "curated_rows")
    input_df = input_df.union(curated_rows(spark, FLIGHT_ROWS + TEXT_ONLY_ROWS))
    write_datasets(input_df, str(tmp_path))
    pruned_df = read_datasets(list_datasets(spark, str(tmp_path)), ["Time", "Vпр"])
    assert rows(pruned_df.select("cells.name").distinct()) == [(["Time", "Vпр"],)]
    assert rows(build_dataset_reports(pruned_df)) == rows(
        build_dataset_reports(input_df)
    )


def test_reports_only_datasets_written_since_last_run(spark, lake):
    for records, expected in [
        (FLIGHT_ROWS + TEXT_ONLY_ROWS, ["flight", "notes"]),
        (FLIGHT_ROWS[:1], ["flight"]),
        ([], []),
    ]:
        write_datasets(curated_rows(spark, records), lake.curated_folder)
        assert rows(report_changes(spark, lake), "dataset") == list(zip(expected))
