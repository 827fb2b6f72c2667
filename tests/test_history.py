"""Tests for the persisted dataset version history."""

from __future__ import annotations

from lakequay.plans.history import record_versions
from lakequay.sources.snapshot import SCHEMAS
from tests.files import timestamp_at, rows


def test_record_versions_is_idempotent_and_orders_late_arrivals(spark, lake):
    def record_uploads(*uploads):
        input_rows = [
            (n, f"{name}.csv", timestamp_at(), timestamp_at(n), name, 10 * n)
            for n, name in uploads
        ]
        schema = f"{SCHEMAS['inbox_files']}, dataset string, row_count bigint"
        history = record_versions(spark.createDataFrame(input_rows, schema), lake)
        valid_minutes_expr = "timestampdiff(MINUTE, valid_from, valid_to)"
        return rows(
            history.selectExpr(
                "file_id", "version_no", "row_change", valid_minutes_expr
            )
        )

    initial_history = record_uploads((1, "a"), (4, "a"), (5, "b"))
    assert initial_history == [(1, 1, None, 3), (4, 2, 30, None), (5, 1, None, None)]
    assert record_uploads((1, "a"), (4, "a"), (5, "b")) == initial_history
    assert record_uploads((2, "a")) == [
        (1, 1, None, 1),
        (2, 2, 10, 2),
        (4, 3, 20, None),
        initial_history[2],
    ]
