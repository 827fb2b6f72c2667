"""Compare a Spark result with DuckDB's over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lakequay.sources.snapshot import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability constraints, and sort the rows deterministically."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for field in expected.schema:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = [
                None if x is None else pytest.approx(x, rel=1e-9, abs=1e-9)
                for x in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name
