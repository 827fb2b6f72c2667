"""Tests that Python worker memory does not grow with input size. All rows are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakequay.sources import datasets, parquet_parts, storage
from lakequay.sources.snapshot import stream_table
from lakequay.streaming.requests import serve_conversions
from tests.awkward import write_snapshot
from tests.files import timestamp_at, write_file, make_recording_csv, rows, read_speeds


def make_record_batch(target: str, lines: list[str]) -> pa.RecordBatch:
    row = {
        "target": target,
        "part": 0,
        "columns": ["a", "b"],
        "lines": lines,
        "separator": ";",
    }
    return pa.RecordBatch.from_pylist([row])


@pytest.fixture
def largest_batch(spark, monkeypatch, tmp_path_factory):
    """Return a callable reporting this test's largest mapInArrow input batch, in bytes."""
    sizes_dir = tmp_path_factory.mktemp("batches")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size(batch):
        (sizes_dir / str(batch.nbytes)).touch()
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return lambda: max(int(size_file.name) for size_file in sizes_dir.iterdir())


def test_for_each_file_limits_batch_size_for_large_rows(spark, tmp_path, largest_batch):
    files_df = spark.range(0, 40, 1, 1).selectExpr(
        "string(id)", "repeat(string(id % 2), 500000)"
    )
    storage.for_each_file(
        files_df, lambda name, text: (tmp_path / name).write_text(text)
    )
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [500_000] * 40
    assert largest_batch() < 3 * storage.BLOCK_BYTES


def test_write_datasets_limits_batch_size_for_large_rows(
    spark, tmp_path, largest_batch
):
    cell_expr = "struct('Note' AS name, repeat(string(id % 2), 500000) AS value)"
    wide_df = spark.range(0, 40, 1, 1).selectExpr(
        "'wide' AS dataset", f"array({cell_expr}) AS cells"
    )
    assert rows(datasets.write_datasets(wide_df, str(tmp_path))) == [
        ("wide.parquet", 40)
    ]
    assert largest_batch() < 3 * storage.BLOCK_BYTES


def test_write_parts_uses_bounded_memory_for_large_part(tmp_path):
    batch = make_record_batch("long", [f"{n};{n:0100d}" for n in range(10_000)])
    allocated_bytes = []

    def generate_blocks():
        for _ in range(80):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield batch

    (row_counts,) = parquet_parts.write_parts(
        f"file://{tmp_path}/new", ["target"], generate_blocks()
    )
    assert row_counts.to_pylist() == [{"target": "long", "row_count": 800_000}]
    stored_table = pq.read_table(tmp_path / "new" / "long", columns=["a"])
    assert stored_table["a"].to_pylist() == [str(n) for n in range(10_000)] * 80
    assert max(allocated_bytes) - allocated_bytes[0] < 20 << 20


def test_write_parts_yields_row_counts_incrementally(tmp_path):
    blocks = (make_record_batch(str(i), ["1;2"]) for i in range(1200))
    count_batches = parquet_parts.write_parts(
        f"file://{tmp_path}/new", ["target"], blocks
    )
    first_batch = next(count_batches)
    assert len(list((tmp_path / "new").iterdir())) <= 600
    row_counts = pa.Table.from_batches([first_batch, *count_batches]).to_pylist()
    assert row_counts == [{"target": str(i), "row_count": 1} for i in range(1200)]


def test_streaming_conversion_limits_batch_size_for_large_file(
    spark, lake, tmp_path, largest_batch
):
    values = [f"{n:01000d}" for n in range(40_000)]
    write_file(lake.raw_folder, "a.csv", make_recording_csv(*values))
    request = (
        1,
        timestamp_at(),
        "/lake/raw/a.csv",
        "/lake/curated/a.parquet",
        None,
        None,
        None,
    )
    snapshot_dir = write_snapshot(tmp_path, {"conversion_requests": [request]})
    serve_conversions(
        stream_table(spark, snapshot_dir, "conversion_requests"), lake
    ).awaitTermination()
    assert read_speeds(lake.curated_folder) == {"a": values}
    assert largest_batch() < 3 * storage.BLOCK_BYTES
