"""Helpers for writing test input files and inspecting job output without Spark."""

from __future__ import annotations

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakequay import Lake
from lakequay.sources import storage

HEADER = "Time;Vпр"


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return datetime(2024, 3, 5, 23, 30, tzinfo=UTC) + timedelta(
        minutes=minutes, **timedelta_kwargs
    )


def write_file(
    folder: str | Path, name: str, content: str | bytes, minute: int = 0
) -> Path:
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (timestamp_at(minute).timestamp(),) * 2)
    return path


def make_recording_csv(*speeds: object) -> str:
    """Return valid CSV content with one row per speed."""
    return "".join([f"{HEADER}\n", *(f"t;{speed}\n" for speed in speeds)])


def remove_originals(receipts: DataFrame) -> None:
    """Delete the released uploads, simulating the inbox owner's cleanup."""
    for (uri,) in receipts.select("uri").collect():
        Path(storage.resolve_filesystem(uri)[1]).unlink(missing_ok=True)


def read_raw_zone(lake: Lake) -> dict[str, bytes]:
    paths = Path(lake.raw_folder).glob("*")
    return {path.name: path.read_bytes() for path in paths if path.is_file()}


def read_dataset(folder: str | Path) -> dict[str, list[str | None]]:
    """Read a dataset into a dict of columns, concatenating its part files in name order."""
    columns: dict[str, list[str | None]] = {}
    for part in sorted(Path(folder).iterdir()):
        for name, values in pq.ParquetFile(part).read().to_pydict().items():
            columns.setdefault(name, []).extend(values)
    return columns


def read_speeds(folder: str | Path) -> dict[str, list[str | None]]:
    """Read the speed column of every dataset in a curated folder."""
    return {
        path.stem: read_dataset(path)["Vпр"] for path in Path(folder).glob("*.parquet")
    }


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
