"""Compact the curated zone's many small datasets into one table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import TIME_COLUMN
from lakequay.functions.cells import cell_value, parse_timestamp
from lakequay.functions.times import utc_day
from lakequay.sources import datasets, storage
from lakequay.sources.snapshot import SCHEMAS

_PARTITION_COLUMN = "recording_day"


def compact_datasets(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Overwrite the ``target`` table with all rows of the datasets in ``folder`` and return it.

    Each row has ``dataset``, ``cells`` and a nullable ``recording_day`` derived from its timestamp.
    Each day is one partition, written as a single file if small and split by size otherwise.
    """
    rows = datasets.read_datasets(datasets.list_datasets(spark, folder))
    rows_with_day = rows.withColumn(
        _PARTITION_COLUMN,
        utc_day(parse_timestamp(cell_value(F.col("cells"), TIME_COLUMN))),
    )
    datasets.write_table(
        rows_with_day.hint("rebalance", _PARTITION_COLUMN),
        target,
        partition_by=[_PARTITION_COLUMN],
    )
    return read_compacted(spark, target)


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """Read the compacted table. Filters on ``recording_day`` use partition pruning."""
    reader = spark.read.schema(f"{SCHEMAS['curated_rows']}, {_PARTITION_COLUMN} date")
    return storage.scan_parquet(spark, reader, [storage.qualify_path(spark, target)])
