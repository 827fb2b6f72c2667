"""Reconcile the raw and curated zones by file listing and by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.config import CsvRules
from lakequay.functions import csv_text, names
from lakequay.operators import profile
from lakequay.operators.sequence import last_per_key
from lakequay.session import checkpoint


def with_dataset(raw_files: DataFrame) -> DataFrame:
    """Add each raw file's target ``dataset``, which is the file stem of its ``path``."""
    return raw_files.withColumn("dataset", names.stem(names.file_name(F.col("path"))))


def stored_datasets(target_entries: DataFrame) -> DataFrame:
    """Return ``dataset`` and ``target_modified_at`` for entries named ``<dataset>.parquet``."""
    name = F.col("path_suffix")
    return target_entries.filter(name.endswith(names.PARQUET_EXTENSION)).select(
        names.remove_suffix(name, names.PARQUET_EXTENSION).alias("dataset"),
        F.col("modified_at").alias("target_modified_at"),
    )


def reconcile(raw_files: DataFrame, target_entries: DataFrame) -> DataFrame:
    """Classify datasets in either zone as ``unconverted``, ``orphan``, ``stale`` or ``current``."""
    raw_time = F.col("raw_modified_at")
    target_time = F.col("target_modified_at")
    latest_modified_at = F.max("modified_at").alias("raw_modified_at")
    sources = with_dataset(raw_files).groupBy("dataset").agg(latest_modified_at)
    state = (
        F.when(target_time.isNull(), "unconverted")
        .when(raw_time.isNull(), "orphan")
        .when(target_time < raw_time, "stale")
        .otherwise("current")
    )
    joined = sources.join(stored_datasets(target_entries), "dataset", "full")
    return joined.select("dataset", state.alias("state"), raw_time, target_time)


def find_files_to_convert(raw_files: DataFrame, target_entries: DataFrame) -> DataFrame:
    """Return raw files whose dataset is missing or older than the file, with the ``reason``."""
    target_time = F.col("target_modified_at")
    reason = F.when(target_time.isNull(), "unconverted").when(
        target_time < F.col("modified_at"), "stale"
    )
    joined = with_dataset(raw_files).join(
        stored_datasets(target_entries), "dataset", "left"
    )
    return (
        joined.withColumn("reason", reason)
        .filter(reason.isNotNull())
        .drop("target_modified_at")
    )


def _row_digest(values: Column, has_empty_string: Column) -> Column:
    """Sum row hashes into an order-independent digest that accounts for duplicate rows."""
    row_text = F.array_join(values, "\n", "")
    return F.sum(F.xxhash64(row_text, has_empty_string).cast("decimal(19, 0)"))


def audit(
    raw_profiles: DataFrame, lines: DataFrame, curated_rows: DataFrame, rules: CsvRules
) -> DataFrame:
    """Compare each stored dataset with the expected result of converting its current raw file.

    ``state`` is the first match among ``no_source``, ``other_columns``, ``other_rows`` and
    ``equal``. Both sides are aggregated into digests map-side, so no data rows are shuffled.
    """
    latest_profiles = last_per_key(
        with_dataset(raw_profiles), ["dataset"], ["modified_at", "path"]
    )
    with_columns = profile.with_header_columns(latest_profiles, rules.separator)
    sources = checkpoint(
        with_columns.drop("header", "columns").withColumn(
            "width", F.size("curated_columns")
        )
    )
    rows = profile.get_data_lines(
        sources.select("file_id", "header_no", "width"), lines
    )
    field_strings = csv_text.split_field_strings("line", rules.separator)
    width = F.col("width")
    expected_values = F.slice(
        F.concat(field_strings, F.array_repeat(F.lit(""), width)), 1, width
    )
    expected = rows.groupBy("file_id").agg(
        _row_digest(expected_values, F.lit(False)).alias("expected")
    )

    values = F.col("cells.value")
    layout_hash = F.xxhash64("cells.name")
    stored = curated_rows.groupBy("dataset").agg(
        F.count("*").alias("stored_row_count"),
        F.when(F.min(layout_hash) == F.max(layout_hash), F.min(layout_hash)).alias(
            "layout"
        ),
        _row_digest(values, F.array_position(values, "") > 0).alias("digest"),
    )
    state = (
        F.when(F.col("path").isNull(), "no_source")
        .when(
            ~F.col("layout").eqNullSafe(F.xxhash64("curated_columns")), "other_columns"
        )
        .when(~F.col("digest").eqNullSafe(F.col("expected")), "other_rows")
        .otherwise("equal")
    )
    return stored.join(
        sources.join(expected, "file_id", "left"), "dataset", "left"
    ).select(
        "dataset",
        "path",
        state.alias("state"),
        "stored_row_count",
        F.col("row_count").alias("raw_row_count"),
    )
