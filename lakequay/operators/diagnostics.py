"""Diagnostics for rejected or malformed files, and impact analysis for validation rule changes.

All functions take raw file profiles that include a ``path`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.config import TIME_COLUMN, CsvRules
from lakequay.functions import csv_text, names
from lakequay.functions.cells import parse_timestamp
from lakequay.operators import profile
from lakequay.operators.columns import with_computed_once
from lakequay.operators.sequence import with_window_columns
from lakequay.session import checkpoint

# Separators that exports use by mistake, in the order they are tried.
OTHER_SEPARATORS = {"comma": ",", "tab": "\t"}


def _explode_columns(files: DataFrame, *extra_columns: str) -> DataFrame:
    columns = files.select(
        "path",
        *extra_columns,
        F.posexplode("columns").alias("column_no", "column_name"),
    )
    return columns.withColumn("curated_name", names.curated_name(F.col("column_name")))


def column_mapping(profiles: DataFrame, rules: CsvRules) -> DataFrame:
    """Map each file's source columns to their curated Parquet column names."""
    columns = _explode_columns(profile.with_header_columns(profiles, rules.separator))
    return columns.withColumn("changed", F.col("curated_name") != F.col("column_name"))


def find_column_collisions(profiles: DataFrame, rules: CsvRules) -> DataFrame:
    """Find columns whose curated names are empty or collide, making the file unwritable."""
    unwritable = profile.with_layout(profiles, rules).filter(~F.col("writable"))
    with_duplicates = unwritable.withColumn(
        "repeated", csv_text.duplicate_names("curated_columns")
    )
    name = F.col("curated_name")
    problem = F.when(name == "", "empty").when(
        F.array_contains("repeated", F.lower(name)), "clash"
    )
    columns = _explode_columns(with_duplicates, "repeated").withColumn(
        "problem", problem
    )
    return columns.filter(F.col("problem").isNotNull()).drop("repeated")


def _distinct_headers(profiles: DataFrame, rules: CsvRules) -> DataFrame:
    """Aggregate profiles by header so that each distinct header is parsed only once."""
    by_header = profiles.filter(F.col("header").isNotNull()).groupBy("header")
    header_counts = by_header.agg(
        F.count("*").alias("file_count"), F.sum("row_count").alias("row_count")
    )
    return profile.with_layout(header_counts, rules)


def header_layouts(profiles: DataFrame, rules: CsvRules) -> DataFrame:
    """Return each distinct header with its counts, missing columns and ``writable`` flag."""
    return _distinct_headers(profiles, rules).select(
        "header",
        F.size("columns").alias("column_count"),
        "file_count",
        "row_count",
        "missing_columns",
        "writable",
    )


def requirement_impact(profiles: DataFrame, rules: CsvRules) -> DataFrame:
    """For each column, count the validated files and rows that requiring it would reject."""
    non_empty = profiles.filter(F.col("row_count") > 0)
    valid_headers = _distinct_headers(non_empty, rules).filter(
        F.col("missing_columns").isNull()
    )
    layouts = checkpoint(valid_headers.select("columns", "file_count", "row_count"))
    sums = [F.sum(name).alias(name) for name in ("file_count", "row_count")]
    total = layouts.agg(F.struct(*sums)).scalar()
    exploded = layouts.withColumn("column_name", F.explode(F.array_distinct("columns")))
    column_counts = (
        exploded.groupBy("column_name").agg(*sums).withColumn("total", total)
    )
    return column_counts.select(
        "column_name",
        "file_count",
        (F.col("total.file_count") - F.col("file_count")).alias("rejected_file_count"),
        (F.col("total.row_count") - F.col("row_count")).alias("rejected_row_count"),
    )


def malformed_rows(profiles: DataFrame, lines: DataFrame, rules: CsvRules) -> DataFrame:
    """Find rows in validated files that conversion would pad, truncate, or keep as bad data."""
    validated = profile.with_status(profiles, rules).filter(profile.is_validated())
    files = validated.select(
        "file_id",
        "path",
        "header",
        "header_no",
        F.size("columns").alias("column_count"),
    )
    rows = profile.get_data_lines(files, lines).withColumn(
        "unquoted", csv_text.unquote_line("line", rules.separator)
    )
    with_field_count = with_computed_once(
        rows, "field_count", csv_text.field_count(F.col("unquoted"), rules.separator)
    )
    field_count = F.col("field_count")
    fault = (
        F.when(F.col("line") == F.col("header"), "repeated_header")
        .when(field_count < F.col("column_count"), "short")
        .when(field_count > F.col("column_count"), "long")
        .when(F.length("unquoted") == field_count - 1, "all_null")
    )
    return with_field_count.filter(fault.isNotNull()).select(
        "path", "line_no", fault.alias("fault"), field_count, "column_count", "line"
    )


def summarize_timestamp_deltas(
    profiles: DataFrame, lines: DataFrame, rules: CsvRules
) -> DataFrame:
    """Summarize the deltas between consecutive valid timestamps in each validated file.

    A negative delta or a large gap indicates a spliced recording or missing data.
    """
    validated = profile.with_status(profiles, rules).filter(profile.is_validated())
    time_index = (F.array_position("columns", TIME_COLUMN).cast("int") - 1).alias(
        "place"
    )
    files = checkpoint(validated.select("file_id", "path", "header_no", time_index))
    raw_timestamp = F.get(
        csv_text.split_field_strings("line", rules.separator), "place"
    )
    rows = profile.get_data_lines(files.drop("path"), lines).withColumn(
        "written", raw_timestamp
    )
    millis = F.unix_millis(parse_timestamp(F.col("written"))).alias("millis")
    windowed = with_window_columns(
        checkpoint(rows.select("file_id", "line_no", millis)),
        keys=["file_id"],
        order=["line_no"],
        previous={"millis_before": F.col("millis")},
        slice_by=profile.line_chunk_id(),
    )
    delta_ms = F.col("millis") - F.col("millis_before")
    delta_stats = windowed.groupBy("file_id").agg(
        F.count("millis").alias("time_count"),
        F.count_if(delta_ms == 0).alias("repeated_count"),
        F.count_if(delta_ms < 0).alias("backward_count"),
        F.min(F.when(delta_ms > 0, delta_ms)).alias("shortest_step_ms"),
        F.max(F.when(delta_ms > 0, delta_ms)).alias("longest_step_ms"),
    )
    return files.select("file_id", "path").join(delta_stats, "file_id").drop("file_id")


def rejection_causes(profiles: DataFrame, rules: CsvRules) -> DataFrame:
    """Return the most likely ``cause`` for each required column missing from an invalid file."""
    header = F.col("header")
    name = F.col("required_name")
    other_fields = (
        csv_text.split_fields("header", sep) for sep in OTHER_SEPARATORS.values()
    )
    invalid = profile.with_status(profiles, rules).filter(F.col("status") == "invalid")
    missing = invalid.select(
        "path",
        "header",
        F.explode(csv_text.missing_names(F.col("columns"), rules.required)).alias(
            "required_name"
        ),
        csv_text.split_fields("header", rules.separator).alias("fields"),
        F.concat(*other_fields).alias("other_fields"),
    )
    similar_fields = F.filter(
        "fields", lambda field: F.lower(F.translate(field, " ()", "")) == F.lower(name)
    )
    cause = (
        F.when(F.array_contains("other_fields", name), "separator")
        .when(F.array_contains("fields", name), "repeated")
        .when(F.col("similar").isNotNull(), "spelling")
        .when(header.contains("\N{REPLACEMENT CHARACTER}"), "encoding")
        .otherwise("absent")
    )
    with_cause = missing.withColumn("similar", F.get(similar_fields, 0)).withColumn(
        "cause", cause
    )
    found_name = F.when(F.col("cause") == "spelling", F.col("similar"))
    return with_cause.select(
        "path", "required_name", "cause", found_name.alias("found_name")
    )
