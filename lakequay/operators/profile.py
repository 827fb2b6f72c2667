"""What a file is: its header, columns, size and verdict.

A *profile* has one row per file with ``header`` and ``row_count``. It comes from a folder (see
``sources.csv_files``) or, here, from a table of lines with ``file_id``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakequay.config import CsvRules
from lakequay.functions import csv_text, names
from lakequay.operators.columns import with_computed_once
from lakequay.operators.joins import lookup_join, filter_by_batch_keys
from lakequay.session import freeze_and_measure

# So few lines of each file are joined as they are; of more, the headers are picked out first.
_HEADER_SCAN_LINES = 16


def line_chunk_id() -> Column:
    """Cuts a file into stretches of at most 16,384 lines, since line numbers are unique."""
    return F.shiftright("line_no", 14)


def _line_counts(lines: DataFrame) -> DataFrame:
    """Per file, numbers only, so that they are summed up in a hash table and no line is sorted.

    A line with nothing but a byte-order mark is blank only if it opens the file. That is not known
    until all of the file's lines are seen, so such lines stay apart in the first aggregate.
    """
    line, line_no = F.col("line"), F.col("line_no")
    bare_mark = line.startswith(csv_text.BYTE_ORDER_MARK) & ~csv_text.is_filled(
        F.substr(line, F.lit(2))
    )
    pieces = (
        lines.withColumn("filled_no", F.when(csv_text.is_filled(line), line_no))
        .groupBy("file_id", F.when(bare_mark, line_no).alias("mark_no"))
        .agg(
            F.min(line_no).alias("first_no"),
            F.sum(F.octet_length(line) + 1).alias("byte_count"),
            F.count("filled_no").alias("filled_count"),
            F.min("filled_no").alias("header_no"),
        )
        .withColumn("first_no", F.min("first_no").over(Window.partitionBy("file_id")))
    )
    counts = ~F.col("mark_no").eqNullSafe(F.col("first_no"))
    return pieces.groupBy("file_id", "first_no").agg(
        F.sum("byte_count").alias("byte_count"),
        F.sum(F.when(counts, F.col("filled_count"))).alias("filled_count"),
        F.min(F.when(counts, F.col("header_no"))).alias("header_no"),
    )


def profile_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``header``, ``header_no``, ``row_count`` and ``byte_count`` to ``files``.

    One scan counts. A second fetches the headers, and passes on no line that lies beyond them all.
    """
    header_no = F.col("header_no")
    place = ["file_id", "header_no"]
    counted, (first, last) = freeze_and_measure(
        files.join(_line_counts(lines), "file_id", "left"),
        F.min(header_no),
        F.max(header_no),
    )
    first, last = first or 0, last or 0
    tops = lines.withColumnRenamed("line_no", "header_no").filter(
        header_no.between(first, last)
    )
    if last - first > _HEADER_SCAN_LINES:
        tops = filter_by_batch_keys(tops, counted, place)
    text = csv_text.strip_line_ending(F.col("line"))
    marked = (header_no == F.col("first_no")) & text.startswith(
        csv_text.BYTE_ORDER_MARK
    )
    return counted.join(tops, place, "left").select(
        *files.columns,
        F.when(marked, F.substr(text, F.lit(2))).otherwise(text).alias("header"),
        "header_no",
        F.greatest(F.col("filled_count") - 1, F.lit(0)).alias("row_count"),
        F.coalesce("byte_count", F.lit(0)).alias("byte_count"),
    )


def get_data_lines(profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """The data rows of the profiled files, without line ends, each with its file's profile."""
    filled = lines.filter(csv_text.is_filled(F.col("line")))
    rows = lookup_join(filled, profiles, ["file_id"], line_chunk_id(), "inner")
    below_header = rows.filter(F.col("line_no") > F.col("header_no"))
    return below_header.withColumn("line", csv_text.strip_line_ending(F.col("line")))


def with_header_columns(files: DataFrame, separator: str) -> DataFrame:
    """Add the ``columns`` that ``header`` names, and the ``curated_columns`` they become."""
    named = with_computed_once(
        files, "columns", csv_text.column_names("header", separator)
    )
    return named.withColumn(
        "curated_columns", F.transform("columns", names.curated_name)
    )


def with_layout(files: DataFrame, rules: CsvRules) -> DataFrame:
    """Add the columns, the ``missing_columns`` if any, and whether the file is ``writable``."""
    missing = csv_text.missing_names(F.col("columns"), rules.required)
    return with_header_columns(files, rules.separator).withColumns(
        {
            "missing_columns": csv_text.format_bracketed_names(missing),
            "writable": csv_text.is_writable("curated_columns"),
        }
    )


def with_status(
    profiles: DataFrame, rules: CsvRules, has_rows: Column | None = None
) -> DataFrame:
    """Add the layout and the ``status``: ``empty``, else ``invalid``, else ``validated``.

    The first check that fails decides, so ``missing_columns`` is kept for invalid files only.
    ``has_rows`` is for files whose rows were not counted.
    """
    if has_rows is None:
        has_rows = F.col("row_count") > 0
    status = (
        F.when(~has_rows, "empty")
        .when(F.col("missing_columns").isNotNull(), "invalid")
        .otherwise("validated")
    )
    return with_layout(profiles, rules).withColumns(
        {
            "status": status,
            "missing_columns": F.when(has_rows, F.col("missing_columns")),
        }
    )


def is_validated() -> Column:
    return F.col("status") == "validated"


def is_convertible() -> Column:
    """Whether a file with a status may be written as its ``dataset``."""
    return (
        is_validated()
        & F.col("writable")
        & names.is_valid_dataset_name(F.col("dataset"))
    )


def outcome(overwrites: Column) -> Column:
    """The message code for converting a file with a status; null unless it is validated."""
    written = F.when(overwrites, "converted_overwrite").otherwise("converted")
    return F.when(is_convertible(), written).when(is_validated(), "conversion_failed")
