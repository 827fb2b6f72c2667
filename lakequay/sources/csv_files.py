"""Read any number of CSV files, each with its own header, without shuffling their content.

``files_df`` has one row per file with ``uri`` and ``byte_count``; other columns pass through.
Tasks fetch byte blocks along with the file header; lines, quotes and names are parsed in SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakequay.config import CsvRules
from lakequay.functions import csv_text
from lakequay.operators.profile import with_header_columns
from lakequay.session import without_size_estimate
from lakequay.sources import csv_blocks, storage
from lakequay.sources.storage import BLOCK_BYTES, split_into_parts


def read_file(
    spark: SparkSession, path: str, separator: str = CsvRules.separator
) -> DataFrame:
    """Read a single file as string columns using Spark's built-in CSV reader."""
    uri = storage.without_globs(storage.qualify_path(spark, path))
    return spark.read.csv(uri, header=True, sep=separator, encoding="UTF-8")


def _map_blocks(
    parts_df: DataFrame,
    read_fn: Callable,
    output_schema: str,
    block_bytes: int,
    key: str = "uri",
) -> DataFrame:
    repartitioned_df = storage.repartition_parts(parts_df, key)
    arg_cols = ["uri", "byte_count", "start", "stop"]
    return storage.map_files(
        repartitioned_df, partial(read_fn, block_bytes), arg_cols, output_schema
    )


def _read_block_lines(
    parts_df: DataFrame, block_bytes: int, key: str = "uri"
) -> DataFrame:
    output_schema = "block bigint, header string, content binary"
    blocks_df = _map_blocks(
        parts_df, csv_blocks.fetch_rows, output_schema, block_bytes, key
    )
    lines = csv_text.split_non_blank_lines(F.col("content").cast("string"))
    return blocks_df.withColumn("lines", lines).drop("content")


def _count_block_rows(parts_df: DataFrame, block_bytes: int) -> DataFrame:
    output_schema = "block bigint, header string, size bigint"
    return _map_blocks(parts_df, csv_blocks.count_rows, output_schema, block_bytes)


def peek_files(files_df: DataFrame) -> DataFrame:
    """Add ``header`` and ``has_rows``, reading each file only up to its first data row."""
    repartitioned_df = storage.repartition_for_io(files_df, "uri")
    return storage.map_files(
        repartitioned_df, csv_blocks.peek, ["uri"], "header string, has_rows boolean"
    )


def profile_files(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add each file's ``header`` and ``row_count``, shuffling one count per file and task."""
    blocks_df = _count_block_rows(split_into_parts(files_df, block_bytes), block_bytes)
    return blocks_df.groupBy(*files_df.columns, "header").agg(
        F.sum("size").alias("row_count")
    )


def read_blocks(
    files_df: DataFrame, key: str = "uri", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per block with ``part``, ``header`` and data ``lines``; at least one per file.

    ``key`` must be unique in ``files_df``. Each part's blocks are contiguous and in file order.
    """
    return _read_block_lines(split_into_parts(files_df, block_bytes), block_bytes, key)


def read_lines(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read every raw ``line``, including blank lines and headers, with an increasing ``line_no``.

    Lines are numbered from their block's offset, which leaves gaps but keeps blocks independent.
    """
    parts_df = split_into_parts(without_size_estimate(files_df), block_bytes)
    blocks_df = _map_blocks(
        parts_df, csv_blocks.fetch_lines, "offset bigint, content binary", block_bytes
    )
    lines = F.posexplode(csv_text.split_lines(F.col("content").cast("string"))).alias(
        "at", "line"
    )
    line_no = (F.col("offset") + F.col("at") + 1).alias("line_no")
    return blocks_df.select("*", lines).select(*files_df.columns, line_no, "line")


def _with_row_offsets(parts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Add the row offset (``before_part``) and block row counts (``sizes``) for multi-block files.

    A part has at most 128 blocks, and a terabyte has 8,192 parts, so both groups stay small.
    """
    blocks_df = _count_block_rows(
        parts_df.filter(F.col("byte_count") > block_bytes), block_bytes
    )
    counts_df = blocks_df.groupBy("uri", "part").agg(
        F.collect_list(F.struct("block", "size")).alias("sizes"),
        F.sum("size").alias("size"),
    )
    row_offset = F.sum("size").over(Window.partitionBy("uri").orderBy("part")) - F.col(
        "size"
    )
    offsets_df = counts_df.select(
        "uri", "part", "sizes", row_offset.alias("before_part")
    )
    return parts_df.join(offsets_df, ["uri", "part"], "left")


def read_rows(
    files_df: DataFrame,
    separator: str,
    column_mapping: Mapping[str, str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read each data row with its 1-based ``row_no``, its file's ``columns`` and its ``fields``.

    Fields beyond the header are dropped, and ``value_count`` counts the remaining non-null fields.
    ``column_mapping`` maps additional output columns to source columns. Source names must match
    exactly; a missing column yields null.
    """
    column_indexes = {
        output_col: F.array_position("columns", source_col).cast("int") - 1
        for output_col, source_col in (column_mapping or {}).items()
    }
    parts_df = _with_row_offsets(
        split_into_parts(without_size_estimate(files_df), block_bytes), block_bytes
    )
    preceding_blocks = F.filter("sizes", lambda block: block["block"] < F.col("block"))
    row_offset = F.aggregate(
        preceding_blocks, "before_part", lambda acc, block: acc + block["size"]
    )
    blocks_df = _read_block_lines(parts_df, block_bytes).withColumn(
        "ahead", F.coalesce(row_offset, F.lit(0))
    )
    # With an inner explode, Spark would split each block a second time to check it is non-empty.
    lines_df = (
        with_header_columns(blocks_df, separator)
        .withColumns(column_indexes)
        .select("*", F.posexplode_outer("lines").alias("at", "line"))
        .filter(F.col("line") != "")
    )
    raw_fields = F.slice(
        csv_text.split_field_strings("line", separator), 1, F.size("columns")
    )
    return lines_df.withColumn("texts", raw_fields).select(
        *files_df.columns,
        (F.col("ahead") + F.col("at") + 1).alias("row_no"),
        "columns",
        F.transform("texts", csv_text.field_value).alias("fields"),
        F.size(F.array_remove("texts", "")).alias("value_count"),
        *(
            csv_text.field_value(F.get("texts", name)).alias(name)
            for name in column_indexes
        ),
    )
