"""Expressions for parsing, validating and normalizing file, dataset and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CSV_EXTENSION = ".csv"
PARQUET_EXTENSION = ".parquet"

# The longest entry name that HDFS and common POSIX file systems accept.
MAX_NAME_BYTES = 255

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def file_name(path: Column) -> Column:
    """Return the last path segment, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """Strip the last extension. Leading dots don't start an extension, so ``.csv`` is unchanged."""
    return F.regexp_replace(name, r"(?s)\A(\.*+[^.].*)\.[^.]*\z", "$1")


def clean_stem(uploaded_stem: Column) -> Column:
    """Trim whitespace and replace each run of n spaces with ceil(n/2) underscores."""
    stripped = F.regexp_replace(
        uploaded_stem, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return F.regexp_replace(stripped, " {1,2}", "_")


def curated_name(column_name: Column) -> Column:
    """Normalize a column name for Parquet: drop parentheses and replace spaces with underscores."""
    return F.translate(column_name, " ()", "_")


def with_curated_names(df: DataFrame) -> DataFrame:
    """Rename all DataFrame columns using the :func:`curated_name` rules, in one projection."""
    return df.toDF(
        *(name.translate(str.maketrans(" ", "_", "()")) for name in df.columns)
    )


def is_hidden(name: Column) -> Column:
    """Whether Spark and Hadoop tools skip a file or folder with this name."""
    return name.startswith(".") | name.startswith("_")


def is_pending(path: Column) -> Column:
    """Whether an inbox path is eligible for ingestion: a non-hidden, top-level ``.csv`` file."""
    return path.endswith(CSV_EXTENSION) & ~path.contains("/") & ~is_hidden(path)


def is_valid_entry_name(name: Column) -> Column:
    """Whether ``name`` is a valid file or folder name."""
    is_single_segment = name.rlike(r"\A(?!\.\.?\z)[^/\x00]+\z")
    return is_single_segment & (F.octet_length(name) <= MAX_NAME_BYTES)


def is_valid_dataset_name(name: Column) -> Column:
    """Whether ingestion may publish a dataset under this name."""
    return (name != "") & ~is_hidden(name)


def add_suffix(name: Column, suffix: str) -> Column:
    return F.concat(name, F.lit(suffix))


def remove_suffix(name: Column, suffix: str) -> Column:
    """Remove ``suffix`` from ``name``, which must end with it."""
    return F.left(name, F.length(name) - len(suffix))


def join_path(folder: str, name: Column) -> Column:
    """Join ``folder`` and ``name`` into a path."""
    return F.concat(F.lit(f"{folder}/"), name)
