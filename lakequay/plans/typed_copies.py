"""Write a typed copy of each string dataset and quarantine the values that cannot be cast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.functions.cells import parse_timestamp
from lakequay.operators.joins import SALT_BY_POSITION, lookup_join
from lakequay.sources import datasets, storage

QUARANTINE = "quarantine"

_QUARANTINE_SCHEMA = (
    "dataset string, column_name string, column_type string, text_value string"
)
_NUMBER_PATTERN = r"\A[+-]?\d++([.,]\d++)?([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"


def _parse_number(text: Column) -> Column:
    value = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def _normalize_value(value: Column, dtype: Column) -> Column:
    """Format a value as the dataset writer expects for ``dtype``, or return null if invalid."""
    text = F.trim(value)
    return (
        F.when(dtype == "string", value)
        .when(dtype == "double", _parse_number(text).cast("string"))
        .when(dtype == "timestamp", F.unix_micros(parse_timestamp(text)).cast("string"))
        .when(text.rlike(_INTEGER_PATTERN), F.ltrim(text, F.lit("+")))
    )


def infer_majority_types(rows: DataFrame) -> DataFrame:
    """Return a ``type_of`` map per dataset, from column name to inferred type.

    A column gets the type of over half of its non-null values, falling back to string.
    """
    text = F.trim("value")
    cells_df = rows.select("dataset", F.inline("cells"))
    number_count = F.count(_parse_number(text))
    timestamp_count = F.count(parse_timestamp(text))
    numeric_type = F.when(
        F.count_if(text.rlike(_INTEGER_PATTERN)) == number_count, "bigint"
    ).otherwise("double")
    dtype = (
        F.when(2 * number_count > F.count("value"), numeric_type)
        .when(2 * timestamp_count > F.count("value"), "timestamp")
        .otherwise("string")
    )
    column_types_df = cells_df.groupBy("dataset", "name").agg(dtype.alias("kind"))
    type_map = F.map_from_entries(F.collect_list(F.struct("name", "kind")))
    return column_types_df.groupBy("dataset").agg(type_map.alias("type_of"))


def write_typed_copies(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``dataset`` and ``cells`` to ``folder``, typed by :func:`infer_majority_types`.

    Numbers may have a decimal comma and an exponent. Every row and column is preserved. A value
    that does not match its column's type becomes null and is written to the folder's
    ``quarantine`` table, which is also overwritten. Returns the quarantine table.
    """
    typed_df = lookup_join(
        rows, infer_majority_types(rows), ["dataset"], SALT_BY_POSITION, "inner"
    )
    typed_df = typed_df.withColumn(
        "types", F.transform("cells", lambda c: F.col("type_of")[c["name"]])
    )
    normalized_cells = F.zip_with(
        "cells",
        "types",
        lambda cell, dtype: cell.withField(
            "value", _normalize_value(cell.value, dtype)
        ),
    )
    datasets.write_datasets(
        typed_df.select("dataset", normalized_cells.alias("cells"), "types"), folder
    )

    cells_df = typed_df.select(
        "dataset", F.inline(F.arrays_zip("cells.name", "types", "cells.value"))
    )
    cells_df = cells_df.toDF("dataset", "column_name", "column_type", "text_value")
    value = F.col("text_value")
    invalid_df = cells_df.filter(
        value.isNotNull() & _normalize_value(value, F.col("column_type")).isNull()
    )
    datasets.write_table(invalid_df.hint("rebalance"), f"{folder}/{QUARANTINE}")
    return read_quarantine(rows.sparkSession, folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    uri = storage.qualify_path(spark, f"{folder}/{QUARANTINE}")
    return storage.scan_parquet(spark, spark.read.schema(_QUARANTINE_SCHEMA), [uri])


def read_stored_values(spark: SparkSession, folder: str) -> DataFrame:
    """Read all typed and quarantined values, flagging the quarantined ones as ``junk``."""
    values_df = datasets.read_values(datasets.list_datasets(spark, folder))
    quarantine_df = read_quarantine(spark, folder).withColumn("junk", F.lit(True))
    combined_df = values_df.withColumn("junk", F.lit(False)).unionByName(
        quarantine_df, allowMissingColumns=True
    )
    metadata_columns = ["dataset", "column_name", "column_type"]
    return combined_df.select(
        *metadata_columns, "junk", "number_value", "time_value", "text_value"
    )
