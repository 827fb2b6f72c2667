"""Profile curated datasets from rows with ``dataset`` and ``cells`` columns.

Every aggregate here uses partial aggregation, so a very large dataset does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.config import SPEED_COLUMN, TIME_COLUMN
from lakequay.functions.cells import (
    cell_value,
    is_number,
    is_time_of_day,
    recorded_number,
    parse_timestamp,
    format_timestamp,
)
from lakequay.operators.columns import with_computed_once

# 2^14 registers give a standard error of 0.8%; low-cardinality counts are almost exact.
_SKETCH_BITS = 14


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.select("dataset", F.inline("cells")).withColumnRenamed(
        "name", "column_name"
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Return the ordinal position, row count and non-null count per dataset and column."""
    cells = df.select("dataset", F.posexplode("cells").alias("column_no", "cell"))
    return cells.groupBy("dataset", F.col("cell.name").alias("column_name")).agg(
        F.min("column_no").alias("column_no"),
        F.count("*").alias("row_count"),
        F.count("cell.value").alias("value_count"),
    )


def column_catalog(df: DataFrame) -> DataFrame:
    """Return the dataset count, row count and completeness statistics per column name."""
    per_dataset = (
        _explode_cells(df)
        .groupBy("column_name", "dataset")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("value_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return per_dataset.groupBy("column_name").agg(
        F.count("*").alias("dataset_count"),
        F.sum("row_count").alias("row_count"),
        F.sum(F.col("row_count") - F.col("value_count")).alias("null_count"),
        F.count_if(F.col("value_count") == 0).alias("dead_dataset_count"),
        F.max("max_length").alias("max_length"),
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count per dataset and column."""
    # Hash the values first: the HLL sketch would skip empty strings, which count as values here.
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
    return (
        _explode_cells(df)
        .groupBy("dataset", "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.least(estimate, F.count("value")).alias("distinct_estimate"),
        )
    )


def infer_column_types(df: DataFrame, min_percent: int = 90) -> DataFrame:
    """Infer the ``value_type`` matching at least ``min_percent`` of values, per dataset and column.

    The type is ``integer``, ``decimal``, ``timestamp`` or ``time``, falling back to ``text``, or
    null if the column has no values. Casting to it would lose ``misfit_count`` values, plus another
    ``comma_count`` unless their decimal commas are replaced first.
    """
    value = F.col("value")
    separator = F.when(value.contains(","), "comma").when(value.contains("."), "point")
    value_format = (
        F.when(is_number(value), separator.otherwise("whole"))
        .when(parse_timestamp(value).isNotNull(), "timestamp")
        .when(is_time_of_day(value), "time")
    )
    formats = ("whole", "point", "comma", "timestamp", "time")
    cells = _explode_cells(df).withColumn("form", value_format)
    format_counts = cells.groupBy("dataset", "column_name").agg(
        F.count(value).alias("value_count"),
        *(F.count_if(F.col("form") == name).alias(name) for name in formats),
    )
    value_count = F.col("value_count")
    decimal_count = F.col("point") + F.col("comma")
    match_count = F.greatest(
        F.col("whole") + decimal_count, F.col("timestamp"), F.col("time")
    )
    meets_threshold = 100 * match_count >= min_percent * value_count
    value_type = (
        F.when(~meets_threshold, "text")
        .when(match_count == F.col("timestamp"), "timestamp")
        .when(match_count == F.col("time"), "time")
        .when(decimal_count > 0, "decimal")
        .otherwise("integer")
    )
    return format_counts.select(
        "dataset",
        "column_name",
        F.when(value_count > 0, value_type).alias("value_type"),
        value_count,
        F.when(meets_threshold, value_count - match_count)
        .otherwise(0)
        .alias("misfit_count"),
        F.when(value_type == "decimal", F.col("comma"))
        .otherwise(0)
        .alias("comma_count"),
    )


def dataset_summary(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each dataset's row count and statistics for its valid timestamps and speeds.

    ``extra_aggs`` are additional aggregates over ``cells``, computed in the same pass.
    """
    cells = F.col("cells")
    raw_values = F.struct(
        cell_value(cells, TIME_COLUMN).alias("time"),
        cell_value(cells, SPEED_COLUMN).alias("speed"),
    )
    readings = with_computed_once(df, "written", raw_values).withColumns(
        {
            "time": parse_timestamp(F.col("written.time")),
            "speed": recorded_number(F.col("written.speed")),
        }
    )
    return readings.groupBy("dataset").agg(
        F.count("*").alias("row_count"),
        F.count("time").alias("time_count"),
        format_timestamp(F.min("time")).alias("first_time"),
        format_timestamp(F.max("time")).alias("last_time"),
        F.count("speed").alias("speed_count"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("speed").alias("mean_speed"),
        *extra_aggs,
    )
