"""Suggest a mapping from an upload's columns to the required columns, based on their values.

The model is naive Bayes over a few column features. Values are grouped by pattern (``shape``): the
decimal places of a number, or other text with its digits and words masked. Each pattern has two
features (``traits``): the typical magnitude of its numbers and their typical row-to-row delta.
Validated files provide the frequency of each pattern and feature in each required column. All sums
are over integers, so the result is deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakequay.config import CsvRules
from lakequay.functions import csv_text
from lakequay.functions.cells import recorded_number
from lakequay.operators import profile
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.session import checkpoint

# Total weight per column, split across its patterns, so that large files do not dominate.
_COLUMN_WEIGHT = 1_000_000
# Smoothing: a feature outweighs its pattern's prior once seen in about this many columns.
_PRIOR_WEIGHT = 10 * _COLUMN_WEIGHT
# Features are binned on a log scale; widths are in hundredths of a natural log unit.
_BIN_WIDTHS = {"size": 15, "step": 20}


def _value_pattern(value: Column, number: Column) -> Column:
    decimal_pos = F.instr(value, ".") + F.instr(value, ",")
    decimals = F.when(
        decimal_pos > 0, F.length(F.rtrim(value)) - decimal_pos
    ).otherwise(0)
    masked = F.regexp_replace(F.translate(value, "012345678", "9" * 9), r"\p{L}+", "a")
    return F.when(number.isNotNull(), decimals).otherwise(F.xxhash64(masked))


def _binned_feature(name: str, value: Column) -> Column:
    """Bin the mean of the log-scaled (asinh) values, which is robust to a few outliers."""
    log_value = (F.asinh(value) * 100).try_cast("int")
    mean = F.try_divide(F.sum(log_value), F.count(log_value))
    return F.concat_ws(":", F.lit(name), F.floor(mean / _BIN_WIDTHS[name]))


def _extract_column_features(
    files: DataFrame, lines: DataFrame, separator: str
) -> DataFrame:
    """Compute the ``weight`` and features (``traits``) per file, column and value pattern."""
    rows = profile.get_data_lines(
        files.select("file_id", "header_no", "row_count"), lines
    )
    chunk_window = Window.partitionBy("file_id", "stretch").orderBy("line_no")
    parsed = (
        rows.withColumn("stretch", profile.line_chunk_id())
        .repartition("file_id", "stretch")
        .withColumn("value", csv_text.split_fields("line", separator))
        .withColumn("number", F.transform("value", recorded_number))
        .withColumn("before", F.coalesce(F.lag("number").over(chunk_window), F.array()))
    )
    cells = parsed.select(
        "file_id",
        "row_count",
        F.posexplode(F.arrays_zip("value", "number", "before")).alias(
            "column_no", "cell"
        ),
    )
    number = F.col("cell.number")
    delta_in_tenths = F.abs(number - F.col("cell.before")) * 10
    pattern = _value_pattern(F.col("cell.value"), number).alias("shape")
    return cells.groupBy("file_id", "row_count", "column_no", pattern).agg(
        F.ceil(F.count("*") / F.col("row_count") * _COLUMN_WEIGHT).alias("weight"),
        F.array(
            _binned_feature("size", number), _binned_feature("step", delta_in_tenths)
        ).alias("traits"),
    )


def _train_model(training_data: DataFrame) -> DataFrame:
    """Estimate the prior (``chance``) and feature ``lifts`` per required column and pattern."""
    group_keys = ["required_name", "shape"]
    is_match = F.col("column_name") == F.col("required_name")
    features = training_data.withColumn("trait", F.explode("traits"))
    per_feature = features.groupBy(*group_keys, "trait").agg(
        F.sum(F.when(is_match, F.col("weight")).otherwise(0)).alias("hits"),
        F.sum("weight").alias("seen"),
    )
    # Feature bins have low cardinality, so all bins for a pattern fit in a map.
    bins = F.map_from_entries(
        F.collect_list(F.struct("trait", F.struct("hits", "seen")))
    )
    per_pattern = per_feature.groupBy(group_keys).agg(
        (F.sum("hits") / F.sum("seen")).alias("chance"), bins.alias("bins")
    )

    def compute_lift(_: Column, counts: Column) -> Column:
        return (counts["hits"] / F.col("chance") + _PRIOR_WEIGHT) / (
            counts["seen"] + _PRIOR_WEIGHT
        )

    lifts = F.transform_values("bins", compute_lift).alias("lifts")
    return per_pattern.filter(F.col("chance") > 0).select(*group_keys, "chance", lifts)


def suggest_columns(
    raw_files: DataFrame, uploads: DataFrame, lines: DataFrame, rules: CsvRules
) -> DataFrame:
    """Return the best match and its ``score`` for each non-empty upload and required column.

    The model is trained on validated raw files only. Scoring ignores the upload's column names, and
    ties go to the leftmost column. The score is that column's share of the evidence in its file.
    """
    raw_ids = raw_files.selectExpr("file_id", "true AS is_raw").distinct()
    all_ids = raw_ids.join(
        uploads.selectExpr("file_id", "true AS is_upload"), "file_id", "full"
    )
    files = checkpoint(
        profile.with_status(profile.profile_lines(all_ids, lines), rules)
        .withColumn("teaches", F.col("is_raw") & profile.is_validated())
        .select("file_id", "header_no", "row_count", "columns", "is_upload", "teaches")
    ).filter("is_upload OR teaches")
    columns = files.select(
        "file_id",
        "is_upload",
        "teaches",
        F.posexplode("columns").alias("column_no", "column_name"),
    )
    features = checkpoint(
        _extract_column_features(files, lines, rules.separator).join(
            columns.hint("merge"), ["file_id", "column_no"]
        )
    ).withColumn("required_name", F.explode(F.lit(list(rules.required))))

    model = _train_model(features.filter("teaches"))
    upload_features = features.filter("is_upload")
    joined = lookup_join(
        upload_features, model, ["required_name", "shape"], salt_from_columns("file_id")
    )
    evidence = F.aggregate(
        "traits",
        F.col("weight") * F.coalesce("chance", F.lit(0.0)),
        lambda acc, feature: acc
        * F.coalesce(F.try_element_at("lifts", feature), F.lit(1.0)),
    )
    candidates = joined.groupBy(
        "file_id", "required_name", "column_no", "column_name"
    ).agg(F.sum(F.ceil(evidence)).alias("evidence"))
    best = candidates.groupBy("file_id", "required_name").agg(
        F.min(F.struct(-F.col("evidence"), "column_no", "column_name")).alias("best"),
        F.coalesce(
            F.try_divide(F.max("evidence"), F.sum("evidence")), F.lit(0.0)
        ).alias("score"),
    )
    return best.select(
        "file_id", "required_name", "best.column_no", "best.column_name", "score"
    )
