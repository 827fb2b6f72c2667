"""Results, ordering and lineage of validation and conversion requests.

A request may be logged more than once; rows with the same ``request_id`` are duplicates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.functions import names
from lakequay.functions.times import seconds_between
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.operators.sequence import with_window_columns
from lakequay.operators.uploads import count_entries_per_dataset

REQUEST_ORDER = ("requested_at", "request_id")


def request_verdicts(
    requests: DataFrame, file_statuses: DataFrame, target_entries: DataFrame, lake: Lake
) -> DataFrame:
    """Resolve deduplicated validation requests against the ``status`` of the raw files.

    Checks run in order (path given, file exists, has rows, has columns) and the first failure sets
    the status. Also adds the conversion target path and an ``overwrites`` flag.
    """
    path = F.col("path_to_file")
    files = file_statuses.select(
        F.col("path").alias("path_to_file"), "status", "row_count", "missing_columns"
    )
    with_dataset = requests.withColumn("source_file", names.file_name(path)).withColumn(
        "dataset", names.stem(F.col("source_file"))
    )
    path_results = (
        with_dataset.select("path_to_file", "dataset")
        .distinct()
        .join(files, "path_to_file", "left")
        .join(count_entries_per_dataset(target_entries), "dataset", "left")
        .drop("dataset")
    )
    target_file = names.add_suffix(F.col("dataset"), names.PARQUET_EXTENSION)
    fallback_status = F.when(path.isNull(), "missing_parameter").otherwise("not_found")
    return lookup_join(
        with_dataset, path_results, ["path_to_file"], salt_from_columns("request_id")
    ).select(
        *requests.columns,
        F.coalesce("status", fallback_status).alias("status"),
        "row_count",
        "missing_columns",
        "source_file",
        names.join_path(lake.curated, target_file).alias("path_to_target_file"),
        F.when(path.isNotNull(), F.col("entry_count").isNotNull()).alias("overwrites"),
    )


def build_conversion_requests(validation_results: DataFrame) -> DataFrame:
    """Build a conversion request for each validated request, reusing its id and timestamp."""
    return validation_results.filter(F.col("status") == "validated").select(
        "request_id",
        "requested_at",
        F.col("path_to_file").alias("path_to_source_file"),
        "path_to_target_file",
        "source_file",
        names.file_name(F.col("path_to_target_file")).alias("target_file"),
        F.col("overwrites").cast("string").alias("file_resave_status"),
    )


def conversion_outcomes(requests: DataFrame, writable_files: DataFrame) -> DataFrame:
    """Add ``outcome`` and the source's ``uri`` and size to deduplicated conversion requests.

    No validation is applied: a request succeeds if it has a target and its source is writable. The
    caller's overwrite flag only affects the message code.
    """
    sources = writable_files.selectExpr(
        "path AS path_to_source_file", "uri", "byte_count"
    )
    is_success = F.col("uri").isNotNull() & (F.col("path_to_target_file") != "")
    outcome = (
        F.when(
            is_success & F.col("file_resave_status").rlike(r"(?i)\Atrue\z"),
            "converted_overwrite",
        )
        .when(is_success, "converted")
        .otherwise("conversion_failed")
    )
    return lookup_join(
        requests, sources, ["path_to_source_file"], salt_from_columns("request_id")
    ).withColumns({"outcome": outcome, "uri": F.when(is_success, F.col("uri"))})


def find_requests_without_path(requests: DataFrame) -> DataFrame:
    """Find distinct validation requests with a null path. An empty string counts as a path."""
    return (
        requests.filter(F.col("path_to_file").isNull())
        .select(*REQUEST_ORDER)
        .distinct()
    )


def find_missing_paths(requests: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Find requested paths that match no raw file, with request counts and first and last times."""
    with_path = requests.filter(F.col("path_to_file").isNotNull()).distinct()
    paths = with_path.groupBy("path_to_file").agg(
        F.count("*").alias("request_count"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return paths.join(raw_files, F.col("path_to_file") == F.col("path"), "left_anti")


def find_double_triggers(
    requests: DataFrame, interval: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find validation requests made within ``interval`` of the previous one for the same path."""
    with_path = requests.filter(F.col("path_to_file").isNotNull())
    windowed = with_window_columns(
        with_path.select("path_to_file", *REQUEST_ORDER).distinct(),
        keys=["path_to_file"],
        order=REQUEST_ORDER,
        previous={"previous": F.struct(*REQUEST_ORDER)},
    )
    gaps = windowed.select(
        "request_id",
        "path_to_file",
        F.col("previous.request_id").alias("previous_request_id"),
        seconds_between(F.col("previous.requested_at"), F.col("requested_at")).alias(
            "gap_seconds"
        ),
    )
    return gaps.filter(F.col("gap_seconds") <= interval.total_seconds())


def build_conversion_lineage(
    conversions: DataFrame, validations: DataFrame
) -> DataFrame:
    """Match each conversion request to its source's latest validation request at or before it.

    This as-of join avoids pairwise matching by unioning both logs into one sequence per path.
    """

    def to_events(
        requests: DataFrame, path_column: str, is_conversion: bool
    ) -> DataFrame:
        # The struct makes a null path a non-null key; no validation has it, so it stays unmatched.
        return requests.select(
            F.struct(F.col(path_column).alias("path")).alias("source"),
            *REQUEST_ORDER,
            F.lit(is_conversion).alias("is_conversion"),
        )

    with_path = validations.filter(F.col("path_to_file").isNotNull())
    events = to_events(with_path, "path_to_file", False).union(
        to_events(conversions, "path_to_source_file", True)
    )
    windowed = with_window_columns(
        events.distinct(),
        keys=["source"],
        order=["requested_at", "is_conversion", "request_id"],
        previous={
            "validation": F.when(~F.col("is_conversion"), F.struct(*REQUEST_ORDER))
        },
    )
    gap = seconds_between(F.col("validation.requested_at"), F.col("requested_at"))
    return windowed.filter("is_conversion").select(
        "request_id",
        F.col("validation.request_id").alias("validation_request_id"),
        gap.alias("gap_seconds"),
    )


def find_conflicting_targets(conversions: DataFrame) -> DataFrame:
    """Find targets requested from multiple sources, with the most recently requested source."""
    source = F.col("path_to_source_file")
    target = F.col("path_to_target_file")
    with_paths = conversions.filter(source.isNotNull() & (target != ""))
    deduplicated = with_paths.select(target, source, *REQUEST_ORDER).distinct()
    pairs = deduplicated.groupBy(target, source).agg(
        F.count("*").alias("request_count"),
        F.max(F.struct(*REQUEST_ORDER)).alias("last"),
    )
    targets = pairs.groupBy(target).agg(
        F.count("*").alias("source_count"),
        F.sum("request_count").alias("request_count"),
        F.max_by(source, "last").alias("last_source"),
        F.max("last.requested_at").alias("last_requested_at"),
    )
    return targets.filter(F.col("source_count") > 1)
