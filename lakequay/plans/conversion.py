"""Jobs that convert CSV files to Parquet datasets."""

from __future__ import annotations

import posixpath
import secrets
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import CsvRules, Inbox, Lake
from lakequay.functions import csv_text, names
from lakequay.functions.locations import (
    dataset_folder,
    target_location,
    resolve_zone_path,
)
from lakequay.operators import notices, profile
from lakequay.operators.diagnostics import OTHER_SEPARATORS
from lakequay.operators.joins import (
    with_membership_flag,
    lookup_join,
    get_latest_per_key,
    salt_from_columns,
)
from lakequay.operators.requests import REQUEST_ORDER, conversion_outcomes
from lakequay.operators.sequence import last_per_key
from lakequay.operators.uploads import OLDEST_FIRST, pending_uploads
from lakequay.operators.zones import with_dataset
from lakequay.plans import state
from lakequay.session import checkpoint
from lakequay.sources import csv_files, datasets, listing, storage
from lakequay.sources.message_log import MessageLog
from lakequay.sources.snapshot import SCHEMAS


def convert_files(files: DataFrame, folder: str, separator: str) -> DataFrame:
    """Write each writable file as its ``dataset``, at its ``target`` path under ``folder``.

    Targets must be distinct. Runs in a single pass without shuffling file content, regardless of
    the number of files and layouts. Column names come from each file's header unless ``files`` has
    ``renamed_columns``. Returns the ``dataset``, ``uri`` and ``row_count`` of each written file.
    """
    optional_columns = [name for name in ("renamed_columns",) if name in files.columns]
    sources = files.select("uri", "byte_count", "target", "dataset", *optional_columns)
    blocks = csv_files.read_blocks(sources, key="target")
    if optional_columns:
        with_columns = blocks.withColumnRenamed("renamed_columns", "curated_columns")
    else:
        with_columns = profile.with_header_columns(blocks, separator)
    rows = with_columns.filter(csv_text.is_writable("curated_columns")).select(
        "target",
        "dataset",
        "uri",
        "part",
        F.col("curated_columns").alias("columns"),
        csv_text.unquote_lines("lines", separator).alias("lines"),
        F.lit(separator).alias("separator"),
    )
    return datasets.write_targets(rows, folder, ["dataset", "uri"]).drop("target")


def convert_to_datasets(files: DataFrame, folder: str, separator: str) -> DataFrame:
    """Convert each writable file and return each written ``dataset`` with its ``row_count``."""
    files_with_target = files.withColumn("target", dataset_folder(F.col("dataset")))
    return convert_files(files_with_target, folder, separator).drop("uri")


def csv_to_parquet(
    spark: SparkSession, source: str, target: str, rules: CsvRules = CsvRules()
) -> DataFrame:
    """Convert a CSV file to the dataset ``target``, or a folder's files to datasets in ``target``.

    No validation is performed. All rows and values are preserved as strings under curated column
    names, and an existing dataset is fully overwritten. Files that cannot be written as Parquet are
    skipped. Returns each written ``dataset`` and its ``row_count``.
    """
    files = listing.list_csv_files(spark, source).withColumn(
        "dataset", names.stem(F.col("name"))
    )
    if not listing.is_file(spark, source):
        latest_files = last_per_key(files, ["dataset"], ["stored_at", "name"])
        return convert_to_datasets(latest_files, target, rules.separator)
    folder, name = posixpath.split(storage.qualify_path(spark, target))
    files_with_target = files.withColumns(
        {"target": F.lit(name), "dataset": names.stem(F.lit(name))}
    )
    return convert_files(files_with_target, folder, rules.separator).drop("uri")


def replace_datasets(spark: SparkSession, inbox: Inbox, lake: Lake) -> DataFrame:
    """Load the latest convertible upload of each dataset directly from the inbox.

    Returns every ``dataset`` in the curated zone with its ``uri`` and the ``action`` taken:
    ``added``, ``replaced`` or ``kept``. Kept datasets are not modified.
    """
    uploads = pending_uploads(listing.list_uploads(spark, inbox))
    files = uploads.select("dataset", *OLDEST_FIRST, "uri", "byte_count")
    files_with_status = profile.with_status(
        csv_files.peek_files(files), lake.rules, F.col("has_rows")
    )
    latest_uploads = last_per_key(
        files_with_status.filter(profile.is_convertible()).select(files.columns),
        ["dataset"],
        OLDEST_FIRST,
    )
    existing = datasets.list_datasets(spark, lake.curated_folder).toDF(
        "dataset", "existing_uri"
    )
    all_datasets = checkpoint(latest_uploads.join(existing, "dataset", "full"))
    has_upload = F.col("uri").isNotNull()
    convert_to_datasets(
        all_datasets.filter(has_upload), lake.curated_folder, lake.rules.separator
    )
    action = (
        F.when(~has_upload, "kept")
        .when(F.col("existing_uri").isNotNull(), "replaced")
        .otherwise("added")
    )
    uri = F.coalesce("existing_uri", datasets.dataset_uri(spark, lake.curated_folder))
    return all_datasets.select("dataset", action.alias("action"), uri.alias("uri"))


def recover_other_separators(spark: SparkSession, lake: Lake) -> DataFrame:
    """Convert invalid raw files that pass validation with a comma or tab separator.

    Whether a file has rows does not depend on the separator, so its first lines are read only once
    for all separators. Returns each recovered ``dataset``, its ``separator`` and its ``uri``.
    """
    files = csv_files.peek_files(with_dataset(listing.list_raw_files(spark, lake)))
    has_rows = F.col("has_rows")
    invalid = profile.with_status(files, lake.rules, has_rows).filter(
        F.col("status") == "invalid"
    )
    candidates = invalid.select(
        *files.columns, F.lit(None).cast("string").alias("separator")
    )
    for separator_name, separator in OTHER_SEPARATORS.items():
        files_with_status = profile.with_status(
            candidates, replace(lake.rules, separator=separator), has_rows
        )
        first_match = F.coalesce(
            "separator", F.when(profile.is_convertible(), separator_name)
        )
        candidates = files_with_status.select(
            *files.columns, first_match.alias("separator")
        )
    recovered = checkpoint(candidates.filter(F.col("separator").isNotNull()))
    for separator_name, separator in OTHER_SEPARATORS.items():
        matching_files = recovered.filter(F.col("separator") == separator_name)
        convert_to_datasets(matching_files, lake.curated_folder, separator)
    uri = datasets.dataset_uri(spark, lake.curated_folder)
    return recovered.select("dataset", "separator", uri.alias("uri"))


def _latest_successful_requests(
    outcomes: DataFrame, history: DataFrame | None
) -> DataFrame:
    succeeded = F.col("outcome") != "conversion_failed"
    previous_successes = None if history is None else history.filter(succeeded)
    return get_latest_per_key(
        outcomes.filter(succeeded),
        previous_successes,
        "path_to_target_file",
        REQUEST_ORDER,
    )


def _resolve_outcomes(
    requests: DataFrame, history: DataFrame | None, lake: Lake
) -> DataFrame:
    """Add each request's ``outcome`` and flag the latest successful one per target as ``kept``."""
    requests_with_target = requests.filter(F.col("path_to_target_file") != "")
    sources = listing.find_raw_files(
        requests_with_target.selectExpr("path_to_source_file AS path"), lake
    )
    layouts = profile.with_layout(csv_files.peek_files(sources), lake.rules)
    outcomes = checkpoint(conversion_outcomes(requests, layouts.filter("writable")))
    return checkpoint(
        with_membership_flag(
            outcomes,
            _latest_successful_requests(outcomes, history),
            "request_id",
            "kept",
        )
    )


def _requested_location(lake: Lake, output: str | None) -> Column:
    path = F.col("path_to_target_file")
    return target_location(path) if output else resolve_zone_path(path, lake.curated)


def _write_and_count(outcomes: DataFrame, lake: Lake, output: str | None) -> DataFrame:
    """Write ``kept`` requests and add ``row_count``. Only unwritten sources need a count scan."""
    dataset = names.stem(names.file_name(F.col("path_to_target_file")))
    requests_to_write = outcomes.filter("kept").withColumn(
        "target", _requested_location(lake, output)
    )
    folder = output or lake.curated_folder
    written = convert_files(
        requests_to_write.withColumn("dataset", dataset), folder, lake.rules.separator
    )
    sources = outcomes.dropna(subset=["uri"]).groupBy("uri", "byte_count")
    unwritten = sources.agg(F.max("kept").alias("kept")).filter("NOT kept")
    counts = written.select("uri", "row_count").distinct()
    counts = counts.union(csv_files.profile_files(unwritten).select(counts.columns))
    return lookup_join(outcomes, counts, ["uri"], salt_from_columns("request_id"))


def convert_requests(
    requests: DataFrame, lake: Lake, output: str | None = None
) -> DataFrame:
    """Execute the conversion requests that have not been processed yet and notify the user.

    Target paths are resolved under ``output``. Without it, nothing is written outside the curated
    zone: paths in that zone are used as is, and others go under its ``_elsewhere`` folder. Only the
    latest successful request per target is written, unless an earlier run applied a newer one.
    Requests count as processed once their targets are written; resubmit them if the job stops before
    that. Returns ``request_id``, ``outcome``, ``row_count`` and ``kept`` for each processed request.
    """
    spark = requests.sparkSession
    outcome_log = state.conversion_outcomes(spark, lake)

    def process_requests() -> DataFrame:
        new_requests = outcome_log.unseen(
            requests, ["request_id"], rising=["requested_at"]
        )
        return _write_and_count(
            _resolve_outcomes(new_requests, outcome_log.history(), lake), lake, output
        )

    def publish_notifications(run_id: str, processed: DataFrame) -> None:
        messages = notices.conversion_messages(processed, lake.topics)
        MessageLog(spark, lake, "conversion").publish(messages, f"conversion-{run_id}")

    run_ids = outcome_log.serve(process_requests, publish_notifications)
    return outcome_log.read(run_ids).select(
        "request_id", "outcome", "row_count", "kept"
    )


def convert_path(
    spark: SparkSession, source: str, target: str | None, lake: Lake
) -> DataFrame:
    """Run a conversion request for one raw file, by default to the dataset of the same name."""
    target = (
        target
        or f"{lake.curated}/{PurePosixPath(source).stem}{names.PARQUET_EXTENSION}"
    )
    request = (
        secrets.randbits(63),
        datetime.now(UTC),
        source,
        target,
        None,
        None,
        None,
    )
    request_df = spark.createDataFrame([request], SCHEMAS["conversion_requests"])
    location = request_df.select(_requested_location(lake, None)).first()[0]
    target_exists = (
        storage.status(f"{storage.qualify_path(spark, lake.curated_folder)}/{location}")
        is not None
    )
    return convert_requests(
        request_df.withColumn("file_resave_status", F.lit(str(target_exists))), lake
    )


def converted_targets(
    spark: SparkSession, lake: Lake, output: str | None = None
) -> DataFrame:
    """Describe each requested target as stored: request, source, ``columns`` and ``row_count``."""
    applied = state.conversion_outcomes(spark, lake).read_history().filter("kept")
    request_columns = ["path_to_target_file", "request_id", "path_to_source_file"]
    latest_requests = last_per_key(
        applied.select(*request_columns, "requested_at"),
        request_columns[:1],
        REQUEST_ORDER,
    )
    folder = storage.qualify_path(spark, output or lake.curated_folder)
    uri = names.join_path(folder, _requested_location(lake, output))
    return datasets.describe_datasets(
        latest_requests.select(*request_columns, uri.alias("uri"))
    )
