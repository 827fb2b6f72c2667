"""Upload queue operators: pending uploads, processing order and destination paths."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.functions import names
from lakequay.functions.times import seconds_between, utc_day
from lakequay.operators import profile
from lakequay.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    salt_from_columns,
)
from lakequay.operators.sequence import with_window_columns

OLDEST_FIRST = ("modified_at", "path", "file_id")
ARRIVAL_ORDER = ("arrived_at", *OLDEST_FIRST)


def pending_uploads(inbox_files: DataFrame) -> DataFrame:
    """Return pending uploads with ``stem``, ``dataset`` (clean stem), ``raw_name``, ``renamed``."""
    pending = inbox_files.filter(names.is_pending(F.col("path")))
    with_stem = pending.withColumn(
        "stem", names.remove_suffix(F.col("path"), names.CSV_EXTENSION)
    )
    return with_stem.withColumn("dataset", names.clean_stem(F.col("stem"))).withColumns(
        {
            "raw_name": names.add_suffix(F.col("dataset"), names.CSV_EXTENSION),
            "renamed": F.col("dataset") != F.col("stem"),
        }
    )


def ignored_entries(inbox_files: DataFrame) -> DataFrame:
    """Return the non-pending uploads, each with the first matching ``reason`` for ignoring it."""
    path = F.col("path")
    reason = (
        F.when(path.contains("/"), "subfolder")
        .when(names.is_hidden(path), "hidden")
        .when(path.rlike(r"(?i)\.csv\z"), "extension_case")
        .otherwise("other_extension")
    )
    return inbox_files.filter(~names.is_pending(path)).select(
        "file_id", "path", reason.alias("reason")
    )


def oldest_uploads(inbox_files: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` oldest pending uploads. Each task emits only its local top k."""
    pending = inbox_files.filter(names.is_pending(F.col("path")))
    return (
        pending.select("file_id", "path", "modified_at").orderBy(*OLDEST_FIRST).limit(k)
    )


def plan_upload_paths(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Return each pending upload's queue position, cleaned name, raw path and curated path."""
    queued = with_window_columns(
        uploads, [], OLDEST_FIRST, totals={"queue_no": F.lit(1)}
    )
    target_name = names.add_suffix(F.col("dataset"), names.PARQUET_EXTENSION)
    return queued.select(
        "file_id",
        "queue_no",
        "stem",
        F.col("dataset").alias("clean_stem"),
        "renamed",
        names.join_path(lake.raw, F.col("raw_name")).alias("raw_path"),
        names.join_path(lake.curated, target_name).alias("target_path"),
    )


def find_name_collisions(uploads: DataFrame) -> DataFrame:
    """Find raw names shared by multiple paths after cleaning, with the latest upload for each."""
    per_path = uploads.groupBy("raw_name", "path").agg(
        F.count("*").alias("upload_count"), F.max(F.struct(*OLDEST_FIRST)).alias("last")
    )
    per_raw_name = per_path.groupBy("raw_name").agg(
        F.count("*").alias("path_count"),
        F.sum("upload_count").alias("upload_count"),
        F.max("last").alias("last"),
    )
    return per_raw_name.filter(F.col("path_count") > 1).select(
        "raw_name",
        "path_count",
        "upload_count",
        F.col("last.file_id").alias("winner_file_id"),
        F.col("last.path").alias("winner_path"),
    )


def count_entries_per_dataset(target_entries: DataFrame) -> DataFrame:
    """Return the ``entry_count`` per ``dataset`` in a target folder, regardless of extension."""
    dataset = names.stem(F.col("path_suffix")).alias("dataset")
    return target_entries.groupBy(dataset).agg(F.count("*").alias("entry_count"))


def detect_overwrites(uploads: DataFrame, target_entries: DataFrame) -> DataFrame:
    """Count the existing target entries that match each pending upload's dataset name."""
    upload_datasets = uploads.select("file_id", "dataset")
    joined = lookup_join(
        upload_datasets,
        count_entries_per_dataset(target_entries),
        ["dataset"],
        salt_from_columns("file_id"),
    )
    return joined.select(
        "file_id",
        "dataset",
        F.coalesce("entry_count", F.lit(0)).alias("entry_count"),
        F.col("entry_count").isNotNull().alias("overwrites"),
    )


def with_outcomes(
    uploads_with_status: DataFrame,
    target_entries: DataFrame,
    previous_outcomes: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add the ``outcome`` each upload would have if the uploads were processed sequentially.

    Only a dataset's first convertible upload can create it, and only its last needs to be
    ``written``. That write is skipped too if ``previous_outcomes``, the earlier results of this
    function, contain a newer write.
    """
    sort_key = F.struct(*order)
    candidates = uploads_with_status.filter(profile.is_convertible()).select(
        "dataset", sort_key.alias("new")
    )
    stored = target_entries.select(
        names.stem(F.col("path_suffix")).alias("dataset"), "path_suffix"
    )
    applied = uploads_with_status.limit(0)
    if previous_outcomes is not None:
        applied = filter_by_batch_keys(
            previous_outcomes.filter("written"),
            candidates,
            ["dataset"],
            salt_from_columns("file_id"),
        )
    for existing in (stored, applied.select("dataset", sort_key.alias("applied"))):
        candidates = candidates.unionByName(existing, allowMissingColumns=True)
    is_latest = ~(F.max("applied") > F.max("new")).eqNullSafe(True)
    per_dataset = candidates.groupBy("dataset").agg(
        F.when(F.count("path_suffix") == 0, F.min("new")["file_id"]).alias("creator"),
        F.when(is_latest, F.max("new")["file_id"]).alias("writer"),
    )
    roles = per_dataset.withColumn(
        "file_id",
        F.explode(F.array_distinct(F.array_compact(F.array("creator", "writer")))),
    )
    is_creator, is_writer = (
        F.col("file_id").eqNullSafe(F.col(role)) for role in ("creator", "writer")
    )
    return uploads_with_status.join(roles.drop("dataset"), "file_id", "left").select(
        *uploads_with_status.columns,
        is_writer.alias("written"),
        profile.outcome(~is_creator).alias("outcome"),
    )


def compute_backlog(polls: DataFrame) -> DataFrame:
    """Return the pending file count, pending bytes and oldest pending path for each inbox poll."""
    path = F.col("path")
    # Group non-pending entries under a null path so polls with no pending files are retained.
    per_file = polls.groupBy(
        "polled_at", F.when(names.is_pending(path), path).alias("path")
    ).agg(
        F.max("byte_count").alias("byte_count"),
        F.min("modified_at").alias("modified_at"),
    )
    is_pending = path.isNotNull()
    sort_key = F.struct(
        F.col("modified_at").isNull().alias("unknown"), "modified_at", "path"
    )
    return per_file.groupBy("polled_at").agg(
        F.count(path).alias("pending_count"),
        F.coalesce(F.sum(F.when(is_pending, F.col("byte_count"))), F.lit(0)).alias(
            "byte_count"
        ),
        F.min(F.when(is_pending, sort_key))["path"].alias("oldest_path"),
    )


def find_growing_files(
    polls: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find observations of a pending file that was larger when next seen, within ``max_gap``.

    Ingesting the file at such a poll would have landed a partial upload.
    """
    pending_with_size = polls.filter(
        names.is_pending(F.col("path")) & F.col("byte_count").isNotNull()
    )
    observations = pending_with_size.groupBy("path", "polled_at").agg(
        F.max("byte_count").alias("byte_count")
    )
    with_next = with_window_columns(
        observations,
        ["path"],
        ["polled_at"],
        following={"next": F.struct("polled_at", "byte_count")},
    )
    growth = with_next.select(
        *observations.columns,
        (F.col("next.byte_count") - F.col("byte_count")).alias("added_bytes"),
        seconds_between(F.col("polled_at"), F.col("next.polled_at")).alias(
            "gap_seconds"
        ),
    )
    is_within_gap = F.col("gap_seconds") <= max_gap.total_seconds()
    return growth.filter(is_within_gap & (F.col("added_bytes") > 0))


def daily_summary(uploads_with_status: DataFrame) -> DataFrame:
    """Count uploads, datasets, renames, rows and bytes by UTC arrival day and status."""
    return uploads_with_status.groupBy(
        utc_day(F.col("arrived_at")).alias("arrival_day"), "status"
    ).agg(
        F.count("*").alias("upload_count"),
        F.count_distinct("dataset").alias("dataset_count"),
        F.count_if("renamed").alias("renamed_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("byte_count").alias("byte_count"),
    )
