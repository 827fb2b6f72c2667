"""Change detection and version history for re-uploaded datasets.

An overwrite does not preserve the previous version, so these operators run before it.
``uploads_with_status`` holds pending uploads with their profile and status.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.config import CsvRules, Lake
from lakequay.functions import csv_text, names
from lakequay.operators import profile
from lakequay.operators.columns import with_computed_once
from lakequay.operators.joins import SALT_BY_POSITION, lookup_join, filter_by_batch_keys
from lakequay.operators.sequence import with_window_columns, last_per_key
from lakequay.operators.uploads import ARRIVAL_ORDER, OLDEST_FIRST
from lakequay.operators.zones import stored_datasets
from lakequay.session import checkpoint

RETENTION = timedelta(hours=72)


def _with_previous_value(
    uploads: DataFrame, stored: DataFrame, key: str, value: str
) -> DataFrame:
    """Add the ``previous`` value for each upload's key, starting from the ``stored`` value."""
    incoming = uploads.select(*dict.fromkeys([key, *OLDEST_FIRST, value]))
    versions = incoming.withColumn("is_upload", F.lit(True)).unionByName(
        stored.select(key, value, F.lit(False).alias("is_upload")),
        allowMissingColumns=True,
    )
    with_previous = with_window_columns(
        versions,
        [key],
        ["is_upload", *OLDEST_FIRST],
        previous={"previous": F.col(value)},
    )
    return with_previous.filter("is_upload")


def content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit ``digest`` per file from its lines and their order, not their line numbers.

    Only hashes are shuffled. Each is rehashed with its line's rank, so they can be aggregated in
    any order.
    """
    hashes = {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")}
    hashed = lines.withColumns(hashes).drop("line")
    ranked = with_window_columns(
        hashed,
        ["file_id"],
        ["line_no"],
        totals={"rank": F.lit(1)},
        slice_by=profile.line_chunk_id(),
    )
    digest_parts = (
        F.bit_xor(F.xxhash64("rank", hash_col)).alias(hash_col) for hash_col in hashes
    )
    return ranked.groupBy("file_id").agg(F.struct(*digest_parts).alias("digest"))


def classify_upload_changes(
    uploads: DataFrame, raw_files: DataFrame, lines: DataFrame, lake: Lake
) -> DataFrame:
    """Classify each pending upload as ``new``, ``changed`` or ``unchanged``.

    Content is compared with the previous version, and only for files involved in an overwrite.
    """
    with_previous = _with_previous_value(
        uploads.withColumn("raw_path", names.join_path(lake.raw, F.col("raw_name"))),
        raw_files.withColumnRenamed("path", "raw_path"),
        key="raw_path",
        value="file_id",
    )
    pairs = checkpoint(
        with_previous.select("file_id", F.col("previous").alias("previous_file_id"))
    )
    replacements = pairs.filter(F.col("file_id") != F.col("previous_file_id"))
    ids_to_compare = replacements.select(
        F.explode(F.array(*pairs.columns)).alias("file_id")
    )
    lines_to_compare = filter_by_batch_keys(
        lines, ids_to_compare, ["file_id"], profile.line_chunk_id()
    )
    digests = checkpoint(content_digests(lines_to_compare))
    # New uploads join on their own id to avoid skew: null join keys would all go to one task.
    joined = pairs.join(digests, "file_id", "left").join(
        digests.toDF("replaced_id", "replaced_digest"),
        F.coalesce("previous_file_id", "file_id") == F.col("replaced_id"),
        "left",
    )
    state = (
        F.when(F.col("previous_file_id").isNull(), "new")
        .when(F.col("digest").eqNullSafe(F.col("replaced_digest")), "unchanged")
        .otherwise("changed")
    )
    return joined.select("file_id", "previous_file_id", state.alias("state"))


def _stored_layouts(curated_rows: DataFrame) -> DataFrame:
    """Return each distinct ``layout`` per dataset: one, unless its rows have different columns."""
    return curated_rows.selectExpr("dataset", "cells.name AS layout").distinct()


def _stored_columns(layouts: DataFrame, output_col: str) -> DataFrame:
    columns = layouts.select("dataset", F.explode("layout").alias("column"))
    return columns.groupBy("dataset").agg(F.collect_set("column").alias(output_col))


def detect_schema_drift(
    uploads_with_status: DataFrame, curated_rows: DataFrame
) -> DataFrame:
    """Return the columns each convertible upload adds to or drops from the version it replaces."""
    with_previous = _with_previous_value(
        uploads_with_status.filter(profile.is_convertible()),
        _stored_columns(_stored_layouts(curated_rows), "curated_columns"),
        key="dataset",
        value="curated_columns",
    )
    column_changes = F.create_map(
        F.lit("added"),
        F.array_except("curated_columns", "previous"),
        F.lit("dropped"),
        F.array_except("previous", "curated_columns"),
    )
    drifts = with_previous.select(
        "file_id", "dataset", F.explode(column_changes).alias("drift", "names")
    )
    return drifts.select(
        "file_id", F.explode("names").alias("column_name"), "dataset", "drift"
    )


def _shared_column_positions(layout_col: str) -> Column:
    positions_expr = (
        f"transform(shared, name -> int(array_position({layout_col}, name)) - 1)"
    )
    return F.expr(positions_expr).alias("places")


def _select_shared_values(
    rows: DataFrame, value: Callable[[Column], Column], is_new: bool
) -> DataFrame:
    values = F.transform("places", value).alias("shared_values")
    return rows.select("file_id", values, F.lit(is_new).alias("is_new"))


def row_diff(
    uploads_with_status: DataFrame,
    lines: DataFrame,
    curated_rows: DataFrame,
    rules: CsvRules,
) -> DataFrame:
    """Count the rows each pending overwrite keeps, adds and removes, comparing shared columns."""
    convertible = uploads_with_status.filter(profile.is_convertible())
    candidates = convertible.select(
        "dataset", *OLDEST_FIRST, "header_no", "curated_columns"
    )
    layouts = checkpoint(_stored_layouts(curated_rows))
    overwrites = checkpoint(
        last_per_key(candidates, ["dataset"], OLDEST_FIRST)
        .join(_stored_columns(layouts, "stored_columns"), "dataset")
        .withColumn("shared", F.array_intersect("curated_columns", "stored_columns"))
    )

    new_files = overwrites.select(
        "file_id", "header_no", _shared_column_positions("curated_columns")
    )
    field_strings = csv_text.split_field_strings("line", rules.separator)
    new_rows = with_computed_once(
        profile.get_data_lines(new_files, lines), "texts", field_strings
    )
    old_layouts = overwrites.join(layouts, "dataset")
    old_rows = lookup_join(
        curated_rows.selectExpr(
            "dataset", "cells.name AS layout", "cells.value AS fields"
        ),
        old_layouts.select(
            "dataset", "layout", "file_id", _shared_column_positions("layout")
        ),
        ["dataset", "layout"],
        SALT_BY_POSITION,
        "inner",
    )

    combined_rows = _select_shared_values(
        old_rows, lambda index: F.get("fields", index), False
    ).union(
        _select_shared_values(
            new_rows, lambda index: csv_text.field_value(F.get("texts", index)), True
        )
    )
    occurrences = combined_rows.groupBy("file_id", "shared_values").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    kept_count = F.least("old", "new")
    counts = occurrences.groupBy("file_id").agg(
        F.sum(kept_count).alias("kept_count"),
        F.sum(F.col("new") - kept_count).alias("added_count"),
        F.sum(F.col("old") - kept_count).alias("removed_count"),
    )
    return overwrites.join(counts, "file_id").select(
        "dataset",
        "file_id",
        F.size("shared").alias("shared_column_count"),
        *counts.columns[1:],
    )


def find_stale_datasets(
    uploads_with_status: DataFrame, target_entries: DataFrame
) -> DataFrame:
    """Find datasets still serving an old version because their latest upload is not convertible."""
    attempts = uploads_with_status.select(
        "dataset",
        *OLDEST_FIRST,
        profile.is_convertible().alias("convertible"),
        F.when(profile.is_validated(), "conversion_failed")
        .otherwise(F.col("status"))
        .alias("reason"),
    )
    numbered = with_window_columns(
        attempts, ["dataset"], OLDEST_FIRST, totals={"upload_no": F.lit(1)}
    )
    attempt = F.struct("upload_no", "file_id", "convertible", "reason")
    latest_attempts = numbered.groupBy("dataset").agg(
        F.max(attempt).alias("last"),
        F.max(F.when(F.col("convertible"), attempt)).alias("serving"),
    )
    failing = latest_attempts.filter(~F.col("last.convertible"))
    stale = failing.join(stored_datasets(target_entries), "dataset", "left").filter(
        F.col("serving").isNotNull() | F.col("target_modified_at").isNotNull()
    )
    failed_count = F.col("last.upload_no") - F.coalesce("serving.upload_no", F.lit(0))
    return stale.select(
        "dataset",
        "last.file_id",
        "last.reason",
        F.col("serving.file_id").alias("serving_file_id"),
        failed_count.alias("failed_count"),
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Number each dataset's convertible uploads by arrival and compute their validity intervals."""
    history = with_window_columns(
        versions.select("dataset", *ARRIVAL_ORDER, "row_count"),
        keys=["dataset"],
        order=ARRIVAL_ORDER,
        totals={"version_no": F.lit(1)},
        previous={"earlier_count": F.col("row_count")},
        following={"valid_to": F.col("arrived_at")},
    )
    row_change = F.col("row_count") - F.col("earlier_count")
    return history.withColumn("row_change", row_change).drop("earlier_count")


def replaced_versions(
    uploads_with_status: DataFrame,
    raw_files: DataFrame,
    target_entries: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Return the superseded versions per ``zone`` and ``path``, with their replacement times.

    The entry already stored in a zone is a path's first version, followed by the uploads in arrival
    order. A raw file that is itself one of those uploads is counted once.
    """
    raw_path = names.join_path(lake.raw, F.col("raw_name"))
    target_path = names.join_path(
        lake.curated, names.add_suffix(F.col("dataset"), names.PARQUET_EXTENSION)
    )

    def select_stored_versions(
        rows: DataFrame, zone: str, path: Column, file_id: Column
    ) -> DataFrame:
        return rows.select(F.lit(zone), path, file_id, "modified_at", F.lit(None))

    def select_uploaded_versions(rows: DataFrame, zone: str, path: Column) -> DataFrame:
        return rows.select(
            F.lit(zone), path, "file_id", "arrived_at", F.struct(*ARRIVAL_ORDER)
        )

    upload_keys = uploads_with_status.select(raw_path.alias("path"), "file_id")
    existing_raw_files = raw_files.join(upload_keys, upload_keys.columns, "left_anti")
    entry_path = names.join_path(lake.curated, F.col("path_suffix"))
    versions = (
        select_uploaded_versions(uploads_with_status, "raw", raw_path)
        .union(
            select_uploaded_versions(
                uploads_with_status.filter(profile.is_convertible()),
                "curated",
                target_path,
            )
        )
        .union(
            select_stored_versions(
                existing_raw_files, "raw", F.col("path"), F.col("file_id")
            )
        )
        .union(
            select_stored_versions(target_entries, "curated", entry_path, F.lit(None))
        )
    )
    history = with_window_columns(
        checkpoint(versions.toDF("zone", "path", "file_id", "stored_at", "arrival")),
        keys=["zone", "path"],
        order=["arrival"],
        totals={"version_no": F.lit(1)},
        following={"replaced_at": F.col("stored_at")},
    )
    replaced = history.filter(F.col("replaced_at").isNotNull())
    return replaced.select(
        "zone", "path", "version_no", "file_id", "stored_at", "replaced_at"
    )


def filter_expired_versions(
    replaced: DataFrame, now: Column, retention: timedelta = RETENTION
) -> DataFrame:
    """Filter :func:`replaced_versions` to those replaced more than ``retention`` before ``now``."""
    age_micros = F.unix_micros(now) - F.unix_micros("replaced_at")
    return replaced.filter(age_micros > retention // timedelta(microseconds=1))
