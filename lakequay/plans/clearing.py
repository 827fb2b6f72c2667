"""Find inbox files that are safe to remove because the raw zone has an identical copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import Inbox, Lake
from lakequay.functions import names
from lakequay.operators.joins import (
    with_membership_flag,
    lookup_join,
    salt_from_columns,
)
from lakequay.operators.uploads import OLDEST_FIRST, pending_uploads
from lakequay.plans.landing import Release
from lakequay.session import checkpoint
from lakequay.sources import listing, raw_copies


def _compare_with_raw_zone(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Add ``copy_uri`` (null if there is no raw copy) and ``is_equal`` (whether the bytes match)."""
    raw_paths = uploads.select(
        names.join_path(lake.raw, F.col("raw_name")).alias("path")
    )
    copies = listing.find_raw_files(raw_paths, lake).selectExpr(
        "name AS raw_name", "uri AS copy_uri", "byte_count AS copy_bytes"
    )
    joined = lookup_join(uploads, copies, ["raw_name"], salt_from_columns("uri"))
    identical_files = raw_copies.equal_to_copy(joined.filter("byte_count = copy_bytes"))
    return checkpoint(with_membership_flag(joined, identical_files, "uri", "is_equal"))


def clear_inbox(
    spark: SparkSession, inbox: Inbox, lake: Lake, release: Release | None = None
) -> DataFrame:
    """Compare each pending upload with its raw copy, byte for byte, and ``release`` the matches.

    Returns ``file_id``, ``path``, ``freed_bytes`` and the ``state`` of every file in the inbox:
    ``ignored`` if it is not pending, ``no_copy``, ``differs``, ``queued`` if an older upload will
    overwrite the copy first, otherwise ``removed``. Without ``release`` this is a dry run. This job
    does not land files, so it must not run concurrently with a landing job on the same inbox.
    """
    files = listing.all_inbox_files(spark, inbox)
    compared = _compare_with_raw_zone(pending_uploads(files), lake)
    sort_key = F.struct(*OLDEST_FIRST)
    first_overwrites = (
        compared.filter("NOT is_equal")
        .groupBy("raw_name")
        .agg(F.min(sort_key).alias("first"))
    )
    state = (
        F.when(F.col("copy_uri").isNull(), "no_copy")
        .when(~F.col("is_equal"), "differs")
        .when(F.col("first") < sort_key, "queued")
        .otherwise("removed")
    )
    classified = lookup_join(
        compared, first_overwrites, ["raw_name"], salt_from_columns("uri")
    ).withColumn("state", state)
    ignored = files.filter(~names.is_pending(F.col("path"))).withColumn(
        "state", F.lit("ignored")
    )
    is_removed = F.col("state") == "removed"
    if release is not None:
        release(
            listing.unchanged_files(classified.filter(is_removed).select(files.columns))
        )
    freed_bytes = (
        F.when(is_removed, F.col("byte_count")).otherwise(0).alias("freed_bytes")
    )
    all_files = classified.select(ignored.columns).union(ignored)
    return all_files.select("file_id", "path", "state", freed_bytes)
