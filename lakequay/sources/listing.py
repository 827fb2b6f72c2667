"""Directory listings as DataFrames, built on executors and never collected to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import Inbox, Lake
from lakequay.functions import names
from lakequay.functions.locations import HASHED_PREFIX, NAME_FILE, folder_dataset
from lakequay.operators.columns import with_computed_once
from lakequay.session import (
    checkpoint,
    freeze_and_measure,
    without_size_estimate,
    task_count,
)
from lakequay.sources import storage
from lakequay.sources.storage import map_files, qualify_path, repartition_for_io, status

_FILE_STAT_SCHEMA = "byte_count bigint, stored_at timestamp"
_ENTRY_SCHEMA = f"uri string, name string, is_file boolean, {_FILE_STAT_SCHEMA}"
_ZONE_ENTRY_SCHEMA = f"{_ENTRY_SCHEMA}, stored_name string"
# Each shard lists all names in a directory, which is cheap, but stats only its own entries.
_MAX_SHARDS = 32


def _size_and_mtime(entry: storage.Entry) -> tuple[int, int | None]:
    return entry.size, None if entry.mtime_ns is None else entry.mtime_ns // 1000


def _folder_entries(uri: str, share: int = 0, shares: int = 1) -> Iterator[tuple]:
    for entry in storage.iter_entries(uri, share, shares):
        display_name = entry.name.replace("\0", "%")
        yield f"{uri}/{entry.name}", display_name, entry.is_file, *_size_and_mtime(
            entry
        )


def _zone_entries(folder: str, share: int = 0, shares: int = 1) -> Iterator[tuple]:
    for uri, name, is_file, *stats in _folder_entries(folder, share, shares):
        is_hashed = name.startswith(HASHED_PREFIX) and not is_file
        stored_name = storage.read_text(f"{uri}/{NAME_FILE}") if is_hashed else None
        yield uri, name, is_file, *stats, stored_name


def _list_sharded(
    spark: SparkSession, folder: str, list_fn: Callable, output_schema: str
) -> DataFrame:
    uri = qualify_path(spark, folder)
    num_shards = min(task_count(spark), _MAX_SHARDS) if storage.is_mounted(uri) else 1
    list_shard = partial(list_fn, uri, shares=num_shards)
    entries_df = map_files(
        spark.range(num_shards, numPartitions=num_shards),
        list_shard,
        ["id"],
        output_schema,
    )
    return without_size_estimate(
        entries_df.drop("id").filter(F.col("name") != storage.VERSIONS_FOLDER)
    )


def _stat_file(uri: str) -> Iterator[tuple]:
    entry = status(uri)
    yield _size_and_mtime(entry) if entry is not None and entry.is_file else (0, None)


def _with_file_stats(df: DataFrame) -> DataFrame:
    return map_files(
        repartition_for_io(df, "uri"), _stat_file, ["uri"], _FILE_STAT_SCHEMA
    )


def expand_folders(folders_df: DataFrame) -> DataFrame:
    """Replace each directory row with its entries, listing the directories in parallel."""
    return map_files(
        repartition_for_io(folders_df, "uri"), _folder_entries, ["uri"], _ENTRY_SCHEMA
    )


def existing_files(candidates_df: DataFrame) -> DataFrame:
    """Keep rows whose ``uri`` is a file, adding its ``name``, ``byte_count`` and ``stored_at``."""
    existing_df = _with_file_stats(candidates_df).filter(F.col("stored_at").isNotNull())
    return existing_df.withColumn("name", names.file_name(F.col("uri")))


def unchanged_files(files_df: DataFrame) -> DataFrame:
    """Lazily filter to files whose ``byte_count`` and ``stored_at`` are unchanged since listing."""
    version = F.struct("byte_count", "stored_at")
    current_df = _with_file_stats(files_df.withColumn("listed_version", version))
    return current_df.filter(version == F.col("listed_version")).select(
        files_df.columns
    )


def folder_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List directory entries with ``uri``, ``name``, ``is_file``, ``byte_count`` and ``stored_at``.

    Hidden and empty files are included. A missing directory has no entries; any other storage error
    fails the job. Invalid UTF-8 bytes are percent-encoded in ``name``. The result is lazy: it
    reflects the state of the directory when an action runs.
    """
    return _list_sharded(spark, folder, _folder_entries, _ENTRY_SCHEMA)


def _with_dataset(entries_df: DataFrame) -> DataFrame:
    is_dataset = ~F.col("is_file") & F.col("name").endswith(names.PARQUET_EXTENSION)
    dataset = F.when(is_dataset, folder_dataset(F.col("name"), F.col("stored_name")))
    return with_computed_once(entries_df, "dataset", dataset).drop("stored_name")


def zone_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return a curated directory's :func:`folder_entries`, each with its ``dataset``, if any."""
    return _with_dataset(
        _list_sharded(spark, folder, _zone_entries, _ZONE_ENTRY_SCHEMA)
    )


def replaced_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`zone_entries`, but list the overwritten versions. The result is lazy."""
    versions_df = folder_entries(spark, f"{folder}/{storage.VERSIONS_FOLDER}").filter(
        "NOT is_file"
    )
    replaced_df = repartition_for_io(
        versions_df.selectExpr("uri || '/old' AS uri"), "uri"
    )
    return _with_dataset(
        map_files(replaced_df, _zone_entries, ["uri"], _ZONE_ENTRY_SCHEMA)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. Raise ``FileNotFoundError`` if it does not exist."""
    entry = status(qualify_path(spark, path))
    if entry is None:
        raise FileNotFoundError(path)
    return entry.is_file


def _csv_files_in(spark: SparkSession, folder: str) -> DataFrame:
    is_csv_file = F.col("is_file") & F.col("name").endswith(names.CSV_EXTENSION)
    return checkpoint(folder_entries(spark, folder).filter(is_csv_file).drop("is_file"))


def list_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """List ``source`` itself if it is a file, otherwise the ``.csv`` files directly inside it."""
    if is_file(spark, source):
        source_df = spark.range(1).select(
            F.lit(qualify_path(spark, source)).alias("uri")
        )
        return checkpoint(existing_files(source_df))
    return _csv_files_in(spark, source)


def list_raw_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """List the raw zone's files with their lake-relative ``path`` and ``modified_at``."""
    return _csv_files_in(spark, lake.raw_folder).withColumns(
        {
            "path": names.join_path(lake.raw, F.col("name")),
            "modified_at": F.col("stored_at"),
        }
    )


def find_raw_files(paths_df: DataFrame, lake: Lake) -> DataFrame:
    """Look up the raw files matching the distinct values of ``path``.

    Only the requested files are checked, which avoids listing the whole zone. A path must be
    exactly the raw directory plus a file name, which prevents path traversal outside the zone.
    """
    name = names.file_name(F.col("path"))
    in_zone = (
        F.col("path") == names.join_path(lake.raw, name)
    ) & names.is_valid_entry_name(name)
    folder = qualify_path(paths_df.sparkSession, lake.raw_folder)
    requested_df = paths_df.select("path").filter(in_zone).distinct()
    return existing_files(requested_df.withColumn("uri", names.join_path(folder, name)))


def list_target_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Lazily list a target directory, with each entry's logical name as ``path_suffix``."""
    return zone_entries(spark, folder).selectExpr(
        f"coalesce(dataset || '{names.PARQUET_EXTENSION}', name) AS path_suffix",
        "if(is_file, 'FILE', 'DIRECTORY') AS entry_type",
        "byte_count",
        "stored_at AS modified_at",
    )


def version_id(*extra_cols: str) -> Column:
    """Return an ID for the current version of the file at ``uri``, independent of its directory."""
    return F.xxhash64(
        names.file_name(F.col("uri")), "stored_at", "byte_count", *extra_cols
    )


def inbox_entries(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Like :func:`folder_entries`, for everything uploaded to an inbox, with a ``file_id``.

    In an unnumbered inbox the ID hashes name, mtime and size, so a modified file is a new upload.
    """
    entries_df = folder_entries(spark, inbox.folder)
    if not inbox.numbered:
        return entries_df.withColumn("file_id", version_id())
    upload_dirs_df = entries_df.filter(~F.col("is_file")).withColumn(
        "file_id", F.col("name").try_cast("long")
    )
    upload_dirs_df = upload_dirs_df.filter(
        F.col("file_id").cast("string") == F.col("name")
    )
    if storage.is_mounted(qualify_path(spark, inbox.folder)):
        # The sharded listing has already distributed the upload directories across tasks.
        return map_files(upload_dirs_df, _folder_entries, ["uri"], _ENTRY_SCHEMA)
    return expand_folders(upload_dirs_df)


def all_inbox_files(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Recursively list the files in :func:`inbox_entries`, each with its ``path`` in the inbox."""
    level_df = inbox_entries(spark, inbox).withColumn("path", F.col("name"))
    file_dfs = []
    while True:
        level_df, (folder_count,) = freeze_and_measure(
            level_df, F.count_if(~F.col("is_file"))
        )
        file_dfs.append(level_df.filter("is_file"))
        if not folder_count:
            break
        level_df = expand_folders(level_df.filter("NOT is_file"))
        level_df = level_df.withColumn("path", F.concat_ws("/", "path", "name"))
    files_df = reduce(lambda acc, df: acc.unionByName(df), file_dfs)
    file_id = F.col("file_id") if inbox.numbered else version_id()
    return files_df.withColumns({"file_id": file_id, "modified_at": F.col("stored_at")})


def list_uploads(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """List an inbox's pending uploads that are past its quiet period, without recursing.

    Columns: ``file_id``, ``path``, ``modified_at``, ``arrived_at``, ``uri``, ``byte_count`` and
    ``stored_at``. All rows use the listing time as ``arrived_at``, so the oldest file sorts first.
    """
    pending_df = inbox_entries(spark, inbox).filter(
        F.col("is_file") & names.is_pending(F.col("name"))
    )
    if inbox.quiet_period:
        # A timestamp far in the future indicates clock skew and must not delay the file.
        age = F.abs(F.current_timestamp() - F.col("stored_at"))
        pending_df = pending_df.filter(age >= F.lit(inbox.quiet_period))
    uploads_df = pending_df.select(
        "file_id",
        F.col("name").alias("path"),
        F.col("stored_at").alias("modified_at"),
        F.current_timestamp().alias("arrived_at"),
        "uri",
        "byte_count",
        "stored_at",
    )
    return checkpoint(uploads_df)


def find_uploads(arrivals_df: DataFrame, inbox: Inbox) -> DataFrame:
    """Like :func:`list_uploads`, for upload notifications. Missing files have a null ``stored_at``.

    ``arrivals_df`` has ``file_id``, ``path``, ``modified_at`` and ``arrived_at``.
    """
    path = F.col("path")
    folder = qualify_path(arrivals_df.sparkSession, inbox.folder)
    uri = names.join_path(
        folder, F.concat_ws("/", "file_id", path) if inbox.numbered else path
    )
    pending_df = arrivals_df.filter(names.is_pending(path))
    deduplicated_df = pending_df.groupBy("file_id", "path").agg(
        F.min("modified_at").alias("modified_at"),
        F.min("arrived_at").alias("arrived_at"),
    )
    return checkpoint(_with_file_stats(deduplicated_df.withColumn("uri", uri)))


def file_manifest(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Return ``path``, ``stem``, ``byte_count`` and ``modified_at`` for each pending inbox file."""
    return list_uploads(spark, inbox).select(
        "path", names.stem(F.col("path")).alias("stem"), "byte_count", "modified_at"
    )
