"""Curated zone I/O: one directory of Snappy Parquet files per dataset, each with its own schema.

Spark's writer takes one schema per job, so a thousand schemas would need a thousand jobs. This
module writes them all in one job: rows carry their column names as data, and each task encodes its
partition with Arrow. The output is plain Parquet, for ``spark.read.parquet`` or any other reader.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakequay.functions import names
from lakequay.functions.locations import HASHED_PREFIX, dataset_folder, folder_dataset
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.session import checkpoint, without_size_estimate, preferring
from lakequay.sources import parquet_parts, storage
from lakequay.sources.listing import expand_folders, zone_entries

_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_STAGING_FOLDERS = 64


def write_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the dataset at ``target`` with ``df`` using Spark's built-in writer.

    The old version stays readable until the new one is complete, so ``df`` may be derived from it.
    """
    folder, name = posixpath.split(storage.qualify_path(df.sparkSession, target))
    version_dir = storage.new_version_folder(folder)
    df.write.parquet(
        f"{version_dir}/new", partitionBy=list(partition_by), compression="snappy"
    )
    storage.promote(
        f"{version_dir}/new", f"{folder}/{name}", f"{version_dir}/old/{name}"
    )


def _staged_target() -> Column:
    """Return the staging path for ``target``, hash-bucketed to reduce directory contention."""
    return F.concat_ws("/", F.pmod(F.xxhash64("target"), _STAGING_FOLDERS), "target")


def write_targets(
    df: DataFrame, folder: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite each ``target``, a path under ``folder``, with its rows and return the row counts.

    ``df`` has ``target``, its name as ``dataset``, ``part``, ``columns``, and either the
    ``fields`` of one row or any number of unquoted ``lines`` and their ``separator``. Each part's
    rows must be contiguous within one partition. No target changes until all are fully written.
    Replaced versions are kept in the versions directory. The result includes ``passthrough_cols``.
    """
    spark = df.sparkSession
    folder = storage.qualify_path(spark, folder)
    version_dir = storage.new_version_folder(folder)
    group_cols = ["target", *passthrough_cols]
    output_schema = df.select(group_cols).schema.add("row_count", "long")
    staged_df = df.withColumn("target", _staged_target())
    parts_df = staged_df.mapInArrow(
        partial(parquet_parts.write_parts, f"{version_dir}/new", group_cols),
        output_schema,
    )
    with storage.block_sized_batches(spark):
        counts_df = checkpoint(
            parts_df.groupBy(group_cols).agg(F.sum("row_count").alias("row_count"))
        )
    written_df = counts_df.withColumn("target", F.split("target", "/", 2)[1])
    moves_df = written_df.select(
        names.join_path(f"{version_dir}/new", _staged_target()).alias("staged"),
        names.join_path(folder, F.col("target")).alias("live"),
        names.join_path(f"{version_dir}/old", F.col("target")).alias("retired"),
    )
    storage.promote_all(moves_df)
    return written_df


def write_datasets(df: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``dataset`` and ``cells``, overwriting only the datasets present in ``df``.

    Rebalancing coalesces small datasets into one file each and splits large ones across tasks.
    Rows of a dataset with different column names go to separate files, so values stay aligned.
    Columns are written as strings unless ``df`` provides their ``types``.
    """
    type_cols = [name for name in df.columns if name == "types"]
    fields_df = df.selectExpr(
        "dataset", "cells.name AS columns", "cells.value AS fields", *type_cols
    )
    part_id = F.shiftrightunsigned(F.xxhash64(F.spark_partition_id(), "columns"), 1)
    rebalanced_df = fields_df.hint("rebalance", "dataset").withColumn("part", part_id)
    sorted_df = rebalanced_df.sortWithinPartitions("part", "dataset")
    parts_df = sorted_df.withColumn("target", dataset_folder(F.col("dataset")))
    # Each file has a fixed overhead, so even a megabyte of datasets benefits from many tasks.
    with preferring(df.sparkSession, {_MIN_PARTITION_SIZE_SETTING: "64k"}):
        return write_targets(parts_df, folder)


def dataset_uri(spark: SparkSession, folder: str) -> Column:
    """Return the URI of each row's ``dataset`` in a curated directory."""
    return names.join_path(
        storage.qualify_path(spark, folder), dataset_folder(F.col("dataset"))
    )


def list_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Lazily list the ``dataset`` name and ``uri`` of each dataset in a curated directory."""
    entries_df = zone_entries(spark, folder)
    return entries_df.filter(F.col("dataset").isNotNull()).select("dataset", "uri")


def _map_parts(
    datasets_df: DataFrame,
    read_fn: Callable[[str], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply ``read_fn`` to each file of the datasets at ``uri``, distributing files over tasks."""
    is_part = F.col("is_file") & ~names.is_hidden(F.col("name"))
    files_df = expand_folders(without_size_estimate(datasets_df)).filter(is_part)
    parts_df = storage.repartition_parts(storage.as_single_parts(files_df), "uri")
    return storage.map_files(
        parts_df.select(datasets_df.columns), read_fn, ["uri"], output_schema
    ).drop("uri")


def _read_selected_columns(
    datasets_df: DataFrame, selected_cols: Sequence[str]
) -> DataFrame:
    aliases = {f"_value_{index}": name for index, name in enumerate(selected_cols)}
    arrays_ddl = ", ".join(f"{alias} array<string>" for alias in aliases)
    output_schema = f"cell_count int, filled_count array<int>, {arrays_ddl}"
    batches_df = _map_parts(
        datasets_df, partial(parquet_parts.read_chosen, selected_cols), output_schema
    )
    array_cols = ["filled_count", *aliases]
    rows_df = batches_df.select(
        *batches_df.drop(*array_cols).columns, F.inline(F.arrays_zip(*array_cols))
    )
    cells = (
        F.struct(F.lit(name).alias("name"), F.col(alias).alias("value"))
        for alias, name in aliases.items()
    )
    return rows_df.withColumn("cells", F.array(*cells)).drop(*aliases)


def read_datasets(
    datasets_df: DataFrame, selected_cols: Sequence[str] = ()
) -> DataFrame:
    """Read each row of the datasets at ``uri`` as ``cells``; other input columns pass through.

    With ``selected_cols``, ``cells`` holds only those columns, null where a dataset lacks one.
    ``cell_count`` and ``filled_count`` then give the full row's total and non-null cell counts.
    """
    if selected_cols:
        return _read_selected_columns(datasets_df, selected_cols)
    output_schema = "columns array<string>, rows array<array<string>>"
    batches_df = _map_parts(datasets_df, parquet_parts.read_fields, output_schema)
    rows_df = batches_df.withColumn("fields", F.explode("rows"))
    cells = F.arrays_zip(F.col("columns").alias("name"), F.col("fields").alias("value"))
    return rows_df.withColumn("cells", cells).drop("columns", "rows", "fields")


def read_row_texts(datasets_df: DataFrame) -> DataFrame:
    """Serialize each row of the datasets at ``uri`` as ``row_text``, comparable across schemas.

    The text lists the row's non-null values sorted by column name, e.g. ``a=1|b=2``.
    """
    batches_df = _map_parts(
        datasets_df, parquet_parts.read_texts, "row_text array<string>"
    )
    rows_df = batches_df.withColumn("row_text", F.explode("row_text"))
    return rows_df.withColumn("row_text", F.substr("row_text", F.lit(2)))


def read_values(datasets_df: DataFrame) -> DataFrame:
    """Read each non-null value of the datasets at ``uri`` with ``column_name`` and ``column_type``.

    Depending on its type, the value is in ``number_value``, ``time_value`` or ``text_value``.
    """
    value_types = {
        "number_value": "double",
        "time_value": "timestamp",
        "text_value": "string",
    }
    arrays_ddl = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in value_types.items()
    )
    output_schema = f"column_name string, column_type string, {arrays_ddl}"
    batches_df = _map_parts(datasets_df, parquet_parts.read_values, output_schema)
    return batches_df.select(
        *batches_df.drop(*value_types).columns, F.inline(F.arrays_zip(*value_types))
    )


def describe_datasets(datasets_df: DataFrame) -> DataFrame:
    """Add ``columns`` and ``row_count`` to the datasets at ``uri``, using only Parquet footers."""
    footers_df = _map_parts(
        datasets_df, parquet_parts.read_footer, "columns array<string>, rows bigint"
    )
    return footers_df.groupBy(footers_df.columns[:-1]).agg(
        F.sum("rows").alias("row_count")
    )


def _parent_name(file_url: Column) -> Column:
    """Return the URL-decoded parent directory name, treating ``+`` as a literal, not a space."""
    folder = F.substring_index(F.substring_index(file_url, "/", -2), "/", 1)
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


def read_columns(
    spark: SparkSession, folder: str, selected_cols: Sequence[str]
) -> DataFrame:
    """Read ``dataset`` and ``selected_cols`` from all datasets in a curated directory as one table.

    Columns are matched case-insensitively by name and are null where a dataset lacks them. This is
    a plain Parquet scan, with column pruning, predicate pushdown and no schema merging.
    """
    schema = StructType([StructField(name, StringType()) for name in selected_cols])
    uri = storage.qualify_path(spark, folder)
    if storage.status(uri) is None:
        return spark.createDataFrame([], schema).select(F.lit("").alias("dataset"), "*")
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    df = storage.scan_parquet(spark, reader, [uri])
    parent = _parent_name(F.col("_metadata.file_path"))
    in_dataset = F.col("_metadata.file_path").rlike(r"\.parquet/[^/]+\z")
    file_split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "stretch"
    )
    df = df.filter(in_dataset).select(
        parent.alias("name"), file_split, F.struct("*").alias("row")
    )
    hashed_df = zone_entries(spark, uri).filter(F.col("name").startswith(HASHED_PREFIX))
    joined_df = lookup_join(
        df, hashed_df.select("name", "dataset"), ["name"], salt_from_columns("stretch")
    )
    dataset = F.coalesce("dataset", folder_dataset(F.col("name")))
    return joined_df.select(dataset.alias("dataset"), "row.*")
