"""Point-in-time restore of overwritten raw files and datasets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.functions import messages, names
from lakequay.operators import notices
from lakequay.operators.joins import filter_by_batch_keys
from lakequay.operators.sequence import last_per_key
from lakequay.plans import state
from lakequay.sources import listing, storage
from lakequay.sources.message_log import MessageLog

_MESSAGE_TEMPLATE = "{file}: restored to an earlier version"


def _plan_restore_moves(
    spark: SparkSession, zone: str, folder: str, dataset: Column, as_of: datetime
) -> DataFrame:
    """Plan renames for each zone entry whose latest version at ``as_of`` is not the live one."""
    folder = storage.qualify_path(spark, folder)
    current_df = listing.zone_entries(spark, folder).withColumn("in_place", F.lit(True))
    replaced_df = listing.replaced_entries(spark, folder).withColumn(
        "in_place", F.lit(False)
    )
    versions_df = current_df.unionByName(replaced_df).withColumn("dataset", dataset)
    eligible_df = versions_df.filter(
        F.col("dataset").isNotNull() & (F.col("stored_at") <= as_of)
    )
    latest_df = last_per_key(eligible_df, ["name"], ["stored_at", "in_place", "uri"])
    return latest_df.filter("NOT in_place").select(
        F.lit(zone).alias("zone"),
        "dataset",
        "stored_at",
        F.col("uri").alias("staged"),
        names.join_path(folder, F.col("name")).alias("live"),
        names.join_path(
            f"{storage.new_version_folder(folder)}/old", F.col("name")
        ).alias("retired"),
    )


def restore_versions(
    spark: SparkSession,
    lake: Lake,
    as_of: datetime,
    selected_datasets: DataFrame | None = None,
) -> DataFrame:
    """Restore each raw file and dataset to its latest version written at or before ``as_of``.

    ``selected_datasets`` limits the restore to the names in its ``dataset`` column. Entries with
    no version that old are left unchanged. Versions are renamed, not copied, and the replaced ones
    are retained, so restoring to a later time undoes the restore. An interrupted run is completed
    first, and the user is notified once per change. No other job may write to the zones
    concurrently.

    Returns the ``zone`` (``raw`` or ``curated``), ``dataset``, ``stored_at`` and ``uri`` of each
    restored version.
    """
    restorations = state.restorations(spark, lake)

    def plan_moves() -> DataFrame:
        is_csv_file = F.col("is_file") & F.col("name").endswith(names.CSV_EXTENSION)
        raw_dataset = F.when(is_csv_file, names.stem(F.col("name")))
        raw_moves_df = _plan_restore_moves(
            spark, "raw", lake.raw_folder, raw_dataset, as_of
        )
        curated_moves_df = _plan_restore_moves(
            spark, "curated", lake.curated_folder, F.col("dataset"), as_of
        )
        moves_df = raw_moves_df.union(curated_moves_df)
        return (
            moves_df
            if selected_datasets is None
            else filter_by_batch_keys(moves_df, selected_datasets, ["dataset"])
        )

    def apply_moves(run_id: str, moves_df: DataFrame) -> None:
        storage.promote_all(moves_df)
        extension = F.when(F.col("zone") == "raw", names.CSV_EXTENSION).otherwise(
            names.PARQUET_EXTENSION
        )
        text = messages.render_template(
            _MESSAGE_TEMPLATE, {"file": F.concat("dataset", extension)}
        )
        messages_df = notices.user_messages(
            moves_df, lake.topics, "restored", text, F.xxhash64("retired")
        )
        MessageLog(spark, lake, "restore").publish(messages_df, f"restore-{run_id}")

    restored_df = restorations.read(restorations.serve(plan_moves, apply_moves))
    return restored_df.select(
        "zone", "dataset", "stored_at", F.col("live").alias("uri")
    )
