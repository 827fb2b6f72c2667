"""Maintain each dataset's version history: source uploads and their validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.config import Lake
from lakequay.operators.joins import filter_by_batch_keys, salt_from_columns
from lakequay.operators.uploads import ARRIVAL_ORDER
from lakequay.operators.versions import version_history
from lakequay.plans import state
from lakequay.session import checkpoint


def record_versions(converted_uploads: DataFrame, lake: Lake) -> DataFrame:
    """Upsert converted uploads into the version history and return the full history.

    Uploads already recorded are skipped. Only datasets with a new version are renumbered, which
    also closes their previous version and handles late-arriving versions.
    """
    table = state.dataset_versions(converted_uploads.sparkSession, lake)
    versions = converted_uploads.select("dataset", *ARRIVAL_ORDER, "row_count")
    if not table.is_empty():
        stored = table.read().select(versions.columns)
        new_versions = checkpoint(versions.join(stored, "file_id", "left_anti"))
        versions = new_versions.unionByName(
            filter_by_batch_keys(
                stored, new_versions, ["dataset"], salt_from_columns("file_id")
            )
        )
    table.upsert(version_history(versions))
    return table.read().select(
        "file_id",
        "dataset",
        "version_no",
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
        "row_count",
        "row_change",
    )
