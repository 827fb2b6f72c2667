"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most datasets and job tables consist of small files, so pack many files into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # A run has many short jobs, which streaming repeats: reuse generated code and skip tracing.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("lakequay").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding any already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _is_local_master(spark: SparkSession) -> bool:
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="lakequay-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not _is_local_master(spark):
            raise ValueError(
                f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _temporary_folder()
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory.

    A checkpointed DataFrame survives executor loss and is never recomputed. This matters when
    it describes directories that the job later modifies, or when computing it has side effects.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def freeze_and_measure(rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Return the :func:`checkpoint` of ``rows`` and the aggregate values, without an extra job."""
    observation = Observation()
    metric_cols = [
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    ]
    checkpointed_df = checkpoint(rows.observe(observation, *metric_cols))
    metrics = observation.get
    return checkpointed_df, [metrics[str(index)] for index in range(len(aggregates))]


def without_size_estimate(rows: DataFrame) -> DataFrame:
    """Discard the size estimate so derived DataFrames are only broadcast based on runtime size.

    Otherwise Spark estimates data read from a directory or file from the one row holding its path.
    """
    spark = rows.sparkSession
    return rows.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema))


def task_count(spark: SparkSession) -> int:
    """Return the file I/O parallelism: the shuffle partition count, at least one task per core.

    Spark's default of 200 is meant for clusters, so local sessions default to one task per core.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local_master(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), cores)
