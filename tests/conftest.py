from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakequay import Inbox, Lake
from lakequay.session import get_spark, preferring
from lakequay.sources import storage
from tests import awkward

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a fractional-hour UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_spark(f"local[*,{TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to exercise large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with preferring(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_snapshot(
        tmp_path_factory.mktemp("awkward"), awkward.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(storage=str(tmp_path / "store [a] 100%"))


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(str(tmp_path / "inbox"))


@pytest.fixture
def stopped_before_writes(monkeypatch):
    """Provide a context manager that interrupts a job just before it promotes its datasets."""

    def raise_interrupted(_):
        raise InterruptedError

    @contextmanager
    def interrupt_before_promotion() -> Iterator[None]:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(storage, "promote_all", raise_interrupted)
            yield

    return interrupt_before_promotion
