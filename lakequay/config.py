"""Configuration shared by all jobs: storage locations and CSV validation rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Required columns for every recording. The speed column name is a Latin V and two Cyrillic letters.
TIME_COLUMN = "Time"
SPEED_COLUMN = "Vпр"


@dataclass(frozen=True)
class CsvRules:
    """The CSV field separator and the columns required to pass validation."""

    separator: str = ";"
    required: tuple[str, ...] = (TIME_COLUMN, SPEED_COLUMN)

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\\\r\n':
            raise ValueError(f"unusable separator: {self.separator!r}")


@dataclass(frozen=True)
class Topics:
    """Names of the topics that status messages are published on."""

    user: str = "user"
    admin: str = "admin"


@dataclass(frozen=True)
class Inbox:
    """The folder that users upload files to.

    A plain inbox stores uploads directly, so each path has one version at a time. A ``numbered``
    inbox is managed by an upload service that stores every upload as ``<number>/<path>``, so
    multiple versions of a path can be pending at once. ``files_per_run`` limits how many files a
    run that lists the inbox processes, oldest first; the rest are deferred to later runs. Such a
    run also skips files modified within ``quiet_period``, as they may still be uploading.
    """

    folder: str
    numbered: bool = False
    files_per_run: int | None = None
    quiet_period: timedelta = timedelta(0)


@dataclass(frozen=True)
class Lake:
    """The data lake folders that the jobs maintain.

    ``raw`` holds unchanged copies of the uploads, ``curated`` one Parquet dataset per file, and
    ``state`` the receipts, validation results, messages and stream checkpoints. Requests and
    receipts reference files by these paths; ``storage`` (such as ``hdfs://namenode:8020``) is
    prepended to a path to access it.
    """

    raw: str = "/lake/raw"
    curated: str = "/lake/curated"
    state: str = "/lake/state"
    storage: str = ""
    rules: CsvRules = CsvRules()
    topics: Topics = Topics()

    def __post_init__(self) -> None:
        for name in ("raw", "curated", "state", "storage"):
            object.__setattr__(self, name, getattr(self, name).rstrip("/"))

    @property
    def raw_folder(self) -> str:
        return self.storage + self.raw

    @property
    def curated_folder(self) -> str:
        return self.storage + self.curated

    def state_folder(self, name: str) -> str:
        return f"{self.storage}{self.state}/{name}"
