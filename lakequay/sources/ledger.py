"""Append-only Parquet tables with atomic batches, so interrupted jobs leave no partial results.

A batch is staged under a hidden name and then renamed to ``batch=<name>``. The table is ordinary
partitioned Parquet for any reader, and committed data is never rewritten.

Reading a job's history would otherwise open a file for every past run, so batches are also
compacted into increasingly large sorted tables under ``_merged``. History reads scan only those
tables and the uncompacted batches.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakequay.operators.joins import lowest, filter_by_batch_keys
from lakequay.session import checkpoint
from lakequay.sources import storage

BATCH = "batch"
_FULL_SUFFIX = "-full"
_MAX_CHANGE_BATCHES = 16
_MAX_UNCOMPACTED_BATCHES = 16
_MERGED, _CONTENTS = "_merged", "_batches"
_logger = logging.getLogger(__name__)


def _has_rows(folder: str) -> bool:
    fs, path = storage.resolve_filesystem(folder)
    parts = (
        f"{path}/{name}"
        for name in storage.iter_entry_names(folder)
        if name.startswith("part-")
    )
    return any(pq.read_metadata(part, filesystem=fs).num_rows for part in parts)


class Ledger:
    """An append-only table. Compaction sorts by ``sort_by``, which defaults to the first column."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, sort_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {BATCH} string"
        self.columns = self._schema.names
        self._sort_by = sort_by or self.columns[:1]

    def batch_folder(self, batch: str) -> str:
        return f"{self.folder}/{BATCH}={batch}"

    def batches(self) -> list[str]:
        entries = (
            name.partition("=") for name in storage.iter_entry_names(self.folder)
        )
        return sorted(batch for column, _, batch in entries if column == BATCH)

    def next_batch(self) -> str:
        """Return the next batch name in a numbered table, even if old batches have expired."""
        known_batches = chain(self.batches(), *self._merged().values())
        batch_numbers = (int(batch.partition("-")[0]) for batch in known_batches)
        return f"{max(batch_numbers, default=0) + 1:010d}"

    def has(self, batch: str) -> bool:
        return storage.status(self.batch_folder(batch)) is not None

    def read_with_batch(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` partition column."""
        storage.make_folder(self.folder)
        if batches is None:
            folders = [self.folder]
        else:
            folders = [self.batch_folder(batch) for batch in batches if self.has(batch)]
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder
        )
        df = storage.scan_parquet(self.spark, reader, folders or [self.folder])
        return df if folders else df.limit(0)

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the rows committed so far, optionally limited to the given batches."""
        return self.read_with_batch(batches).drop(BATCH)

    def _merged(self) -> dict[str, list[str]]:
        """Map each active compacted table to its batches, newest table first.

        Table ``5-8`` was written by compaction 8 and supersedes those from compactions 5 to 7.
        """
        names = storage.iter_entry_names(f"{self.folder}/{_MERGED}")
        start_by_end = {
            int(end): int(start) for start, end in (name.split("-") for name in names)
        }
        compacted, end = {}, max(start_by_end, default=0)
        while end:
            name = f"{start_by_end[end]}-{end}"
            manifest = storage.read_text(f"{self.folder}/{_MERGED}/{name}/{_CONTENTS}")
            compacted[name], end = manifest.split("\n"), start_by_end[end] - 1
        return compacted

    def _read_merged(
        self, table_names: Iterable[str], batches: Sequence[str]
    ) -> DataFrame:
        folders = [f"{self.folder}/{_MERGED}/{name}" for name in table_names]
        folders += map(self.batch_folder, batches)
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return storage.scan_parquet(self.spark, reader, folders)

    def _merge(self, compacted: dict[str, list[str]], uncompacted: list[str]) -> None:
        """Compact new batches with recent tables whose batch count is at most the running total.

        A row is copied again only when its table doubles, which keeps the active table count low.
        """
        end = 1 + max((int(name.split("-")[1]) for name in compacted), default=0)
        start = end
        superseded = []
        batches = list(uncompacted)
        for name, table_batches in compacted.items():
            if len(table_batches) > len(batches):
                break
            start = name.split("-")[0]
            superseded = [*superseded, name]
            batches = table_batches + batches
        staging_dir = self._draft()
        self._read_merged(superseded, uncompacted).sort(*self._sort_by).write.parquet(
            staging_dir
        )
        storage.write_text(f"{staging_dir}/{_CONTENTS}", "\n".join(batches))
        storage.move_if_absent(staging_dir, f"{self.folder}/{_MERGED}/{start}-{end}")

    def history(self) -> DataFrame | None:
        """Read all history, compacting as needed; ``None`` if empty, so first runs skip a join."""
        compacted = self._merged()
        uncompacted = sorted(set(self.batches()).difference(*compacted.values()))
        if len(uncompacted) >= _MAX_UNCOMPACTED_BATCHES:
            self._merge(compacted, uncompacted)
            return self.history()
        return (
            self._read_merged(compacted, uncompacted)
            if compacted or uncompacted
            else None
        )

    def read_history(self) -> DataFrame:
        """Return the :meth:`history`, or an empty DataFrame if there is none."""
        history_df = self.history()
        return self.read() if history_df is None else history_df

    def _draft(self) -> str:
        return f"{self.folder}/_draft-{uuid.uuid4().hex}"

    def stream(self) -> DataFrame:
        """Stream the existing rows, followed by each new batch as it is committed."""
        storage.make_folder(self.folder)
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(storage.without_globs(self.folder))

    def add(self, df: DataFrame, batch: str | None = None) -> bool:
        """Commit ``df`` as a batch. Return ``False`` if it is empty or the batch already exists."""
        batch = batch or uuid.uuid4().hex
        if self.has(batch):
            return False
        staging_dir = self._draft()
        df.to(self._schema).write.parquet(staging_dir, compression="snappy")
        if _has_rows(staging_dir):
            storage.move(staging_dir, self.batch_folder(batch))
            return True
        fs, empty_staging_path = storage.resolve_filesystem(staging_dir)
        fs.delete_dir(empty_staging_path)
        return False

    def once(self, batch: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a batch, computing and committing it first if it does not exist."""
        if not self.has(batch):
            self.add(compute_fn(), batch)
        return self.read([batch])

    def unseen(
        self, df: DataFrame, key: Sequence[str], rising: Sequence[str] = ()
    ) -> DataFrame:
        """Return the distinct rows of ``df`` whose ``key`` is not yet in the table.

        ``rising`` names columns determined by the key that tend to increase, such as offsets and
        timestamps. Parquet statistics are then used to skip data below their minimums in ``df``.
        """
        history_df = self.history()
        if history_df is None:
            return df.distinct()
        df = checkpoint(df.distinct())
        for name in rising:
            history_df = history_df.filter(F.col(name) >= lowest(df, name))
        return checkpoint(
            df.join(
                filter_by_batch_keys(history_df.select(*key), df, key),
                list(key),
                "left_anti",
            )
        )

    def step(self, batch: str, name: str, action: Callable[[], object]) -> bool:
        """Run ``action`` for a committed batch unless it is marked done; return whether it ran."""
        marker_path = f"{self.batch_folder(batch)}/_{name}"
        if storage.status(marker_path) is not None:
            return False
        action()
        storage.create_file(marker_path).close()
        return True

    def serve(
        self,
        fetch_pending: Callable[[], DataFrame | None],
        process_batch: Callable[[str, DataFrame], None],
    ) -> list[str]:
        """Use the table as a job's work queue and return the run IDs completed by this call.

        Each run is a batch: any rows from ``fetch_pending`` are committed before
        ``process_batch(run_id, df)`` starts. An interrupted run is replayed from its committed rows
        before new rows are fetched, so ``process_batch`` must be idempotent.
        """

        def complete_run(run_id: str) -> bool:
            return self.step(
                run_id, "finished", lambda: process_batch(run_id, self.read([run_id]))
            )

        completed_runs = [
            run_id for run_id in self.batches()[-1:] if complete_run(run_id)
        ]
        if completed_runs:
            _logger.warning(
                "finished the interrupted run %s", self.batch_folder(completed_runs[0])
            )
        run_id = self.next_batch()
        pending_df = fetch_pending()
        if pending_df is not None and self.add(pending_df, run_id):
            complete_run(run_id)
            completed_runs.append(run_id)
        return completed_runs


class KeyedTable:
    """A single-writer table with one current row per key.

    Upserts append the changed rows, and reads return the latest row per key. Periodically an
    upsert also writes a full snapshot, so readers never merge more than a few batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self._ledger = Ledger(spark, folder, schema)
        self._key = list(key)

    def _live_batches(self) -> list[str]:
        batches = self._ledger.batches()
        snapshot_indexes = [
            index for index, batch in enumerate(batches) if batch.endswith(_FULL_SUFFIX)
        ]
        return batches[max(snapshot_indexes, default=0) :]

    def is_empty(self) -> bool:
        return not self._ledger.batches()

    def read(self) -> DataFrame:
        live_batches = self._live_batches()
        if len(live_batches) <= 1:
            return self._ledger.read(live_batches)
        latest_row = F.max_by(F.struct(*self._ledger.columns), BATCH).alias("newest")
        return (
            self._ledger.read_with_batch(live_batches)
            .groupBy(self._key)
            .agg(latest_row)
            .select("newest.*")
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. This operation is idempotent."""
        batch = self._ledger.next_batch()
        if len(self._live_batches()) < _MAX_CHANGE_BATCHES:
            self._ledger.add(df, batch)
        elif self._ledger.add(df, batch):
            self._ledger.add(self.read(), self._ledger.next_batch() + _FULL_SUFFIX)
