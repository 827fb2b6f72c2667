"""File system access for jobs that represent files as DataFrame rows.

Spark's file sources take their paths from the driver, and skip empty files and names that start
with ``_`` or ``.``. Ingestion must account for those files too, and selects its inputs with joins.
Each file is therefore a row with a ``uri``, which tasks open through Arrow.

A ``uri`` is literal, as in a Hadoop path: globs and percent escapes are not interpreted. The only
escape is for non-UTF-8 bytes, which can occur in file names on a mounted file system. Each is
encoded as U+0000, which is invalid in file names, followed by two hex digits.
"""

from __future__ import annotations

import errno
import os
import posixpath
import re
import stat
import time
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, suppress
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakequay.session import freeze_and_measure, preferring, task_count

# Per-zone folder for staging new versions and archiving replaced ones.
VERSIONS_FOLDER = "_versions"

# A task processes one part of 4 to 128 blocks, holding one block in memory at a time.
BLOCK_BYTES = 1 << 20
_MIN_BLOCKS_PER_PART = 4
_MAX_BLOCKS_PER_PART = 128
_PARTS_PER_FILE = 8
BYTES_PER_TASK = 64 << 20

_WRITE_BUFFER_BYTES = 64 << 10
_BATCH_ROWS = 10_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_SURROGATE_BYTE = re.compile(r"[\udc80-\udcff]")
_ESCAPED_BYTE = re.compile(r"\x00([89A-F][0-9A-F])")
_NO_SUCH_PATH = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)
_LOCAL_FS = fs.LocalFileSystem()
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class Entry(NamedTuple):
    """Metadata for a file or folder. ``name`` uses the same escaping as a ``uri``."""

    name: str
    is_file: bool
    size: int
    mtime_ns: int | None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the session's default file system, unless it already has a scheme."""
    if not _URI.fullmatch(path):
        default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        is_local = default_fs.startswith("file:")
        path = (
            f"file://{os.path.abspath(path or '/')}"
            if is_local
            else default_fs.rstrip("/") + path
        )
    return path.removesuffix("/")


def without_globs(uri: str) -> str:
    """Escape glob characters in ``uri`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", uri)


def scan_parquet(
    spark: SparkSession, reader: DataFrameReader, uris: Sequence[str]
) -> DataFrame:
    """Read Parquet folders, capping listing parallelism to avoid starting one task per folder."""
    with preferring(spark, {_LISTING_PARALLELISM_SETTING: str(task_count(spark))}):
        return reader.parquet(*map(without_globs, uris))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified ``uri`` to its file system and the path within it."""
    if uri.startswith("file:///") and "\0" not in uri:
        return _LOCAL_FS, uri.removeprefix("file://")
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    if scheme == "file":
        return _LOCAL_FS, _ESCAPED_BYTE.sub(lambda m: chr(0xDC00 + int(m[1], 16)), path)
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(f"{root}/")
    filesystem, base_path = _connections[root]
    return filesystem, base_path.rstrip("/") + path


def _entry_from_info(info: fs.FileInfo) -> Entry | None:
    if info.type == fs.FileType.NotFound:
        return None
    return Entry(info.base_name, info.is_file, info.size or 0, info.mtime_ns)


def _mounted_entry(path: str, name: str) -> Entry | None:
    try:
        stat_result = os.stat(path)
    except ValueError:
        return None
    except OSError as exc:
        if exc.errno not in _NO_SUCH_PATH:
            raise
        return None
    is_file = stat.S_ISREG(stat_result.st_mode)
    return Entry(
        name, is_file, stat_result.st_size if is_file else 0, stat_result.st_mtime_ns
    )


def status(uri: str) -> Entry | None:
    """Return the entry at ``uri``, or ``None`` for a missing or invalid path. Other errors raise."""
    filesystem, path = resolve_filesystem(uri)
    if is_mounted(uri):
        return _mounted_entry(path, posixpath.basename(uri))
    return _entry_from_info(filesystem.get_file_info(path))


def is_mounted(uri: str) -> bool:
    """Return whether ``uri`` is on a POSIX file system, such as a share mounted on every node."""
    return uri.startswith("file:")


def _mounted_names(path: str) -> Iterator[tuple[str, str]]:
    with suppress(FileNotFoundError), os.scandir(path) as entries:
        for entry in entries:
            yield entry.path, _SURROGATE_BYTE.sub(
                lambda m: f"\0{ord(m[0]) - 0xDC00:X}", entry.name
            )


def iter_entries(uri: str, share: int = 0, shares: int = 1) -> Iterator[Entry]:
    """Iterate over a folder's direct children, optionally only shard ``share`` of ``shares``.

    A missing folder yields nothing. Mounted folders are listed lazily, and ``stat`` is called only
    on entries in the shard.
    """

    def in_shard(name: str) -> bool:
        return zlib.crc32(name.encode()) % shares == share

    filesystem, path = resolve_filesystem(uri)
    if is_mounted(uri):
        entries = (
            _mounted_entry(*child)
            for child in _mounted_names(path)
            if in_shard(child[1])
        )
    else:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        entries = (
            _entry_from_info(info) for info in file_infos if in_shard(info.base_name)
        )
    return filter(None, entries)


def iter_entry_names(uri: str) -> Iterator[str]:
    """Like :func:`iter_entries`, but yield only names, avoiding a ``stat`` per entry on mounts."""
    if is_mounted(uri):
        return (name for _, name in _mounted_names(resolve_filesystem(uri)[1]))
    return (entry.name for entry in iter_entries(uri))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return (
        pa.OSFile(os.fsencode(path))
        if uri.startswith("file:")
        else filesystem.open_input_file(path)
    )


def read_text(uri: str) -> str | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    with suppress(FileNotFoundError), open_file(uri) as stream:
        return stream.read().decode()
    return None


def make_folder(uri: str) -> None:
    filesystem, path = resolve_filesystem(uri)
    # On a mount, even a redundant mkdir locks the parent folder, which all tasks share.
    if not (is_mounted(uri) and os.path.isdir(path)):
        filesystem.create_dir(path)


def create_file(uri: str) -> pa.NativeFile:
    make_folder(posixpath.dirname(uri))
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def write_text(uri: str, text: str) -> None:
    with create_file(uri) as stream:
        stream.write(text.encode())


def move(source: str, target: str) -> None:
    make_folder(posixpath.dirname(target))
    filesystem, path = resolve_filesystem(source)
    filesystem.move(path, resolve_filesystem(target)[1])


def move_if_absent(source: str, target: str) -> None:
    """Move a completed temporary file to ``target``, unless another attempt already created it."""
    try:
        if status(target) is None:
            move(source, target)
    except OSError:
        if status(target) is None:
            raise


def new_version_folder(zone: str) -> str:
    """Return a unique folder path in ``zone`` for one write's ``new`` and ``old`` entries."""
    timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{zone}/{VERSIONS_FOLDER}/{timestamp}-{uuid.uuid4().hex[:12]}"


def split_into_parts(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split each file into one or more numbered ``part`` rows covering bytes ``start`` to ``stop``.

    Part size scales with file size, so medium files are still read in parallel and large files do
    not produce many tiny parts.
    """
    target_blocks = f"ceil(byte_count / {block_bytes * _PARTS_PER_FILE})"
    blocks = f"greatest({_MIN_BLOCKS_PER_PART}, least({target_blocks}, {_MAX_BLOCKS_PER_PART}))"
    part_bytes = f"{blocks} * {block_bytes}"
    starts = f"posexplode(sequence(0L, greatest(byte_count - 1, 0), {part_bytes})) AS (part, start)"
    stop = f"least(start + {part_bytes}, byte_count) AS stop"
    return files_df.selectExpr("*", starts).selectExpr("*", stop)


def as_single_parts(files_df: DataFrame) -> DataFrame:
    """Like :func:`split_into_parts`, but treat each file as a single part."""
    return files_df.selectExpr("*", "0 AS part", "0L AS start", "byte_count AS stop")


def repartition_for_io(df: DataFrame, column: str) -> DataFrame:
    """Repartition to parallelize file I/O. The rows are tiny, so Spark would use too few tasks."""
    return df.repartition(task_count(df.sparkSession), column)


def repartition_parts(
    parts_df: DataFrame, key: str, byte_count: int | None = None
) -> DataFrame:
    """Distribute parts with the same ``key`` across partitions to avoid skew from large files.

    The partition count scales with the total size, which keeps task retries cheap. The size is
    computed here unless the caller passes it, or a bound on it, as ``byte_count``.
    """
    if byte_count is None:
        parts_df, (byte_count,) = freeze_and_measure(
            parts_df, F.expr("sum(stop - start)")
        )
    num_partitions = max(
        task_count(parts_df.sparkSession), (byte_count or 0) // BYTES_PER_TASK
    )
    return parts_df.repartitionById(
        num_partitions,
        F.expr(f"int(pmod(hash({key}) + bigint(part), {num_partitions}))"),
    )


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    if not isinstance(values[0], pa.Array):
        return pa.array(values, kind)
    return pa.ListArray.from_arrays(
        [0, *accumulate(map(len, values))], pa.concat_arrays(values)
    )


def _payload_size(value: object) -> int:
    if isinstance(value, pa.Array):
        return value.get_total_buffer_size()
    return len(value) if isinstance(value, bytes) else 0


def map_files(
    df: DataFrame,
    action: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Call ``action`` on the ``input_cols`` values of every row, on the executors.

    Each tuple it yields produces one output row: the input row, with the columns defined in
    ``result_ddl`` added or replaced. List values may be given as Arrow arrays.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_schema = StructType(
        [field for field in df.schema if field.name not in result_schema.names]
    )
    result_types = to_arrow_schema(result_schema).types

    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*buffer)
        row_indices = pa.array(row_indices)
        arrays = [batch[name].take(row_indices) for name in passthrough_schema.names]
        arrays += map(_to_arrow_array, columns, result_types)
        return pa.record_batch(
            arrays, names=passthrough_schema.names + result_schema.names
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, values in enumerate(
                zip(*(batch[name].to_pylist() for name in input_cols))
            ):
                for result in action(*values):
                    buffer.append((row_index, *result))
                    buffered_bytes += sum(map(_payload_size, result))
                    if len(buffer) >= _BATCH_ROWS or buffered_bytes >= BLOCK_BYTES // 2:
                        yield build_output_batch(batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_output_batch(batch, buffer)

    return df.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + result_schema.fields)
    )


def block_sized_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about one block for jobs started in this context.

    When rows carry file contents, Spark's default would send 64 MB batches to every worker.
    """
    return preferring(spark, {_BATCH_BYTES_SETTING: str(BLOCK_BYTES)})


def for_each_file(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the values of every row, on the executors, and wait for completion."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.to_pydict().values()):
                action(*values)
        return iter(())

    with block_sized_batches(df.sparkSession):
        df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
            "append"
        ).save()


def promote(staged: str, live: str, retired: str) -> None:
    """Move a staged file or folder to ``live``, archiving any previous version at ``retired``.

    This is idempotent, so a failed task or interrupted job can retry it: once ``staged`` has been
    moved, the call is a no-op.
    """
    if status(staged) is not None:
        if status(live) is not None:
            move(live, retired)
        move(staged, live)


def promote_all(moves_df: DataFrame) -> None:
    """Call :func:`promote` on each row's ``staged``, ``live`` and ``retired`` paths in parallel."""
    for_each_file(
        repartition_for_io(moves_df.select("staged", "live", "retired"), "live"),
        promote,
    )
