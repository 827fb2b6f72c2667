"""Task-side readers and writers for Parquet part files whose schemas vary by dataset."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lakequay.functions.csv_text import INNER_SEPARATOR
from lakequay.functions.locations import HASHED_PREFIX, NAME_FILE
from lakequay.sources import storage

# A task buffers one row group at a time and transposes one chunk at a time.
# Arrow needs the entire unencoded row group in memory, so its size determines worker memory usage.
_ROW_GROUP_BYTES = 8 << 20
_CELLS_PER_CHUNK = 200_000
_COUNTS_PER_BATCH = 500
# Below this row count, dictionary encoding adds overhead and saves almost no space.
_DICTIONARY_ROWS = 500

# The writer receives values as strings, with timestamps in epoch microseconds.
_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_PART_KEY = itemgetter("target", "part")
_EMPTY = pa.scalar("")
_NULL = pa.scalar(None, pa.string())


def _run_start_indices(batch: pa.RecordBatch, *key_cols: str) -> list[int]:
    """Return the start index of each run of consecutive rows with equal ``key_cols`` values."""
    changes = reduce(
        pc.or_, (pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key_cols)
    )
    return [0, *(index + 1 for index in pc.indices_nonzero(changes).to_pylist())]


def _parse_fields(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield a batch's metadata columns, its parsed rows, and each input row's offset into them.

    Lines from many small files are split together, because per-call overhead would dominate.
    """
    if "fields" in batch.column_names:
        yield batch.drop_columns("fields"), batch["fields"], np.arange(len(batch) + 1)
        return
    for start, stop in pairwise([*_run_start_indices(batch, "separator"), len(batch)]):
        sub_batch = batch[start:stop]
        separator = batch["separator"][start].as_py()
        split = pc.split_pattern(sub_batch["lines"].flatten(), separator)
        texts = pc.replace_substring(split.values, INNER_SEPARATOR, separator)
        values = pc.if_else(pc.equal(texts, _EMPTY), _NULL, texts)
        fields = pa.ListArray.from_arrays(split.offsets, values)
        offsets = sub_batch["lines"].offsets.to_numpy()
        yield sub_batch.drop_columns("lines"), fields, offsets - offsets[0]


def _split_by_part(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.ListArray]]:
    """Split batches where the target or part changes, and yield each run's first row and fields."""
    for batch, fields, offsets in chain.from_iterable(map(_parse_fields, batches)):
        starts = _run_start_indices(batch, "target", "part")
        bounds = pairwise(offsets[[*starts, len(batch)]].tolist())
        for first_row, (start, stop) in zip(batch.take(starts).to_pylist(), bounds):
            yield first_row, fields.slice(start, stop - start)


def _rows_per_chunk(column_count: int) -> int:
    return max(1, _CELLS_PER_CHUNK // column_count)


def _cast_strings(texts: pa.Array, kind: pa.DataType) -> pa.Array:
    if kind == texts.type:
        return texts
    return (texts.cast(pa.int64()) if pa.types.is_timestamp(kind) else texts).cast(kind)


def _to_columns(fields: pa.ListArray, schema: pa.Schema) -> pa.RecordBatch:
    """Transpose rows into columns, padding short rows with nulls and dropping extra fields."""
    offsets = fields.offsets.to_numpy()
    indices = offsets[:-1] + np.arange(len(schema))[:, None]
    missing = (indices >= offsets[1:]).ravel()
    values = fields.values.take(
        pa.array(indices.ravel(), mask=missing if missing.any() else None)
    )
    columns = [values.slice(i * len(fields), len(fields)) for i in range(len(schema))]
    return pa.record_batch(
        list(map(_cast_strings, columns, schema.types)), schema=schema
    )


@lru_cache(maxsize=256)
def _schema(columns: tuple[str, ...], types: tuple[str, ...]) -> pa.Schema:
    return pa.schema(zip(columns, map(_TYPES.get, types or repeat("string"))))


def _row_groups(
    field_arrays: Iterable[pa.ListArray], schema: pa.Schema
) -> Iterator[pa.Table]:
    """Buffer parsed rows into tables of bounded size. Always yields at least one table."""
    chunk_size = _rows_per_chunk(len(schema))
    buffer = []
    buffered_bytes = 0
    for fields in field_arrays:
        for start in range(0, len(fields), chunk_size):
            if buffered_bytes >= _ROW_GROUP_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(_to_columns(fields.slice(start, chunk_size), schema))
            buffered_bytes += buffer[-1].get_total_buffer_size()
    yield pa.Table.from_batches(buffer, schema)


def _write_part(
    uri: str, schema: pa.Schema, field_arrays: Iterable[pa.ListArray]
) -> int:
    """Write rows to a Parquet file one row group at a time, and return the row count."""
    row_groups = _row_groups(field_arrays, schema)
    row_count = 0
    row_group = next(row_groups)
    options = {
        "compression": "snappy",
        "use_dictionary": len(row_group) >= _DICTIONARY_ROWS,
    }
    with (
        storage.create_file(uri) as file,
        pq.ParquetWriter(file, schema, store_schema=False, **options) as writer,
    ):
        while row_group is not None:
            writer.write_table(row_group)
            row_count += len(row_group)
            del row_group
            row_group = next(row_groups, None)
    return row_count


def write_parts(
    staging_dir: str, passthrough_cols: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's part files, and yield the ``passthrough_cols`` and ``row_count`` of each.

    A part is committed to its dataset only once it is complete, and a retry produces the same
    files, so a failed task leaves no partial files or duplicate rows in the dataset.
    """
    temp_uri = f"{staging_dir}-draft-{uuid.uuid4().hex}/part"
    results = []
    for (target, part), runs in groupby(
        _split_by_part(batches), key=lambda run: _PART_KEY(run[0])
    ):
        metadata, fields = next(runs)
        schema = _schema(tuple(metadata["columns"]), tuple(metadata.get("types", ())))
        row_count = _write_part(
            temp_uri, schema, chain([fields], map(itemgetter(1), runs))
        )
        storage.move_if_absent(
            temp_uri, f"{staging_dir}/{target}/part-{part:07d}.snappy.parquet"
        )
        if target.rpartition("/")[2].startswith(HASHED_PREFIX):
            storage.write_text(temp_uri, metadata["dataset"])
            storage.move_if_absent(temp_uri, f"{staging_dir}/{target}/{NAME_FILE}")
        results.append(
            {col: metadata[col] for col in passthrough_cols} | {"row_count": row_count}
        )
        if len(results) >= _COUNTS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(results)
            results = []
    if results:
        yield pa.RecordBatch.from_pylist(results)
    # Workers are long-lived and mostly idle, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _cast_to_string(column: pa.Array) -> pa.Array:
    return column if isinstance(column, pa.StringArray) else column.cast(pa.string())


def _read_chunks(uri: str) -> Iterator[tuple[list[str], list[pa.Array]]]:
    """Yield a file's column names and columns cast to string, in chunks of bounded cell count."""
    with storage.open_file(uri) as stream:
        parquet_file = pq.ParquetFile(stream)
        chunk_size = _rows_per_chunk(parquet_file.metadata.num_columns)
        for batch in parquet_file.iter_batches(chunk_size, use_threads=False):
            yield batch.schema.names, [
                _cast_to_string(column) for column in batch.columns
            ]


def read_fields(uri: str) -> Iterator[tuple]:
    """Yield each chunk's column names and its rows as lists of fields."""
    for names, columns in _read_chunks(uri):
        num_rows, num_cols = len(columns[0]), len(columns)
        row_major_indices = (
            np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
        )
        values = pa.concat_arrays(columns).take(row_major_indices)
        yield names, pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * num_cols, values
        )


def read_chosen(selected_cols: Sequence[str], uri: str) -> Iterator[tuple]:
    """Yield each chunk's column count, per-row non-null counts, and selected columns."""
    for names, columns in _read_chunks(uri):
        non_null_counts = np.full(len(columns[0]), len(columns), np.int32)
        for column in columns:
            if column.null_count:
                non_null_counts -= column.is_null().to_numpy(zero_copy_only=False)
        nulls = pa.nulls(len(non_null_counts), pa.string())
        values = (
            columns[names.index(name)] if name in names else nulls
            for name in selected_cols
        )
        yield len(columns), pa.array(non_null_counts), *values


def read_texts(uri: str) -> Iterator[tuple]:
    """Yield each chunk's rows serialized as ``|a=1|b=2``, in column name order, omitting nulls."""
    for names, columns in _read_chunks(uri):
        pairs = (
            pc.binary_join_element_wise(
                pa.scalar(f"|{name}=", pa.string()), column, _EMPTY
            )
            for name, column in sorted(zip(names, columns), key=itemgetter(0))
        )
        yield (pc.binary_join_element_wise(*pairs, _EMPTY, null_handling="replace"),)


def read_values(uri: str) -> Iterator[tuple]:
    """Yield ``(name, type, numbers, timestamps, strings)`` per column and chunk, omitting nulls."""
    type_names = {dtype: type_name for type_name, dtype in _TYPES.items()}
    with storage.open_file(uri) as stream:
        parquet_file = pq.ParquetFile(stream)
        for batch in parquet_file.iter_batches(
            _rows_per_chunk(parquet_file.metadata.num_columns)
        ):
            for field, column in zip(batch.schema, batch.columns):
                type_name = type_names[field.type]
                dtype = _TYPES["double" if type_name == "bigint" else type_name]
                values = column.drop_null().cast(dtype, safe=False)
                output_types = (
                    _TYPES[name] for name in ("double", "timestamp", "string")
                )
                yield field.name, type_name, *(
                    values if t == dtype else pa.array([], t) for t in output_types
                )


def read_footer(uri: str) -> Iterator[tuple]:
    """Yield the column names and row count from a Parquet file's footer."""
    with storage.open_file(uri) as stream:
        parquet_file = pq.ParquetFile(stream)
        yield parquet_file.schema_arrow.names, parquet_file.metadata.num_rows
