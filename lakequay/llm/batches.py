"""Vectorised text processing on size-bounded Arrow batches within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already configures it.

    The JVM and the Python worker each hold several copies of a batch, which can reach 64 MB by
    default. The setting is not restored afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _chunk_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Return row slices of about ``max_bytes`` of text each, without splitting any text."""
    starts = counts_to_offsets(byte_lengths(texts) + 1)[:-1]
    split_points = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_slices(batch["text"], max_bytes)
        )


def map_texts(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, bounding batches by the byte size of ``text``."""
    _set_default_batch_bytes(texts.sparkSession)
    return texts.mapInArrow(
        lambda batches: func(iter_chunks(batches, BATCH_BYTES)), schema
    )


def make_text_udf(func: Callable[..., dict], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps texts to a dict of struct fields.

    ``func`` receives a chunk of non-null texts and the matching rows of any additional columns.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _chunk_slices(columns[0], CHUNK_BYTES)
        ]
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    _set_default_batch_bytes(SparkSession.active())
    # The UDF is deterministic; the flag only stops Spark from re-evaluating it for a filter.
    return F.arrow_udf(apply_in_chunks, f"struct<{schema}>").asNondeterministic()


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated UTF-8 bytes of all values."""
    if not len(values):
        return np.empty(0, np.uint8)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]


def texts_from_bytes(data: bytes | np.ndarray, offsets: Iterable[int]) -> pa.Array:
    offsets = np.asarray(offsets, np.int64)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-letter ASCII character with a space."""
    texts = pc.utf8_lower(texts)
    data = concat_bytes(texts)
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    return texts_from_bytes(
        np.where(is_letter, data, ord(" ")), counts_to_offsets(byte_lengths(texts))
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across tasks."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Derive new hashes with a bijective avalanche mix, so each bit affects all others."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> 32)) * multiplier
    return (hashes ^ (hashes >> 29)) * multiplier


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(counts_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class TextSegments:
    """Flattened words or lines of a batch. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each segment's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the segments, returning their codes and the distinct values."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated segments, each followed by a space, and their byte offsets."""
        values = self.values.cast(pa.large_binary())
        list_array = pa.LargeListArray.from_arrays([0, len(values)], values)
        joined = pc.binary_join(list_array, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        return joined + b" ", counts_to_offsets(byte_lengths(values) + 1)


def split_words(texts: pa.Array) -> TextSegments:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    values = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_word = byte_lengths(values) > 0
    if is_word.all():
        return TextSegments(values, offsets)
    blanks_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return TextSegments(values.filter(pa.array(is_word)), offsets - blanks_before)


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds. An empty text yields one empty line."""
    line_lists = pc.split_pattern(texts, "\n")
    return TextSegments(
        line_lists.flatten(), line_lists.offsets.to_numpy().astype(np.int64)
    )


def repeated_line_counts(lines: TextSegments) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    codes, distinct_lines = lines.encoded()
    is_duplicate = byte_lengths(pc.ascii_trim_whitespace(distinct_lines))[codes] > 0
    is_duplicate[
        np.unique(lines.rows * len(distinct_lines) + codes, return_index=True)[1]
    ] = False
    return segment_sums(is_duplicate, lines.bounds)
