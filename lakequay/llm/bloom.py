"""Two Bloom filters stored as a table: one for seen hashes and one for duplicate hashes.

Each hash sets a few bits in one 64-bit cell. A bit that is already set is also set in the duplicate
filter. Tasks build partial filters whose cells merge in any order, so neither filter has to fit on
one machine. The duplicate filter has no false negatives and a low false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm.batches import run_starts, mix_hashes

CELLS_SCHEMA = "cell bigint, once bigint, twice bigint"
CELL_BYTES = 8

# Sized for a false positive rate of about 0.5%.
_HASHES_PER_CELL = 4
_BITS_PER_HASH = 5
_SEGMENT_BITS = 10


def cells_for(hash_count: int) -> int:
    return hash_count // _HASHES_PER_CELL + 1


def locate_bits(hashes: np.ndarray, cell_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask of each hash."""
    mixed_hashes = mix_hashes(hashes)
    bitmasks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_HASH):
        bitmasks |= np.uint64(1) << ((mixed_hashes >> (58 - 6 * i)) & 63)
    return (hashes % cell_count).astype(np.int64), bitmasks.view(np.int64)


def _merge_cells(
    cell: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    """Merge rows pairwise until one row remains per cell."""
    order = np.argsort(cell)
    cell, once, twice = cell[order], once[order], twice[order]
    while len(starts := run_starts(cell)) < len(cell):
        index_in_cell = np.arange(len(cell)) - np.repeat(
            starts, np.diff(starts, append=len(cell))
        )
        odd_rows = np.flatnonzero(index_in_cell % 2)
        twice[odd_rows - 1] |= twice[odd_rows] | (once[odd_rows - 1] & once[odd_rows])
        once[odd_rows - 1] |= once[odd_rows]
        cell, once, twice = (
            np.delete(column, odd_rows) for column in (cell, once, twice)
        )
    return pa.record_batch({"cell": cell, "once": once, "twice": twice})


def build_filters(hashes: np.ndarray, cell_count: int) -> pa.RecordBatch:
    """Build both filters from ``hashes`` and return the non-empty cells."""
    cell, bitmasks = locate_bits(hashes, cell_count)
    return _merge_cells(cell, bitmasks, np.zeros_like(bitmasks))


def merge_duplicate_filter(partial_filters: DataFrame) -> DataFrame:
    """Merge the per-task filters and return the duplicate filter's non-empty (cell, twice) rows."""

    def merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            cells = pa.concat_batches(
                [*merged, batch.select(["cell", "once", "twice"])]
            )
            merged = [_merge_cells(*(column.to_numpy() for column in cells.columns))]
        yield from merged

    segments = partial_filters.withColumn(
        "segment", F.shiftright("cell", _SEGMENT_BITS)
    )
    merged = segments.groupBy("segment").applyInArrow(merge_segment, CELLS_SCHEMA)
    return merged.filter("twice != 0").select("cell", "twice")


def collect_filter(duplicate_filter: DataFrame, cell_count: int) -> np.ndarray:
    """Collect the duplicate filter to the driver as a dense array.

    The caller must check that ``cell_count`` cells fit in memory.
    """
    sparse_cells = duplicate_filter.toArrow()
    dense_cells = np.zeros(cell_count, np.int64)
    dense_cells[sparse_cells["cell"].to_numpy()] = sparse_cells["twice"].to_numpy()
    return dense_cells
