"""Deduplicate boilerplate lines, such as menus and footers, across documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.llm import bloom
from lakequay.llm.batches import hash_values, map_texts, split_lines
from lakequay.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    bind,
    select_keyed_texts,
    materialize,
    text,
    unique_column_name,
)
from lakequay.operators.joins import lookup_join, salt_from_columns

MAX_BROADCAST_BYTES = 32 << 20

_CANDIDATES_SCHEMA = f"{DOC_KEY_SCHEMA}, line_no int, key string"
_PROBES_SCHEMA = f"{DOC_KEY_SCHEMA}, line_no int, cell bigint, bits bigint"


@dataclass(frozen=True)
class _KeyedLines:
    """Normalized deduplication keys for all lines in a batch of documents."""

    chunk: pa.RecordBatch
    keys: pa.Array
    bounds: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_KeyedLines]:
        for batch in batches:
            lines = split_lines(batch["text"])
            yield cls(
                batch,
                pc.ascii_lower(pc.ascii_trim_whitespace(lines.values)),
                lines.bounds,
            )

    def long_enough(self, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and hashes of keys with at least ``min_chars`` code points."""
        indices = np.flatnonzero(pc.utf8_length(self.keys).to_numpy() >= min_chars)
        return indices, hash_values(self.keys.take(indices))

    def describe(self, indices: np.ndarray, **columns) -> pa.RecordBatch:
        rows = np.searchsorted(self.bounds, indices, "right") - 1
        doc_keys = {name: self.chunk[name].take(rows) for name in DOC_KEY}
        line_no = (indices - self.bounds[rows]).astype(np.int32)
        return pa.record_batch({**doc_keys, "line_no": line_no, **columns})


def _probe_by_broadcast(
    texts: DataFrame, twice: DataFrame, cell_count: int, min_chars: int
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        bloom.collect_filter(twice, cell_count)
    )

    def find_candidates(batches):
        for lines in _KeyedLines.read(batches):
            indices, hashes = lines.long_enough(min_chars)
            cell, bits = bloom.locate_bits(hashes, cell_count)
            indices = indices[broadcast_filter.value[cell] & bits == bits]
            yield lines.describe(indices, key=lines.keys.take(indices))

    return map_texts(texts, find_candidates, _CANDIDATES_SCHEMA)


def _probe_by_join(
    texts: DataFrame, twice: DataFrame, cell_count: int, min_chars: int
) -> DataFrame:
    def build_probes(batches):
        for lines in _KeyedLines.read(batches):
            indices, hashes = lines.long_enough(min_chars)
            cell, bits = bloom.locate_bits(hashes, cell_count)
            yield lines.describe(indices, cell=cell, bits=bits)

    def extract_candidates(batches):
        for lines in _KeyedLines.read(batches):
            line_numbers = lines.chunk["line_nos"]
            doc_offsets = np.repeat(
                lines.bounds[:-1], line_numbers.value_lengths().to_numpy()
            )
            indices = doc_offsets + line_numbers.flatten().to_numpy()
            yield lines.describe(indices, key=lines.keys.take(indices))

    probes = map_texts(texts, build_probes, _PROBES_SCHEMA)
    joined = lookup_join(probes, twice, ["cell"], salt_from_columns(*DOC_KEY), "inner")
    hits = joined.filter("twice & bits = bits").groupBy(*DOC_KEY)
    candidate_docs = texts.join(
        hits.agg(F.collect_set("line_no").alias("line_nos")), DOC_KEY
    )
    return map_texts(candidate_docs, extract_candidates, _CANDIDATES_SCHEMA)


def find_duplicate_candidates(
    docs: DataFrame, min_chars: int, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return (doc, version, line_no, key) for all duplicate lines, plus rare false positives.

    Bloom filters are sized from the corpus line count. The duplicate filter is broadcast if it fits
    in ``max_broadcast_bytes``. Otherwise it stays distributed and the line hashes are joined to it.
    """
    texts = select_keyed_texts(docs)
    line_count = texts.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 0
    cell_count = bloom.cells_for(line_count)

    def build_partial_filters(batches):
        for lines in _KeyedLines.read(batches):
            yield bloom.build_filters(lines.long_enough(min_chars)[1], cell_count)

    duplicate_filter = bloom.merge_duplicate_filter(
        map_texts(texts.select("text"), build_partial_filters, bloom.CELLS_SCHEMA)
    )
    can_broadcast = cell_count * bloom.CELL_BYTES <= max_broadcast_bytes
    return (_probe_by_broadcast if can_broadcast else _probe_by_join)(
        texts, duplicate_filter, cell_count, min_chars
    )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    deduped_text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
    return F.struct(
        F.when(dropped_indices.isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(dropped_indices, F.array()).alias("dropped"),
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["smallest", "largest"] = "smallest",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    output: str = "lines",
) -> DataFrame:
    """Remove each frequently duplicated line from all but one document.

    Lines are keyed by trimming ASCII whitespace and ASCII-lowercasing. A key with at least
    ``min_chars`` code points that appears in at least ``min_documents`` documents is retained only
    in the document with the smallest or largest id, depending on ``keep``. That document retains
    every occurrence. Bloom filters select candidates, and only those are shuffled and compared as
    text.

    The ``output`` struct contains the remaining ``text``, ``n_lines`` before deduplication, and the
    zero-based indices of the ``dropped`` lines. Null or empty text counts as one empty line and is
    unchanged; text with every line removed becomes empty. Duplicate rows count once, and a null id
    sorts as the largest. Other columns are preserved, and empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("a shared line is in at least two documents")
    canonical_doc = {"smallest": F.min, "largest": F.max}[keep]("doc")
    candidates = materialize(
        find_duplicate_candidates(docs, min_chars, max_broadcast_bytes)
    )
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(F.count_distinct("doc").alias("documents"), canonical_doc.alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = (
        lookup_join(
            candidates, duplicate_keys, ["key"], salt_from_columns(*DOC_KEY), "inner"
        )
        .filter("doc != keeper")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("found"))
    )
    dropped_col = unique_column_name(docs, "dropped")
    result = bind(
        F.split(text(), "\n"), lambda lines: _remove_lines(lines, F.col(dropped_col))
    )
    return (
        join_results(docs, materialize(lines_to_drop), dropped_col)
        .withColumn(output, result)
        .drop(dropped_col)
    )
