"""Group near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakequay.llm.batches import make_text_udf, concat_ranges, split_words
from lakequay.llm.components import connected_components
from lakequay.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    materialize,
    repartition_by_row_count,
    text,
    unique_column_name,
)
from lakequay.llm.gray_index import PAGE_SIZE, build_spanning_edges
from lakequay.operators.joins import SALT_BY_POSITION, lookup_join, salt_from_columns
from lakequay.session import checkpoint, freeze_and_measure

_SEED = 42


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_stops = np.minimum(
        shingle_starts + shingle_words, words.bounds[row_indices + 1]
    )
    word_bytes, offsets = words.spaced()
    spans = zip(offsets[shingle_starts].tolist(), (offsets[shingle_stops] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(word_bytes[start:stop], _SEED) for start, stop in spans], "<u8"
    )

    # Count set bits four at a time, using a per-text histogram of nibble values.
    nibble_bits = (np.arange(16)[:, None] >> np.arange(4)) & 1
    fingerprints = np.zeros(len(texts), np.int64)
    for shift in range(0, 64, 4):
        bins = row_indices * 16 + ((hashes.view(np.int64) >> shift) & 15)
        bit_counts = (
            np.bincount(bins, minlength=len(texts) * 16).reshape(-1, 16) @ nibble_bits
        )
        fingerprints |= (
            (2 * bit_counts > shingle_counts[:, None]) @ (1 << np.arange(4))
        ) << shift
    return fingerprints


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    simhash_udf = make_text_udf(
        lambda texts: {"bits": compute_fingerprints(texts, shingle_words)},
        "bits bigint",
    )
    fingerprints = docs.select(
        "doc_id", *doc_key_columns(), simhash_udf(text())["bits"].alias("fingerprint")
    )
    fingerprints, (row_count,) = freeze_and_measure(fingerprints, F.count("*"))
    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    distinct = checkpoint(
        repartition_by_row_count(
            fingerprints.groupBy("fingerprint").agg(*agg_exprs), row_count
        )
    )
    components = connected_components(
        build_spanning_edges(distinct, max_distance, page_size)
    )

    # Most documents are singletons and can be left out of the lookup tables.
    roots = components.select("smaller", "smaller").distinct()
    with_roots = distinct.join(
        components.union(roots).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    root = F.coalesce("root", "fingerprint")
    duplicates = with_roots.filter("copies > 1 OR root IS NOT NULL").withColumn(
        "root", root
    )
    duplicates = checkpoint(repartition_by_row_count(duplicates, row_count))
    group_ids = repartition_by_row_count(
        duplicates.groupBy("root").agg(F.min("first_id").alias("component_id")),
        row_count,
    )
    lookup = lookup_join(
        duplicates.select("fingerprint", "root"),
        group_ids,
        ["root"],
        salt_from_columns("fingerprint"),
    )
    return lookup_join(
        fingerprints, lookup, ["fingerprint"], SALT_BY_POSITION
    ).withColumns({"root": root, "component_id": F.coalesce("component_id", "doc_id")})


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A text shorter than
    ``shingle_words`` is a single shingle. Groups are the connected components formed by linking
    fingerprints within Hamming distance ``max_distance``. A group's ID is its smallest doc_id, or
    null if it has none. Identical fingerprints are indexed once (see ``gray_index``), so large
    groups of exact duplicates add no cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved, other columns are dropped, and empty input returns an empty result.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, page_size)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ID is kept (nulls last). Duplicates of that row are dropped.
    """
    keys = [unique_column_name(docs, key) for key in DOC_KEY]
    row_num_col = unique_column_name(docs, "number")
    groups = _assign_components(docs, shingle_words, max_distance, page_size).groupBy(
        "root"
    )
    canonical_keys = (
        groups.agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .select("first.*")
        .toDF(*keys)
    )
    matched = docs.withColumns(dict(zip(keys, doc_key_columns()))).join(
        materialize(canonical_keys), keys, "left_semi"
    )
    ranked = matched.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(keys).orderBy(keys))
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(*keys, row_num_col)
