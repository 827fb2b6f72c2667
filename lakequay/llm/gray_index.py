"""A hierarchical index for Hamming distance joins on 64-bit fingerprints.

Fingerprints are sorted by Gray code rank, so adjacent ones share many bits. Each node of a tree
over that order stores the bits common to all its descendants, as a mask and a pattern. The join
descends from node pairs to child pairs, accumulates the Hamming distance over the bits fixed in
both nodes, and prunes a pair and its subtrees once that distance exceeds the threshold.

The lower levels are stored in pages that a task searches in memory; the upper levels are
DataFrames. Page size is bounded regardless of fingerprint skew, and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm.components import EDGES_SCHEMA, union_edges
from lakequay.llm.documents import repartition_by_row_count
from lakequay.operators.sequence import with_window_columns
from lakequay.session import checkpoint, task_count

PAGE_SIZE = 1 << 16

_TABLE_FANOUT = 16
_PAIRS_PER_BATCH = 1 << 15
_PAGE_PAIRS_PER_TASK = 64
_PAGES_SCHEMA = "rank bigint, ones bigint, any bigint, fingerprints binary"


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add ``rank``, the inverse Gray code of ``fingerprint``."""
    ranked = fingerprints.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked


@dataclass(frozen=True)
class _TreeLevel:
    """One level of a page's binary tree. Node ``i`` has children ``2i`` and ``2i + 1``."""

    masks: np.ndarray
    patterns: np.ndarray


def _build_tree_levels(fingerprints: np.ndarray, height: int) -> list[_TreeLevel]:
    """Build a page's tree levels, ordered from the root to the leaf fingerprints."""
    and_bits = or_bits = fingerprints
    levels = []
    for _ in range(height + 1):
        levels.append(_TreeLevel(~(and_bits ^ or_bits), and_bits))
        pair_starts = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, pair_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, pair_starts)
    return levels[::-1]


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for all fingerprints within ``max_distance``.

    Compares page ``left`` with page ``right``, or with itself if ``right`` is None.
    """
    height = (max(len(left), 0 if right is None else len(right)) - 1).bit_length()
    left_tree = _build_tree_levels(left, height)
    right_tree = left_tree if right is None else _build_tree_levels(right, height)
    root = np.zeros(1, np.int64)
    stack = [(0, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        depth, a, b, compared_bits, distances = stack.pop()
        left_level = left_tree[depth]
        right_level = right_tree[depth]
        fixed_bits = left_level.masks[a] & right_level.masks[b]
        diff_bits = (
            (left_level.patterns[a] ^ right_level.patterns[b])
            & fixed_bits
            & ~compared_bits
        )
        distances = distances + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(distances <= max_distance)
        if depth == height:
            yield a[candidates], b[candidates]
            continue
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            parents = candidates[start : start + _PAIRS_PER_BATCH]
            child_a = np.add.outer([0, 0, 1, 1], 2 * a[parents]).ravel()
            child_b = np.add.outer([0, 1, 0, 1], 2 * b[parents]).ravel()
            is_valid = (child_a < len(left_tree[depth + 1].masks)) & (
                child_b < len(right_tree[depth + 1].masks)
            )
            is_valid = is_valid & (child_a <= child_b) if right is None else is_valid
            parents = np.tile(parents, 4)[is_valid]
            stack.append(
                (
                    depth + 1,
                    child_a[is_valid],
                    child_b[is_valid],
                    fixed_bits[parents],
                    distances[parents],
                )
            )


def _build_page(entries: pa.RecordBatch) -> pa.RecordBatch:
    fingerprints = entries["fingerprint"].to_numpy()
    page = {
        "rank": entries["rank"][0].as_py(),
        "ones": int(np.bitwise_and.reduce(fingerprints)),
        "any": int(np.bitwise_or.reduce(fingerprints)),
        "fingerprints": fingerprints.tobytes(),
    }
    return pa.RecordBatch.from_pylist([page])


def _build_pages(entries: DataFrame, page_size: int) -> DataFrame:
    """Sort fingerprints by Gray code rank and split them into pages.

    Splits fall where adjacent ranks differ in a high bit, so each page retains more common bits.
    """

    def paginate(batches):
        buffered = []
        for batch in batches:
            remaining = pa.concat_batches([*buffered, batch])
            while len(remaining) > page_size:
                ranks = (
                    remaining["rank"]
                    .to_numpy()[page_size // 4 : page_size + 1]
                    .view(np.uint64)
                )
                split_index = (
                    page_size // 4 + 1 + int(np.argmax(ranks[:-1] ^ ranks[1:]))
                )
                yield _build_page(remaining[:split_index])
                remaining = remaining[split_index:]
            buffered = [remaining]
        yield from map(_build_page, buffered)

    ordered = (
        with_gray_rank(entries).repartitionByRange("rank").sortWithinPartitions("rank")
    )
    return checkpoint(ordered.mapInArrow(paginate, _PAGES_SCHEMA))


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the (a, b) page rank pairs that the upper index levels cannot prune."""
    level_size = page_count = pages.count()
    summaries = checkpoint(
        repartition_by_row_count(pages.select("rank", "ones", "any"), page_count)
    )
    numbered = with_window_columns(summaries, [], ["rank"], totals={"number": F.lit(1)})
    parent_id = F.expr(f"id div {_TABLE_FANOUT}")
    levels = [
        checkpoint(
            repartition_by_row_count(
                numbered.withColumn("id", F.col("number") - 1), page_count
            )
        )
    ]
    while level_size > _TABLE_FANOUT:
        bit_aggs = F.bit_and("ones").alias("ones"), F.bit_or("any").alias("any")
        levels.append(levels[-1].groupBy(parent_id.alias("id")).agg(*bit_aggs))
        level_size = -(-level_size // _TABLE_FANOUT)

    pairs = pages.sparkSession.range(1).select(
        F.struct("id").alias("a"), F.struct("id").alias("b")
    )
    distance_lower_bound = (
        "bit_count((a.ones ^ b.ones) & ~(a.ones ^ a.any) & ~(b.ones ^ b.any))"
    )
    for level in reversed(levels):
        pairs = pairs.select(
            F.col("a.id").alias("above_a"), F.col("b.id").alias("above_b")
        )
        for side in "ab":
            children = level.select(
                parent_id.alias(f"above_{side}"), F.struct("*").alias(side)
            )
            pairs = pairs.join(children, f"above_{side}")
        pairs = pairs.filter(
            f"a.id <= b.id AND {distance_lower_bound} <= {max_distance}"
        )
    pairs = pairs.select(F.col("a.rank").alias("a"), F.col("b.rank").alias("b"))
    return checkpoint(repartition_by_row_count(pairs, page_count * _TABLE_FANOUT**2))


def _build_page_edges(
    left: np.ndarray, right: np.ndarray | None, max_distance: int
) -> pa.RecordBatch:
    """Build edges from the fingerprints in one or two pages to their component's minimum."""
    nodes = (left if right is None else np.concatenate([left, right])).view(np.int64)
    roots = np.arange(len(nodes))
    for a, b in find_close_pairs(left, right, max_distance):
        union_edges(roots, a, b if right is None else b + len(left))
    component_min = nodes.copy()
    np.minimum.at(component_min, roots, nodes)
    has_edge = nodes != component_min[roots]
    return pa.record_batch(
        {"node": nodes[has_edge], "smaller": component_min[roots][has_edge]}
    )


def build_spanning_edges(
    entries: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (node, smaller) edges with the same connectivity as all pairs within ``max_distance``.

    ``entries`` must be deduplicated on ``fingerprint``. Each page pair emits at most one edge per
    fingerprint, however densely the fingerprints cluster.
    """

    def generate_edges(batches):
        for batch in batches:
            for page_a, page_b in zip(batch["page_a"], batch["page_b"]):
                left, right = (
                    np.frombuffer(page.as_py(), np.uint64) for page in (page_a, page_b)
                )
                yield _build_page_edges(
                    left, None if page_a == page_b else right, max_distance
                )

    pages = _build_pages(entries.select("fingerprint"), page_size)
    pairs = _find_candidate_page_pairs(pages, max_distance)
    partition_count = max(
        pairs.count() // _PAGE_PAIRS_PER_TASK, task_count(entries.sparkSession)
    )
    for side in "ab":
        page_contents = pages.select("rank", "fingerprints").toDF(side, f"page_{side}")
        pairs = pairs.join(page_contents.hint("merge"), side)
    return pairs.repartition(partition_count, "a", "b").mapInArrow(
        generate_edges, EDGES_SCHEMA
    )
