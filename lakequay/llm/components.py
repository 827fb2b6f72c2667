"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm.documents import repartition_by_row_count
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.session import checkpoint, freeze_and_measure

EDGES_SCHEMA = "node bigint, smaller bigint"


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find structure in place.

    ``roots`` maps each node to the smallest node in its component.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _with_min_neighbor(edges: DataFrame, endpoint: str, edge_count: int) -> DataFrame:
    """Add ``least``: the smallest lower-ID neighbor of each edge's ``endpoint``, or null."""
    min_neighbors = edges.groupBy(F.col("node").alias(endpoint)).agg(
        F.min("smaller").alias("least")
    )
    return lookup_join(
        edges,
        repartition_by_row_count(min_neighbors, edge_count),
        [endpoint],
        salt_from_columns("node", "smaller"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (node, smaller) edges to one per non-root node, pointing to its component's minimum.

    Alternates the small-star and large-star steps of Kiveris et al. (2014). Neither step increases
    the edge count or collects a node's neighbors in one task, and long chains converge quickly.
    """
    edges, (edge_count,) = freeze_and_measure(edges, F.count("*"))
    while True:
        small_star = _with_min_neighbor(edges, "node", edge_count)
        is_min = F.col("smaller") == F.col("least")
        node = F.when(is_min, F.col("node")).otherwise(F.col("smaller"))
        relinked = small_star.groupBy(
            node.alias("node"), F.col("least").alias("smaller")
        )
        relinked = checkpoint(
            repartition_by_row_count(
                relinked.agg(F.max(~is_min).alias("moved")), edge_count
            )
        )
        large_star = repartition_by_row_count(
            _with_min_neighbor(relinked, "smaller", edge_count), edge_count
        )
        edges = checkpoint(
            large_star.select(
                "node",
                F.coalesce("least", "smaller").alias("smaller"),
                (F.col("moved") | F.col("least").isNotNull()).alias("moved"),
            )
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
