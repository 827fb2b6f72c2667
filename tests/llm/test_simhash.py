from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lakequay.llm.components import connected_components
from lakequay.llm.gray_index import (
    find_close_pairs,
    with_gray_rank,
    build_spanning_edges,
)
from lakequay.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import make_df, edge_case_rows, prose, with_clashing_columns

UINT64_MASK = 2**64 - 1


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) & UINT64_MASK).bit_count() <= max_distance


def make_clustered_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(count)
    fingerprints = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


def corpus():
    base_text = prose(7, 600)
    return edge_case_rows() + [
        (100 + n, f"{base_text} {prose(n, n)}") for n in range(40)
    ]


def compute_expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    components = brute_force.components(set(fingerprints), within_hamming_distance(2))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(member_ids, key=brute_force.rank), min(
            components[fingerprint]
        )


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = corpus()
    actual = find_near_duplicate_groups(
        with_clashing_columns(make_df(spark, rows))
    ).collect()
    expected = Counter(group[:3] for group in compute_expected_groups(rows))
    assert (
        Counter(
            (doc_id, fingerprint & UINT64_MASK, group)
            for doc_id, fingerprint, group in actual
        )
        == expected
    )
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 3
    )


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    rows = corpus()
    docs = with_clashing_columns(make_df(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    groups = {group[3]: group[2] for group in compute_expected_groups(rows)}
    assert Counter(row.doc_id for row in deduplicated) == Counter(groups.values())
    assert set(deduplicated) <= set(docs.collect())


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ranked = (
        with_gray_rank(spark.range(64).toDF("fingerprint")).orderBy("rank").collect()
    )
    assert [row.fingerprint for row in ranked] == [n ^ n >> 1 for n in range(64)]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_close_pairs_match_brute_force(distance):
    fingerprints = make_clustered_fingerprints(900)
    for left, right in [
        (fingerprints, None),
        (fingerprints[::2], fingerprints[1::8]),
        (fingerprints[:1], fingerprints),
    ]:
        is_close = (
            np.bitwise_count(left[:, None] ^ (left if right is None else right))
            <= distance
        )
        expected = np.argwhere(
            np.triu(is_close) if right is None else is_close
        ).tolist()
        actual = [
            [a, b]
            for batch in find_close_pairs(left, right, distance)
            for a, b in zip(*batch)
        ]
        assert sorted(actual) == expected


@pytest.mark.parametrize("page_size", [2, 50])
def test_spanning_edges_preserve_connectivity_across_pages(spark, page_size):
    fingerprints = make_clustered_fingerprints(700).view(np.int64).tolist()
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    actual = connected_components(
        build_spanning_edges(fingerprints_df, 2, page_size)
    ).collect()
    roots = {
        node: min(group)
        for node, group in brute_force.components(
            fingerprints, within_hamming_distance(2)
        ).items()
    }
    assert sorted(actual) == sorted(
        edge for edge in roots.items() if edge[0] != edge[1]
    )


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = connected_components(
        make_df(spark, edges * 2, "node bigint, smaller bigint")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 60)]
