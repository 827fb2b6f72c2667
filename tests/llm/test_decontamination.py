from __future__ import annotations

import random

import pytest

from lakequay.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import PASSAGE, collect_findings, make_df, edge_case_rows, prose


def assert_matches_brute_force(
    spark, rows, items, width=10, containment=1.0, shingle_words=4
):
    benchmark = make_df(spark, items, "item_id bigint, text string")
    options = (width, containment)

    def operator(docs, output):
        return find_contamination(docs, benchmark, *options, shingle_words, output)

    results = collect_findings(make_df(spark, rows), operator)
    for _, text, result in results:
        hit_positions, item_ids = brute_force.contamination(
            text, items, *options, shingle_words
        )
        assert (result.n_words, result.n_hit) == (
            len(brute_force.tokenize(text)),
            len(hit_positions),
        )
        assert list(map(tuple, result.spans)) == brute_force.spans(hit_positions)
        assert result["items"] == sorted(item_ids)
    return {result.n_hit > 0 for *_, result in results}


def test_edge_case_rows_and_benchmark_items(spark):
    items = [
        (1, PASSAGE),
        (1, PASSAGE),
        (10, PASSAGE[20:].title()),
        (2, None),
        (3, "?!"),
    ]
    items += [
        (4, "ONE"),
        (5, "license, cc by"),
        (6, "ha " * 12),
        (None, prose(5, 25)),
        (7, "étÉ"),
    ]
    assert assert_matches_brute_force(spark, edge_case_rows(), items) == {False, True}


@pytest.mark.parametrize("options", [(10, 1.0, 4), (None, 0.7, 2)])
def test_small_vocabulary(spark, as_if_large, options):
    rng = random.Random(0)

    def make_rows(count, min_words, max_words):
        lengths = (rng.randint(min_words, max_words) for _ in range(count))
        return list(
            enumerate(" ".join(rng.choices("aB", k=length)) for length in lengths)
        )

    assert assert_matches_brute_force(
        spark, make_rows(80, 0, 40), make_rows(12, 7, 16), *options
    ) == {False, True}


def test_instruction_shared_by_most_items_and_documents(spark, as_if_large):
    instruction = prose(7, 12)
    items = [(n, f"{instruction} {prose(n + 100, 4)}") for n in range(150)]
    rows = [(n, f"{prose(n, 3)} {items[n][1]} {instruction}") for n in range(30)]
    assert assert_matches_brute_force(spark, [*rows, (99, PASSAGE)], items) == {
        False,
        True,
    }


def test_partial_or_reordered_ngrams_do_not_match(spark):
    rows = [
        (1, "b c d e f g h i j"),
        (2, "a b c d e f g x e f g h i j"),
        (3, "a b c d e f g h i"),
    ]
    assert assert_matches_brute_force(spark, rows, [(1, "a b c d e f g h i j")]) == {
        False
    }


def test_empty_tables(spark):
    assert assert_matches_brute_force(spark, [(1, PASSAGE)], []) == {False}
    assert assert_matches_brute_force(spark, [], [(1, PASSAGE)]) == set()
