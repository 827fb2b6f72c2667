from __future__ import annotations

import random

import pytest

from lakequay.llm import substrings
from lakequay.llm.documents import select_keyed_texts
from lakequay.llm.substrings import dedup_substrings, find_frequent_prefixes
from tests.llm import brute_force
from tests.llm.corpora import PASSAGE, collect_findings, make_df, edge_case_rows, prose


def assert_matches_reference(spark, rows, width=13, **options):
    expected = brute_force.removed_words(rows, width)

    def operator(docs, output):
        return dedup_substrings(docs, width, output=output, **options)

    for doc_id, text, result in collect_findings(make_df(spark, rows), operator):
        words, removed = brute_force.words(text), expected[doc_id, text]
        assert list(map(tuple, result.spans)) == brute_force.spans(removed)
        assert (result.n_words, result.n_removed) == (len(words), len(removed))
        assert brute_force.words(result.text) == [
            w for n, w in enumerate(words) if n not in removed
        ]
    return expected


def make_random_documents(vocabulary: str, count: int = 80) -> list[tuple[int, str]]:
    rng = random.Random(vocabulary)
    return [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(90))))
        for n in range(count)
    ]


def test_edge_case_rows(spark):
    assert any(assert_matches_reference(spark, edge_case_rows()).values())


@pytest.mark.parametrize(
    ("width", "vocabulary", "group_suffixes"),
    [
        (3, "abcdefghijklmnopqrst", 100),
        (6, "abcde", 200),
        (13, "ab", 8),
        (13, "aab", 2000),
    ],
)
def test_result_is_independent_of_suffix_group_size(
    spark, width, vocabulary, group_suffixes
):
    assert any(
        assert_matches_reference(
            spark,
            make_random_documents(vocabulary),
            width,
            group_suffixes=group_suffixes,
        ).values()
    )


def test_deduplicates_high_frequency_passage(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(substrings, "_WINDOWS_AT_ONCE", 100)
    rows = [
        (n, f"{prose(n + 9, 9)} {PASSAGE * (n % 3 == 1)} {prose(-n, 7)}")
        for n in range(600)
    ]
    assert_matches_reference(spark, rows, group_suffixes=64)


def test_group_and_prefix_limits_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_MAX_GROUPS_IN_ONE_PASS", 1)
    monkeypatch.setattr(substrings, "_MAX_FREQUENT_PREFIXES", 3)
    assert_matches_reference(spark, make_random_documents("abcd"), 7, group_suffixes=16)


def test_only_frequent_prefixes_are_extended(spark):
    texts = select_keyed_texts(
        make_df(spark, [(n, f"the end {n}") for n in range(100)])
    )
    prefixes, suffix_count = find_frequent_prefixes(texts, 3, 10)
    assert (len(prefixes), suffix_count) == (len(["", "the", "the end"]), 100)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y\nz "), (3, "a b"), (4, "p q r p q r")]
    texts = dedup_substrings(make_df(spark, rows), 3).select(
        "doc_id", "substrings.text"
    )
    assert dict(texts.collect()) == {**dict(rows), 2: " x\n\ny\nz "}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_reference(spark, rows)
