from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from lakequay.llm import quality
from tests.llm.corpora import (
    collect_findings,
    make_df,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def make_spam_text(seed: int, spam_word_count: int) -> str:
    """Generate synthetic spam by appending symbols to the first ``spam_word_count`` words."""
    return prose(seed, 60).replace(" ", "$$$ ", spam_word_count)


def run_quality_scoring(spark, rows, labels) -> list:
    docs = with_clashing_columns(make_df(spark, rows))
    labels = make_df(spark, labels, LABEL_SCHEMA)
    ranker = quality.fit_ranker(docs, quality.build_preference_pairs(labels))
    cutoff = quality.find_best_cutoff(docs, ranker, labels)

    def operator(docs, output):
        return quality.score_quality(docs, ranker, cutoff, 0.3, output)

    return collect_findings(make_df(spark, rows), operator)


def test_rejects_unlabelled_spam_with_edge_case_rows_and_labels(spark):
    rows = [(n, make_spam_text(n, 50 * (n % 5 == 0))) for n in range(100, 300)]
    labels = [(n, int(n % 5 > 0)) for n in range(100, 200)]
    labels += [(1, 1), (4, None), (5, 0), (5, 1), (8, 1), (8, 1), (None, 0), (99, 0)]
    for doc_id, text, result in run_quality_scoring(
        spark, rows + edge_case_rows(), labels
    ):
        assert 0 <= result.score <= 1 and result.kept == (result.score >= 0.3)
        if (doc_id, text) in rows or doc_id in (1, 2, 3, 7):
            assert result.kept == bool(text and text.strip() and "$" not in text)


def test_ranks_graded_preferences_and_applies_quantile_cutoffs(spark):
    docs = make_df(spark, [(n, make_spam_text(n, n // 10 * 3)) for n in range(200)])
    pairs = [(n, n + gap) for gap in (20, 50) for n in range(200 - gap)] + [
        (None, 1),
        (5, 900),
    ]
    ranker = quality.fit_ranker(
        docs, make_df(spark, pairs, "winner bigint, loser bigint")
    )
    strengths = ranker.strengths(
        pa.array(
            [
                make_spam_text(999, spam_word_count)
                for spam_word_count in (0, 15, 30, 50)
            ]
        )
    )
    assert (np.diff(strengths) < 0).all()
    for quantile in (0, 0.25, 1):
        cutoff = quality.find_quantile_cutoff(docs, ranker, quantile)
        rejected_count = (
            quality.score_quality(docs, ranker, cutoff)
            .filter("NOT quality.kept")
            .count()
        )
        assert quantile - 0.02 < cutoff.quantile == rejected_count / 200 <= quantile


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(2, 0)]])
def test_keeps_all_non_blank_texts_without_preference_pairs(spark, labels):
    results = run_quality_scoring(
        spark,
        [(1, make_spam_text(1, 0)), (2, make_spam_text(2, 50)), (3, None)],
        labels,
    )
    assert {doc_id: result.kept for doc_id, _, result in results} == {
        1: True,
        2: True,
        3: False,
    }


def test_empty_table(spark):
    assert run_quality_scoring(spark, [], [(1, 1), (2, 0)]) == []
