from __future__ import annotations

import random
import textwrap

import pytest

from lakequay.llm.licenses import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    find_matching_blocks,
    scan_licenses,
)
from tests.llm import brute_force
from tests.llm.corpora import collect_findings, make_df, edge_case_rows, prose


def test_finds_phrases_in_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (20, "Apache\nLICENSE apache licensed GNU general public"),
        (21, "cc by"),
    ]
    for _, text, result in collect_findings(make_df(spark, rows), scan_licenses):
        words = brute_force.tokenize(text)
        matches = [
            (pos, label)
            for phrase, label in LICENSE_PHRASES.items()
            for pos, ngram in enumerate(brute_force.ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        assert (result.n_words, list(map(tuple, result.places))) == (
            len(words),
            sorted(matches),
        )
        assert (result.labels, result.score) == (
            sorted({x for _, x in matches}),
            float(bool(matches)),
        )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(0)
    vocabulary = "aaaabbbccdefghijklmn"

    def make_block() -> str:
        return " ".join(rng.choices(vocabulary, k=rng.randrange(14)))

    templates = [(f"t{n}", make_block()) for n in range(15)] + [("none", "")]
    rows = [(n, "\n".join(make_block() for _ in range(4))) for n in range(60)]
    expected = {
        (doc_id, block_index, label, containment)
        for doc_id, text in rows
        for block_index, line in enumerate(text.split("\n"))
        for label, notice in templates
        if (template_words := set(notice.split()))
        if (
            containment := len(template_words & set(line.split())) / len(template_words)
        )
        >= threshold
    }
    actual = find_matching_blocks(
        make_df(spark, rows), templates, threshold, "\n"
    ).drop("version")
    assert sorted(actual.collect()) == sorted(expected)


def test_labels_wrapped_and_reworded_notices(spark):
    notice = dict(LICENSE_TEMPLATES)["bsd"].replace("permitted", "allowed")
    rows = [
        (1, f"{prose(0, 30)}.\n{textwrap.fill(notice, 30)}"),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "All seats are reserved.\nNobody has rights to them."),
    ]
    results = {
        row.doc_id: row.licenses
        for row in scan_licenses(make_df(spark, rows)).collect()
    }
    assert [results[n].labels for n in (1, 2, 3)] == [
        ["bsd"],
        ["cc-by", "cc-by-nc"],
        [],
    ]
    assert results[3].score == 0 < 0.9 < results[1].score < results[2].score == 1


def test_empty_table_or_no_patterns(spark):
    assert collect_findings(make_df(spark, []), scan_licenses) == []
    assert (
        scan_licenses(make_df(spark, [(1, "cc by")]), (), phrases={})
        .first()
        .licenses.labels
        == []
    )
