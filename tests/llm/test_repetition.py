from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakequay.llm.repetition import (
    apply_quality_rules,
    measure_repetition,
    build_suffix_array,
)
from tests.llm import brute_force
from tests.llm.corpora import collect_findings, make_df, edge_case_rows, prose


def compute_expected_metrics(text: str | None, width: int) -> dict:
    words = brute_force.words(text)
    repeated_positions = brute_force.repeated_word_positions(words, width)
    lines = [line for line in (text or "").split("\n") if brute_force.words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[pos]) for pos in repeated_positions),
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 9]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n", "é#\t", "\n"])).map("".join), min_size=1
    ),
    st.integers(1, 5),
)
def test_metrics_match_brute_force(texts, width):
    actual = pa.table(measure_repetition(pa.array(texts), width)).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        longest = brute_force.longest_repeat(brute_force.words(text))
        assert row == compute_expected_metrics(text, width) | {
            "longest_repeat": longest * (longest >= width)
        }


def test_edge_case_rows(spark):
    for _, text, result in collect_findings(
        make_df(spark, edge_case_rows()), apply_quality_rules
    ):
        assert compute_expected_metrics(text, 5).items() <= result.asDict().items()
        assert result.base_failed == (
            result.n_words < 10 or 5 * result.n_repeat_words > result.n_words
        )
        assert not (result.kept and result.base_failed)


def test_each_rule_rejects_independently(spark):
    def repeat_passage(passage: str, filler_count: int) -> str:
        return (
            f"{passage} {' '.join(f'w{n:04}' for n in range(filler_count))} {passage}"
        )

    texts_by_outcome = {
        (False, True): [
            prose(0, 10),
            repeat_passage("aaaaa bbbbb ccccc ddddd eeeee", 40),
        ],
        (True, False): [prose(0, 9), repeat_passage("a b c d e", 39)],
        (False, False): [
            repeat_passage("aaaaaa bbbbb ccccc ddddd eeeee", 40),
            repeat_passage(prose(0, 251), 9000),
        ],
    }
    docs = make_df(
        spark, enumerate(text for group in texts_by_outcome.values() for text in group)
    )
    for row in apply_quality_rules(docs).collect():
        assert row.text in texts_by_outcome[row.rules.base_failed, row.rules.kept]


def test_empty_table(spark):
    assert collect_findings(make_df(spark, []), apply_quality_rules) == []
