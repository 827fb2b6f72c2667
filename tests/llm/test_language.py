from __future__ import annotations

import pytest

from lakequay.llm.language import fit_dictionaries, identify_language
from tests.llm.corpora import (
    collect_findings,
    make_df,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si tu",
    "bb": "да ло ми ну пе ра",
    "cc": "th ing er st ou",
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, prose(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(*row, None) for row in edge_case_rows()] + [
        (None, None, "dd"),
        (1, "12 34", "ee"),
    ]
    return fit_dictionaries(with_clashing_columns(make_df(spark, rows, SCHEMA)))


def identify_by_text(spark, dictionaries, rows) -> dict:
    def operator(docs, output):
        return identify_language(docs, dictionaries, output=output)

    return {
        text: prediction
        for _, text, prediction in collect_findings(make_df(spark, rows), operator)
    }


def test_only_languages_with_letters_are_learned(dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()


def test_identifies_unseen_texts_case_insensitively(spark, dictionaries):
    texts = {
        prose(n + 50, 8, SYLLABLES[lang]).upper(): lang
        for lang in SYLLABLES
        for n in range(10)
    }
    predictions = identify_by_text(spark, dictionaries, enumerate(texts))
    assert {
        text: prediction.accepted for text, prediction in predictions.items()
    } == texts


def test_prediction_uses_full_text(spark, dictionaries):
    text = f"{prose(0, 5000, SYLLABLES['aa'])} {prose(0, 20_000, SYLLABLES['cc'])}"
    assert identify_by_text(spark, dictionaries, [(1, text)])[text].best == "cc"


def test_edge_case_rows(spark, dictionaries):
    for text, prediction in identify_by_text(
        spark, dictionaries, [*edge_case_rows(), (0, "1 € 😀")]
    ).items():
        has_letter = any(map(str.isalpha, text or ""))
        assert prediction.best in (SYLLABLES if has_letter else ["und"])
        assert (
            0 < prediction.score <= 1
            if has_letter
            else (prediction.score, prediction.accepted) == (0, None)
        )


def test_rejects_tied_predictions(spark, dictionaries):
    identical_dictionaries = dict.fromkeys(["x", "y"], dictionaries["aa"])
    assert identify_by_text(spark, identical_dictionaries, [(1, "kalo mi")])[
        "kalo mi"
    ] == ("x", 0.5, 0, None)


def test_empty_table(spark):
    empty_dictionaries = fit_dictionaries(make_df(spark, [], SCHEMA))
    assert identify_by_text(spark, empty_dictionaries, []) == empty_dictionaries == {}
    assert identify_by_text(spark, empty_dictionaries, [(1, "a")])["a"].best == "und"
