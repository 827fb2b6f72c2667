from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakequay.llm import text_cnn, toxicity
from lakequay.llm.examples import sample_examples, text_sizes
from tests.llm.corpora import (
    collect_findings,
    make_df,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, label int"
# Made-up words used as placeholders for insults.
TOXIC_WORDS = ("grobnak", "zelvith")


def insulting(seed: int, word_count: int) -> str:
    return f"{prose(seed, word_count)}, {TOXIC_WORDS[seed % 2].title()}! {prose(seed + 1, 3)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (prose, insulting)[n % 3 == 0](n, 40)) for n in range(100, 400)]
    labels = [(n, int(n % 3 == 0)) for n, _ in rows]
    labels += [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 1),
        (7, 0),
        (8, 0),
        (8, 0),
        (None, 1),
        (0, 1),
    ]
    docs = with_clashing_columns(make_df(spark, rows + edge_case_rows()))
    return toxicity.fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))


def score_texts(spark, model, rows) -> dict:
    def operator(docs, output):
        return toxicity.score_toxicity(docs, model, output)

    return {
        text: score
        for _, text, score in collect_findings(make_df(spark, rows), operator)
    }


def test_detects_toxic_word_near_end_regardless_of_text_length(spark, model):
    texts = [insulting(n, length) for n, length in enumerate([0, 10, 300, 100_000])]
    assert min(score_texts(spark, model, enumerate(texts)).values()) > 0.5


def test_edge_case_rows_are_not_toxic(spark, model):
    scores = score_texts(spark, model, edge_case_rows())
    assert 0 < scores[None] == scores[""] and max(scores.values()) < 0.5


def test_scores_are_independent_of_batching(model):
    texts = pa.array(["", TOXIC_WORDS[0], "", prose(0, 9000), TOXIC_WORDS[1], "ka"])
    unbatched_scores = [
        model.probabilities(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert model.probabilities(texts) == pytest.approx(unbatched_scores, abs=1e-6)


def test_wide_filters_learn_word_order():
    def make_texts(seeds):
        phrases = ("away go", "go away")
        return pa.array(
            [f"{prose(n, 3)} {phrases[n % 2]} {prose(-n, 2)}" for n in seeds]
        )

    model = text_cnn.train(
        pa.chunked_array([make_texts(range(2000))]), np.arange(2000) % 2
    )
    is_correct = (
        model.probabilities(make_texts(range(2000, 2200))) >= 0.5
    ) == np.arange(200) % 2
    assert is_correct.mean() > 0.95


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.3),
        "high": (0.7, 1.0),
        "usual": (0.0, 0.9),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, pair[n % 2], n % 2)
        for lang, pair in scores_by_lang.items()
        for n in range(20)
    ]
    rows = [(n, *row) for n, row in enumerate([*rows, ("rare", 0.2, 1)])]
    labelled_df = make_df(
        spark, rows, "doc_id bigint, lang string, toxicity double, label int"
    )
    scored_df = with_clashing_columns(labelled_df)
    flagged = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, labelled_df)
    ).collect()
    thresholds = {row.lang: row.verdict.threshold for row in flagged}
    assert thresholds == {
        "low": 0.3,
        "high": 0.71,
        "usual": 0.5,
        None: 0.5,
        "rare": 0.5,
    }
    assert sum(row.verdict.toxic for row in flagged) == 30


def test_empty_tables(spark):
    untrained_model = toxicity.fit_toxicity(
        make_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert score_texts(spark, untrained_model, []) == {}
    assert (
        score_texts(spark, untrained_model, [(1, TOXIC_WORDS[0])])[TOXIC_WORDS[0]] < 0.5
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_df(spark, [(n, prose(n, 1 + 50 * (n % 2))) for n in range(400)])

    def collect_sample(docs):
        labelled_df = text_sizes(docs, "doc_id").withColumn(
            "label", F.col("doc_id") % 2
        )
        return sample_examples(docs, labelled_df, 2, 30, 3000).to_pylist()

    examples = collect_sample(docs)
    short_texts, long_texts = (
        [row["text"] for row in examples if row["label"] == n] for n in (0, 1)
    )
    assert len(short_texts) == 30 and 2500 < sum(map(len, long_texts)) <= 3000
    assert collect_sample(docs.repartition(3)) == examples


def test_sampling_deduplicates_texts(spark):
    texts = [prose(n, 20) for n in range(10)]
    docs = make_df(spark, enumerate([texts[0]] * 2000 + texts))
    sample = sample_examples(
        docs, text_sizes(docs).withColumn("label", F.lit(1)), 2, 10, 3000
    )
    assert sorted(sample["text"].to_pylist()) == sorted(texts)
