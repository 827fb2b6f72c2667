from __future__ import annotations

import math
from collections import Counter

import pytest

from lakequay.llm import mixing, recipe
from tests.llm import brute_force
from tests.llm.corpora import make_df, edge_case_rows, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"


def test_targets_for_edge_case_rows_and_sources(spark):
    sources = [None, "", "B", "a", "￿", "😀"]
    rows = [(*row, sources[n % 6]) for n, row in enumerate(edge_case_rows())] + [
        (30, None, "wordless")
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    expected = brute_force.allocate_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )

    docs = with_clashing_columns(make_df(spark, rows, SCHEMA))
    mixed = mixing.mix_sources(
        docs, recipe.compute_mix_targets(docs), keep_unused=True
    ).collect()
    assert {row[:-1] for row in mixed} == set(docs.collect())
    assert {row.source: row.mix.target for row in mixed} == pytest.approx(expected)
    copies = Counter(row[:3] for row in mixed if row.mix.copy)
    for row in rows:
        rate = expected[row[2]] / (sizes[row[2]] or 1)
        assert copies[row] in (math.floor(rate), math.ceil(rate))


def test_sampling_approximates_targets_and_is_deterministic(spark, as_if_large):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7)) AS text",
        "CASE WHEN id % 50 = 0 THEN 'c' WHEN id % 5 = 0 THEN 'b' ELSE 'a' END AS source",
    )
    targets = recipe.compute_mix_targets(docs)
    mixed = mixing.mix_sources(docs, targets)
    sampled_sizes = dict(
        mixed.select("source", "mix.size").groupBy("source").sum().collect()
    )
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in targets.collect()}, rel=0.03
    )
    assert mixed.exceptAll(mixing.mix_sources(docs.repartition(5), targets)).isEmpty()
    assert not mixed.exceptAll(mixing.mix_sources(docs, targets, seed=1)).isEmpty()


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 1000, 1.0),
        ("b", 10, 1.0),
        ("c", 110, 1.0),
        ("d", 130, 1.0),
        ("e", 50, None),
    ]
    sources = make_df(spark, rows, "source string, source_size bigint, weight double")
    targets = mixing.source_targets(sources).orderBy("source")
    assert [row.target for row in targets.collect()] == [550, 30, 330, 390, 0]
    targets = mixing.source_targets(sources, share=9).orderBy("source")
    assert [row.target for row in targets.collect()] == [3000, 30, 330, 390, 0]


def test_preserves_duplicate_rows(spark):
    docs = make_df(spark, [(1, "a b", "x")] * 2, SCHEMA)
    assert mixing.mix_sources(docs, recipe.compute_mix_targets(docs)).count() == 2


def test_empty_table(spark):
    docs = make_df(spark, [], SCHEMA)
    assert mixing.mix_sources(docs, recipe.compute_mix_targets(docs)).collect() == []
