from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from lakequay.llm import bloom
from lakequay.llm.lines import dedup_lines, find_duplicate_candidates
from tests.llm import brute_force
from tests.llm.corpora import collect_findings, make_df, edge_case_rows, prose


def assert_matches_brute_force(
    spark, rows, min_chars=40, min_documents=5, keep="largest", **options
):
    keep_fn = {"smallest": min, "largest": max}[keep]
    expected = brute_force.dropped_lines(rows, min_chars, min_documents, keep_fn)

    def operator(docs, output):
        return dedup_lines(
            docs, min_chars, min_documents, keep, output=output, **options
        )

    for doc_id, text, result in collect_findings(make_df(spark, rows), operator):
        lines, dropped = (text or "").split("\n"), expected[doc_id, text]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )
        assert tuple(result) == (text and deduped_text, len(lines), dropped)
    return expected


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_edge_case_rows(spark, keep):
    assert any(assert_matches_brute_force(spark, edge_case_rows(), keep=keep).values())


def test_bloom_filter_over_broadcast_limit_gives_same_result(spark, as_if_large):
    rng = random.Random(0)
    lines = [prose(seed, 2) for seed in range(150)] + ["", "É x", "é X "]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(120)]
    assert_matches_brute_force(
        spark, rows + edge_case_rows(), 3, 3, max_broadcast_bytes=0
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    rows = [(n, f"{'é' * 39}\n {'😀' * 40}\r") for n in range(5)]
    rows += [(n, f"{'x' * 40}\n" * 3) for n in range(5, 9)]
    assert [
        len(lines) for lines in assert_matches_brute_force(spark, rows).values()
    ] == [1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_drops_many_lines_from_one_document(spark):
    rows = [(1, "menu"), (2, "\n".join(["menu"] * 100_000))]
    texts = dedup_lines(make_df(spark, rows), 1, 2).select("doc_id", "lines.text")
    assert dict(texts.collect()) == {1: "menu", 2: ""}


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_empty_table(spark, limit):
    assert_matches_brute_force(spark, [], max_broadcast_bytes=limit)


def test_duplicate_candidates_have_few_false_positives(spark):
    rows = [(n, f"line {n}\nfooter") for n in range(5000)]
    keys = [
        row.key for row in find_duplicate_candidates(make_df(spark, rows), 1).collect()
    ]
    assert keys.count("footer") == 5000
    assert len(keys) < 5050


def test_merged_bloom_filters_match_single_pass_build(spark):
    hashes = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    hashes = np.concatenate([hashes, hashes[:100]])
    partial_filters = pa.Table.from_batches(
        [bloom.build_filters(part, 2000) for part in np.array_split(hashes, 7)]
    )
    merged = bloom.collect_filter(
        bloom.merge_duplicate_filter(spark.createDataFrame(partial_filters)), 2000
    )
    seen_once, seen_twice = np.zeros((2, 2000), np.int64)
    for cell, bits in zip(*bloom.locate_bits(hashes, 2000)):
        seen_twice[cell] |= seen_once[cell] & bits
        seen_once[cell] |= bits
    assert (merged == seen_twice).all()
