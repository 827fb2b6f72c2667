"""Check queries on the sample corpus against SQL, brute-force results and held-out labels."""

from __future__ import annotations

import re
import zlib
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakequay.llm import queries, recipe
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import PASSAGE, SCHEMAS, edge_case_rows, write_corpus

SQL_ORACLE_QUERIES = [
    queries.line_dedup,
    queries.substring_dedup,
    queries.benchmark_overlap,
]
SPARK_SQL_QUERIES = [
    queries.source_mix,
    queries.benchmark_overlap,
    queries.license_scan,
]
MODEL_BASED_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_id,
]
ALL_QUERIES = {
    *SQL_ORACLE_QUERIES,
    *SPARK_SQL_QUERIES,
    *MODEL_BASED_QUERIES,
    queries.simhash_groups,
    queries.repetition_rules,
}


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def odd(tmp_path) -> str:
    rows = [row for row in dict(edge_case_rows()).items() if row[0] is not None]
    benchmark_rows = [(9, PASSAGE), (10, "CC by"), (2, None)]
    return write_corpus(tmp_path, documents=rows, benchmark=benchmark_rows)


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_ORACLE_QUERIES)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(
            (files("lakequay.llm") / f"{query.__name__}.sql").read_text()
        )
        assert_same_rows(query(spark, data_dir), expected.to_arrow_table())


def test_simhash_groups_match_brute_force(spark, sample):
    texts = recipe.read(spark, sample, "documents").select("doc_id", "text").collect()
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts}
    groups = brute_force.components(
        hashes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", min(groups[doc_id])) for doc_id in hashes
    ]
    assert sorted(queries.simhash_groups(spark, sample).collect()) == sorted(expected)


def test_source_mix_is_within_tolerance_of_targets(spark, data_root):
    mix = queries.source_mix(spark, str(data_root / "sf0.1")).toPandas()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first"}
    )
    assert sources["target"].sum() == pytest.approx(sources["size"].sum())
    assert list(sources["taken"]) == pytest.approx(list(sources["target"]), rel=0.25)
    assert mix["doc_id"].is_unique and (mix["taken"] <= 3 * mix["size"]).all()


@pytest.mark.parametrize(
    ("query", "table", "is_right", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.975),
        (queries.quality_scores, "labels", "predicted = quality", 0.99),
        (queries.language_id, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy(spark, data_root, query, table, is_right, accuracy):
    data_dir = str(data_root / "sf0.1")
    held_out_df = query(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(recipe.read(spark, data_dir, table), "doc_id")
    assert labelled_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= accuracy


@pytest.mark.parametrize("query", MODEL_BASED_QUERIES)
def test_scores_are_independent_of_held_out_labels_and_sources(
    spark, sample, tmp_path, query
):
    def get_fold(row, num_folds: int) -> int:
        return zlib.crc32(str(row.doc_id).encode()) % num_folds

    docs, labels = (
        recipe.read(spark, sample, name).collect() for name in ("documents", "labels")
    )
    altered_dir = write_corpus(
        tmp_path,
        documents=[
            (*row[:2], "xx" if get_fold(row, 4) == 2 else row.lang) for row in docs
        ],
        labels=[(row.doc_id, 0, 1) if get_fold(row, 5) == 0 else row for row in labels],
    )
    before, after = (
        query(spark, path).select("doc_id", "score").toArrow()
        for path in (sample, altered_dir)
    )
    assert_same_rows(before, after)


@pytest.mark.parametrize("query", sorted(ALL_QUERIES, key=lambda query: query.__name__))
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", SPARK_SQL_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, sample, monkeypatch, capsys, query
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    query(spark, sample).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_queries_handle_duplicate_rows_null_ids_and_invalid_utf8(spark, tmp_path):
    rows = [
        (*row, "aa", None) for row in edge_case_rows() if len(row[1] or "") < 10_000
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(4, 1, 1), (4, 1, 1), (5, 0, 0)]
    )
    path = f"{data_dir}/documents.parquet"
    docs = pq.read_table(path)
    # Simulate corruption by appending invalid UTF-8 bytes.
    corrupted = pa.array(
        [text and text.encode() + b" \xff\xc3 x\xe2" for _, text, *_ in rows]
    )
    pq.write_table(docs.set_column(1, "text", corrupted.view(pa.string())), path)
    for query in ALL_QUERIES:
        assert {row.doc_id for row in query(spark, data_dir).collect()} == {
            row[0] for row in rows
        }
