from __future__ import annotations

import corpus_pipeline
from lakequay.llm import recipe
from tests.llm.corpora import edge_case_rows, prose, with_clashing_columns, write_corpus

FOOTER, QUESTION = prose(900, 12), prose(901, 15)


def test_each_stage_removes_expected_content(spark, tmp_path):
    texts = {n: prose(n, 200) for n in range(60)}
    texts |= {n: prose(n, 200).replace(" ", "### ") for n in range(60, 80)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(10, 16)}
    texts |= {80: texts[0].replace(" ", "  ", 1), 81: f"{prose(81, 200)} {QUESTION}"}
    folder = write_corpus(
        tmp_path,
        documents=[
            (n, text, "aa", "abc"[n % 3], len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n < 60), 0) for n in range(0, 80, 2)],
        benchmark=[(1, QUESTION)],
    )
    docs = recipe.read(spark, folder, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_outputs.append(docs.collect())

    clean_ids = set(range(60))
    ids = [{row.doc_id for row in rows} for rows in stage_outputs]
    assert ids[:4] == [
        clean_ids | {80, 81},
        clean_ids | {80, 81},
        clean_ids | {81},
        clean_ids,
    ]
    assert [row.doc_id for row in stage_outputs[1] if FOOTER in row.text] == [15]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    a, b, c = (
        sum(row.source == source for row in stage_outputs[4]) for source in "abc"
    )
    assert a < b < c and ids[4] <= clean_ids
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        stage_outputs[4]
    )


def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark, tmp_path):
    rows = [(*row, None, [None, "a"][n % 2]) for n, row in enumerate(edge_case_rows())]
    folder = write_corpus(
        tmp_path, documents=rows, benchmark=[(None, None), (1, "ha " * 10)]
    )
    docs = with_clashing_columns(recipe.read(spark, folder, "documents"))
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns + ["copy"] * (name == "source_mixing")
        output_rows = result.collect()
        assert {row[5 : len(docs.columns)] for row in output_rows} == {docs.first()[5:]}
        counts.append(len(output_rows))
    assert counts[:4] == [len(rows) - 4, len(rows), len(rows) - 8, len(rows) - 2]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
