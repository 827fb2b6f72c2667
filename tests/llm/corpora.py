"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "doc _doc _DOC_ version _version found _found key _key size _size label count score words "
    "_spans _dropped _number _plan _copy _lang _threshold _strength _measures _choice _phrases "
    "_blocks _n_words _quality _lines _mix _contamination fingerprint root target a.b c`d"
).split()


def prose(
    seed: int, word_count: int, syllables: str = "ka lo mi nu pe ra si tu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    words = (
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(words)


PASSAGE = prose(1, 30)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual whitespace, very long text, and duplicate rows and IDs."""
    return [
        (-5, f"{prose(2, 20)}\n{PASSAGE}"),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, f"\t {PASSAGE.upper()} \r\n\n{PASSAGE}\n"),
        (6, f"ÉTÉ été 😀 \x00 a\x1cb\n{PASSAGE}\nMIT-License; cc by CC BY"),
        (7, f"{prose(3, 250_000)}\n{PASSAGE}"),
        *[(8, f"{PASSAGE}\n{prose(4, 40)}")] * 3,
        (8, prose(4, 40)),
        (9, "ha " * 3000),
        (10, "ha\t" * 20),
        (2**40, PASSAGE),
        (None, PASSAGE),
        (None, prose(5, 25)),
        (None, None),
    ]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_findings(docs: DataFrame, operator) -> list:
    """Run the operator, assert it preserves all rows and columns, and return (doc_id, text, output) tuples."""
    docs = with_clashing_columns(docs)
    result = operator(docs.withColumn("out", F.lit("replaced")), output="out")
    assert result.columns == [*docs.columns, "out"]
    rows = result.collect()
    assert Counter(row[:-1] for row in rows) == Counter(map(tuple, docs.collect()))
    return [(row.doc_id, row.text, row.out) for row in rows]


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
