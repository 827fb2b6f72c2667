"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.session import checkpoint, preferring

# Words are split on ASCII whitespace; normalized words on any non-alphanumeric ASCII character.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Join key for results: the document ID, plus a hash to distinguish texts that share an ID.
DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version bigint"

_MAX_ID = 2**63 - 1
_SHORT_ROWS_PER_TASK = 500_000


def text() -> Column:
    return F.coalesce("text", F.lit(""))


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, for Unicode-aware steps."""
    return F.make_valid_utf8(text())


def doc_key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64(text()).alias("version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key_columns(), text().alias("text"))


def unique_column_name(docs: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in ``docs``, ignoring case."""
    existing_names = {name.lower() for name in docs.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_results(docs: DataFrame, results: DataFrame, output: str) -> DataFrame:
    """Left join ``results`` by document key, adding ``found`` as ``output`` (null if unmatched)."""
    join_keys = [unique_column_name(docs, key) for key in DOC_KEY]
    renamed_results = results.select(*DOC_KEY, "found").toDF(*join_keys, output)
    return (
        docs.withColumns(dict(zip(join_keys, doc_key_columns())))
        .join(renamed_results, join_keys, "left")
        .drop(*join_keys)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately clean up its upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with preferring(df.sparkSession, cleanup_conf):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        return checkpoint(df.select("*"))


def repartition_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its estimated ``row_count`` and the available cores.

    Shuffle partitions are sized for full texts, so checkpointing a small table without coalescing
    would write many tiny files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(row_count // _SHORT_ROWS_PER_TASK, parallelism))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def words(value: Column) -> Column:
    return F.array_remove(F.split(value, r"\s+"), "")


def normalized_words(value: Column) -> Column:
    """Tokenize on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(value, string.ascii_uppercase + _SEPARATORS, replacements)
    return F.array_remove(F.split(normalized, " "), "")


def normalized_word_count(value: Column) -> Column:
    # Java regexes use a lookup table for explicitly listed characters, but test ranges one by one.
    separator_chars = "".join(rf"\x{ord(separator):02x}" for separator in _SEPARATORS)
    return F.size(F.array_remove(F.split(value, f"[{separator_chars}]+"), ""))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) per document, dropping nulls and conflicting 0/1 labels."""
    label = F.col("label").cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("lowest"), F.max(label).alias("highest"))
        .filter("lowest = highest")
        .select("doc_id", F.col("lowest").alias("label"))
    )
