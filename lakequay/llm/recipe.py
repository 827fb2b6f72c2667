"""Table readers and configuration shared by the corpus reports and pipeline.

A corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of documents, and ``benchmark`` (item_id, text), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.llm import mixing, quality
from lakequay.sources.snapshot import table_path
from lakequay.sources.storage import without_globs

SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
LINE_DEDUP_PARAMS = {"min_chars": 40, "min_documents": 5, "keep": "largest"}
MIN_REPEAT_WORDS = 13
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
QUALITY_THRESHOLD = 0.3
BENCHMARK_WINDOW_WORDS = 10


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(without_globs(table_path(data_dir, table_name)))


def _in_fold(fold: int, fold_count: int) -> Column:
    """Check fold membership by id checksum, so assignment is stable. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % fold_count).eqNullSafe(fold)


def is_label_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out from training for evaluation."""
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    """Flag the 25% of documents held out when fitting the language dictionaries."""
    return _in_fold(2, 4)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~is_label_holdout())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def fit_quality_model(
    spark: SparkSession, data_dir: str
) -> tuple[quality.Ranker, quality.Cutoff]:
    """Fit the ranker and cutoff on the original documents, since the labels describe that text."""
    docs = read(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality")
    ranker = quality.fit_ranker(docs, quality.build_preference_pairs(labels))
    return ranker, quality.find_best_cutoff(docs, ranker, labels)


def compute_mix_targets(docs: DataFrame) -> DataFrame:
    """Allocate the total corpus word count across sources by weight."""
    sources = mixing.with_cycling_weights(mixing.source_sizes(docs), SOURCE_WEIGHTS)
    return mixing.source_targets(sources, 1.0, MAX_REPEATS)
