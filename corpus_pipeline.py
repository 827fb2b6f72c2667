"""Turn a raw corpus into a training mix: filter, deduplicate, decontaminate, and mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py CORPUS OUTPUT

``CORPUS`` is a folder with the layout described in ``lakequay.llm.recipe``. Each stage reads the
previous stage's output. All stages accept nulls, duplicate rows and empty tables, and pass extra
columns through unchanged regardless of name. Only the last stage adds a column, ``copy``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.llm import recipe
from lakequay.llm.decontamination import find_contamination
from lakequay.llm.documents import unique_column_name
from lakequay.llm.lines import dedup_lines
from lakequay.llm.mixing import mix_sources
from lakequay.llm.quality import score_quality
from lakequay.llm.simhash import drop_near_duplicates
from lakequay.session import get_spark, scratch_folder
from lakequay.sources.storage import without_globs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker.

    Texts with no words are always dropped. Without labels, nothing else is dropped.
    """
    quality_col = unique_column_name(docs, "quality")
    ranker, cutoff = recipe.fit_quality_model(spark, sf_dir)
    scored = score_quality(
        docs, ranker, cutoff, recipe.QUALITY_THRESHOLD, output=quality_col
    )
    return scored.filter(F.col(quality_col)["kept"]).drop(quality_col)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update ``n_chars`` for modified texts.

    All rows are retained, including those with null text or no remaining lines.
    """
    lines_col = unique_column_name(docs, "lines")
    cleaned = dedup_lines(docs, **recipe.LINE_DEDUP_PARAMS, output=lines_col)
    cleaned = cleaned.withColumn("text", F.col(lines_col)["text"])
    if "n_chars" in docs.columns:
        changed = F.size(F.col(lines_col)["dropped"]) > 0
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars)
    return cleaned.drop(lines_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID (nulls last) in each group.

    Identical rows also count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs, **recipe.SIMHASH_PARAMS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are retained."""
    contamination_col = unique_column_name(docs, "contamination")
    benchmark = recipe.read(spark, sf_dir, "benchmark")
    flagged = find_contamination(
        docs, benchmark, recipe.BENCHMARK_WINDOW_WORDS, output=contamination_col
    )
    return flagged.filter(F.col(contamination_col)["n_hit"] == 0).drop(
        contamination_col
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the target source mix, numbering each row's copies in ``copy``.

    An existing ``copy`` column is overwritten. Source sizes and targets are computed from this
    stage's input. A null source is treated like any other source.
    """
    mix_col = unique_column_name(docs, "mix")
    mixed = mix_sources(docs, recipe.compute_mix_targets(docs), output=mix_col)
    return mixed.withColumn("copy", F.col(mix_col)["copy"]).drop(mix_col)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the shared scratch folder."""
    docs = recipe.read(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(without_globs(f"{scratch_dir}/{name}"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into a training mix."
    )
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mixed documents")
    args = parser.parse_args()
    run(get_spark(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
