"""Per-document reports of each operator's results on a corpus directory (see ``recipe``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.llm import recipe, toxicity
from lakequay.llm.decontamination import find_contamination
from lakequay.llm.documents import words
from lakequay.llm.language import fit_dictionaries, identify_language
from lakequay.llm.licenses import scan_licenses
from lakequay.llm.lines import dedup_lines
from lakequay.llm.mixing import mix_sources
from lakequay.llm.quality import score_quality
from lakequay.llm.repetition import apply_quality_rules
from lakequay.llm.simhash import find_near_duplicate_groups
from lakequay.llm.substrings import dedup_substrings
from lakequay.session import checkpoint


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe.read(spark, data_dir, "documents")


def _format_distinct_values(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's target.

    Rows with the same id, size and source are aggregated.
    """
    docs = _read_documents(spark, data_dir)
    mixed = mix_sources(docs, recipe.compute_mix_targets(docs), keep_unused=True)
    copy_count = F.count_if(F.col("copy") > 0)
    return (
        mixed.select("doc_id", "source", "mix.*")
        .groupBy("doc_id", "size", "source_size", "target", "source")
        .agg((copy_count * F.col("size")).alias("taken"), copy_count.alias("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of removed duplicate lines and a hash of the remaining text."""
    return dedup_lines(
        _read_documents(spark, data_dir), **recipe.LINE_DEDUP_PARAMS
    ).select(
        "doc_id",
        "lines.n_lines",
        F.size("lines.dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("lines.text", F.lit("")), 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document duplicates from earlier ones, and a hash of the rest."""
    deduped_text = F.array_join(words(F.col("substrings.text")), " ")
    return dedup_substrings(
        _read_documents(spark, data_dir), recipe.MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "substrings.n_words",
        "substrings.n_removed",
        F.sha2(deduped_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report toxicity scores, with predictions at the default (0.5) and per-language thresholds."""
    docs = _read_documents(spark, data_dir)
    labels = recipe.read_training_labels(spark, data_dir, "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    scored = checkpoint(scored.select("doc_id", "lang", "toxicity"))
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        recipe.is_label_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        F.col("verdict.threshold").alias("language_threshold"),
        F.col("verdict.toxic").alias("flagged"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), **recipe.SIMHASH_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rule_results = apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id", "rules.*"
    )
    return rule_results.select(
        "doc_id", *base_cols, "kept", "repeat_chars", "longest_repeat"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was rejected for a low margin."""
    docs = _read_documents(spark, data_dir)
    dictionaries = fit_dictionaries(docs.filter(~recipe.is_language_holdout()))
    return identify_language(docs, dictionaries).select(
        "doc_id",
        recipe.is_language_holdout().alias("held_out"),
        F.col("language.best").alias("lang_pred"),
        "language.score",
        "language.margin",
        F.col("language.accepted").isNull().alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score from 0 to 1 and whether it meets the threshold."""
    docs = _read_documents(spark, data_dir)
    ranker, cutoff = recipe.fit_quality_model(spark, data_dir)
    return score_quality(docs, ranker, cutoff, recipe.QUALITY_THRESHOLD).select(
        "doc_id",
        recipe.is_label_holdout().alias("held_out"),
        "quality.score",
        F.col("quality.kept").cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and the benchmark items it overlaps."""
    docs = _read_documents(spark, data_dir)
    benchmark = recipe.read(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark, recipe.BENCHMARK_WINDOW_WORDS)
    return contamination.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_format_distinct_values(F.col("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license phrase positions and all licenses found by name or notice."""
    scanned = scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses.*"
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        _format_distinct_values(F.col("places.label")).alias("base_labels"),
        _format_distinct_values(F.col("labels")).alias("labels"),
        "score",
    )
