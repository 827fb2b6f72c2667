"""Score documents for toxicity with a CNN and flag them using per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm import text_cnn
from lakequay.llm.batches import make_text_udf
from lakequay.llm.documents import binary_labels, unique_column_name, valid_text
from lakequay.llm.examples import sample_examples, text_sizes
from lakequay.operators.joins import lookup_join, salt_from_columns

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 5000,
    sample_bytes: int = 16 << 20,
) -> text_cnn.TextCnn:
    """Train a toxicity classifier on ``labels`` (doc_id, label), where 1 is toxic.

    Each class is sampled to at most ``sample_texts`` untruncated texts and ``sample_bytes`` in
    total. Null, conflicting and unmatched labels are ignored; if none remain, the model classifies
    nothing as toxic.
    """
    labelled = text_sizes(docs, "doc_id").join(binary_labels(labels), "doc_id")
    examples = sample_examples(docs, labelled, 2, sample_texts, sample_bytes)
    return text_cnn.train(examples["text"], examples["label"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: text_cnn.TextCnn, output: str = "toxicity"
) -> DataFrame:
    """Add an ``output`` column with the probability that the text is toxic, without a shuffle.

    Every word is considered, so one insult in a long text is not averaged away. Null and empty
    texts get the model's score for zero words. The score depends only on the row's text. Other
    columns pass through, and empty input returns an empty result.
    """
    score_udf = make_text_udf(
        lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return docs.withColumn(output, score_udf(valid_text())["score"])


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    score_col: str = "toxicity",
    min_examples: int = 10,
) -> DataFrame:
    """Return (lang, threshold) rows that minimize each language's misclassified documents.

    All labelled documents are used. Ties go to the threshold closest to the default. Null languages
    and those with fewer than ``min_examples`` of either class are omitted.
    """
    score_bin = F.least(
        F.floor(F.col(score_col) * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histogram = (
        scored.filter(F.col("lang").isNotNull())
        .select("doc_id", "lang", score_bin.alias("step"))
        .join(binary_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    cutoff = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    error_count = F.when(F.col("step") < F.col("cut"), F.col("toxic")).otherwise(
        F.col("clean")
    )
    candidates = (
        histogram.withColumn("cut", cutoff)
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(error_count).alias("wrong"),
            F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
        .filter(F.col("examples") >= min_examples)
    )
    sort_key = F.struct(
        "wrong", F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return candidates.groupBy("lang").agg(
        F.min_by("threshold", sort_key).alias("threshold")
    )


def flag_toxic(
    scored: DataFrame,
    thresholds: DataFrame,
    score_col: str = "toxicity",
    output: str = "verdict",
) -> DataFrame:
    """Add an ``output`` struct with the ``threshold`` for the row's language and a ``toxic`` flag.

    Scores at or above the threshold are toxic. Null and uncalibrated languages use the default.
    """
    join_key = unique_column_name(scored, "lang")
    threshold_col = unique_column_name(scored, "threshold")
    lookup = thresholds.select("lang", "threshold").toDF(join_key, threshold_col)
    joined = lookup_join(
        scored.withColumn(join_key, F.col("lang")),
        lookup,
        [join_key],
        salt_from_columns("doc_id", score_col),
    )
    threshold = F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD))
    prediction = F.struct(
        threshold.alias("threshold"), (F.col(score_col) >= threshold).alias("toxic")
    )
    return joined.withColumn(output, prediction).drop(join_key, threshold_col)
