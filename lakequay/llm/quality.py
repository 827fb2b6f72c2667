"""Rank documents by quality with a Bradley-Terry model, and reject those below a quantile."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.llm import batches as vectors
from lakequay.llm.documents import (
    binary_labels,
    text,
    deterministic_uniform,
    unique_column_name,
)
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.session import checkpoint

MAX_PREFERENCE_PAIRS = 40_000

# Character classes whose ratios are used as features. All other characters count as lowercase.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>{}[]\\^~_=+/",
)
_KNOT_QUANTILES = (0.1, 0.3, 0.5, 0.7, 0.9)
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 30
_MAX_STRENGTH = 100
_BINS_PER_UNIT = 32


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return per-text length and ratio features that separate prose from lists, all caps and spam."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_KINDS, 1):
        byte_to_class[list(chars.encode())] = class_id
    text_sizes = vectors.byte_lengths(texts)
    class_ids = byte_to_class.take(vectors.concat_bytes(texts))
    positions = np.flatnonzero(class_ids)
    chars = np.zeros((len(_CHARACTER_KINDS), len(texts)))
    np.add.at(
        chars,
        (
            class_ids[positions] - 1,
            np.searchsorted(np.cumsum(text_sizes), positions, "right"),
        ),
        1,
    )

    words = vectors.split_words(texts)
    lines = vectors.split_lines(texts)
    doc_word_keys = (words.rows << 32) | words.encoded()[0]
    unique_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, unique_keys >> 32, frequencies - 1)
    word_lengths = vectors.byte_lengths(words.values)
    word_counts = [
        words.counts - np.bincount(unique_keys >> 32, minlength=len(texts)),
        max_word_repeats,
        vectors.segment_sums(np.diff(doc_word_keys, prepend=-1) == 0, words.bounds),
        vectors.segment_sums(word_lengths <= 3, words.bounds),
        vectors.segment_sums(word_lengths > 20, words.bounds),
    ]
    ratios = [
        *(chars / (text_sizes + 1)),
        *(np.array(word_counts) / (words.counts + 1)),
        words.counts / (text_sizes + 1),
        vectors.repeated_line_counts(lines) / lines.counts,
    ]
    return np.column_stack([np.log1p(words.counts) / 10, *np.sqrt(ratios)])


def _expand_hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Append a hinge term per knot so the model can penalize both extremes of each feature."""
    return np.hstack([features, *(np.maximum(features - knot, 0) for knot in knots)])


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model where P(a is preferred to b) = sigmoid(strength(a) - strength(b))."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> np.ndarray:
        """Compute the strength of each text. Texts with no words get the minimum strength."""
        features = extract_text_features(texts)
        strengths = (_expand_hinge_features(features, self.knots) * self.weights).sum(
            axis=1
        )
        strengths = np.clip(strengths, 1 - _MAX_STRENGTH, _MAX_STRENGTH)
        return np.where(features[:, 0] > 0, strengths, -_MAX_STRENGTH)

    def strength(self) -> Column:
        strength_udf = vectors.make_text_udf(
            lambda texts: {"value": self.strengths(texts)}, "value double"
        )
        return strength_udf(text())["value"]


@dataclass(frozen=True)
class Cutoff:
    """A ``strength`` threshold and the fraction (``quantile``) of non-blank texts below it."""

    quantile: float
    strength: float


def build_preference_pairs(
    labels: DataFrame, max_pairs: int = MAX_PREFERENCE_PAIRS
) -> DataFrame:
    """Sample (winner, loser) document pairs where the winner has label 1 and the loser label 0."""
    valid_labels = checkpoint(binary_labels(labels))
    rng = np.random.default_rng(0)
    sampled_ids = []
    for label in (1, 0):
        ids = valid_labels.filter(F.col("label") == label).select(
            F.col("doc_id").cast("long")
        )
        ids = ids.orderBy(deterministic_uniform(0, "doc_id"), "doc_id").limit(
            max_pairs // 4 + 1
        )
        sampled_ids.append(ids.toArrow()["doc_id"].to_numpy())
    pair_count = min(max_pairs, len(sampled_ids[0]) * len(sampled_ids[1]))
    pairs = [rng.permutation(np.resize(ids, pair_count)) for ids in sampled_ids]
    return labels.sparkSession.createDataFrame(pa.table(pairs, ["winner", "loser"]))


def _fit_weights(feature_diffs: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized logistic loss on winner-minus-loser features with Newton's method."""
    pair_count, feature_count = feature_diffs.shape
    weights = np.zeros(feature_count)
    for _ in range(_NEWTON_STEPS if pair_count else 0):
        error_probs = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        neg_gradient = (
            feature_diffs.T @ error_probs / pair_count - _L2_PENALTY * weights
        )
        hessian = (
            (feature_diffs.T * (error_probs * (1 - error_probs)))
            @ feature_diffs
            / pair_count
        )
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(feature_count), neg_gradient
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PREFERENCE_PAIRS
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` hash-sampled (winner, loser) ``preferences``.

    Only features of the sampled documents are collected to the driver. Pairs with a null or unknown
    id or a blank text are skipped. If no pairs remain, all non-blank texts get the same strength.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = checkpoint(
        pairs.orderBy(deterministic_uniform(0, *pairs.columns), *pairs.columns).limit(
            max_pairs
        )
    )
    training_ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    features_udf = vectors.make_text_udf(
        lambda texts: {"values": list(extract_text_features(texts))},
        "values array<double>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(training_ids), "doc_id", "left_semi")
        .select("doc_id", features_udf(text())["values"].alias("features"))
        .filter(F.col("features")[0] > 0)
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = examples["doc_id"].to_numpy()
    blank_features = extract_text_features(pa.array([""]))
    features = np.stack(examples["features"].to_numpy()) if len(ids) else blank_features
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
    pair_array = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    pair_array = np.searchsorted(ids, pair_array[np.isin(pair_array, ids).all(axis=1)])
    hinge_features = _expand_hinge_features(features, knots)
    return Ranker(
        knots,
        _fit_weights(
            hinge_features[pair_array[:, 0]] - hinge_features[pair_array[:, 1]]
        ),
    )


def _build_histogram(
    docs: DataFrame, ranker: Ranker, labels: DataFrame | None
) -> pa.Table:
    """Build a strength histogram of all non-blank texts, using a fixed number of narrow bins."""
    binned = docs.select(
        "doc_id", F.floor(ranker.strength() * _BINS_PER_UNIT).alias("bin")
    )
    binned = binned.filter(F.col("bin") > -_MAX_STRENGTH * _BINS_PER_UNIT)
    counts = [F.count("*").alias("texts")]
    if labels is not None:
        binned = lookup_join(
            checkpoint(binned),
            binary_labels(labels),
            ["doc_id"],
            salt_from_columns("bin"),
        )
        counts += [F.count_if(F.col("label") == n).alias(f"label_{n}") for n in (0, 1)]
    return binned.groupBy("bin").agg(*counts).toArrow().sort_by("bin")


def _cutoff_from_bins(histogram: pa.Table, bin_count: int) -> Cutoff:
    """Return a cutoff at the midpoint of the gap above the lowest ``bin_count`` bins."""
    if bin_count == 0:
        return Cutoff(0.0, 0.5 - _MAX_STRENGTH)
    bins = histogram["bin"].to_numpy()
    counts = histogram["texts"].to_numpy()
    next_bin = bins[bin_count] if bin_count < len(bins) else bins[-1] + 1
    strength = (bins[bin_count - 1] + 1 + next_bin) / 2 / _BINS_PER_UNIT
    return Cutoff(float(counts[:bin_count].sum() / counts.sum()), float(strength))


def find_quantile_cutoff(docs: DataFrame, ranker: Ranker, quantile: float) -> Cutoff:
    """Find the highest cutoff rejecting at most ``quantile`` of the corpus. Ties are not split."""
    histogram = _build_histogram(docs, ranker, None)
    counts = histogram["texts"].to_numpy()
    return _cutoff_from_bins(
        histogram, np.searchsorted(np.cumsum(counts), quantile * counts.sum(), "right")
    )


def find_best_cutoff(docs: DataFrame, ranker: Ranker, labels: DataFrame) -> Cutoff:
    """Find the corpus-wide quantile cutoff that misclassifies the fewest labeled documents.

    Ties are broken by the widest gap between bins. If either class is missing, no non-blank text
    is rejected.
    """
    histogram = _build_histogram(docs, ranker, labels)
    cum_negatives, cum_positives = (
        vectors.counts_to_offsets(histogram[f"label_{n}"].to_numpy()) for n in (0, 1)
    )
    if not cum_negatives[-1] or not cum_positives[-1]:
        return _cutoff_from_bins(histogram, 0)
    gaps = np.pad(np.diff(histogram["bin"].to_numpy()), 1)
    return _cutoff_from_bins(
        histogram, np.lexsort((-gaps, cum_positives - cum_negatives))[0]
    )


def score_quality(
    docs: DataFrame,
    ranker: Ranker,
    cutoff: Cutoff,
    threshold: float = 0.5,
    output: str = "quality",
) -> DataFrame:
    """Score each text from 0 to 1 without a shuffle, mapping ``cutoff`` to ``threshold``.

    The ``output`` struct contains ``strength``, ``score`` and ``kept`` (score >= ``threshold``).
    Null, empty and blank texts get the lowest score and are rejected. Scores depend only on a row's
    text, so identical texts tie. Other columns are preserved, and empty input produces empty
    output.
    """
    strength_col = unique_column_name(docs, "strength")
    log_odds = (
        F.col(strength_col) - cutoff.strength + math.log(threshold / (1 - threshold))
    )
    score = 1 / (1 + F.exp(-log_odds))
    result = F.struct(
        F.col(strength_col).alias("strength"),
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )
    return (
        docs.withColumn(strength_col, ranker.strength())
        .withColumn(output, result)
        .drop(strength_col)
    )
