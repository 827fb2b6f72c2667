"""Upsample or downsample each source's documents to reach the target mixture proportions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.llm.documents import (
    text,
    deterministic_uniform,
    unique_column_name,
    words,
)
from lakequay.operators.joins import lookup_join, salt_from_columns
from lakequay.operators.sequence import with_window_columns
from lakequay.session import checkpoint


def _word_count() -> Column:
    return F.size(words(text())).cast("long")


def _source_key() -> Column:
    """Build a null-safe source key that sorts by code point, nulls last."""
    source = F.col("source").cast("string")
    return F.struct(
        source.isNull().alias("unnamed"), F.coalesce(source, F.lit("")).alias("name")
    )


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return word counts as (source, source_size). Null is treated as its own source."""
    return checkpoint(
        docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    )


def with_cycling_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    keyed = sources.withColumn("key", _source_key())
    numbered = with_window_columns(keyed, [], ["key"], totals={"number": F.lit(1)})
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("number") - 1) % len(weights)
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add a ``target`` word count to each (source, source_size, weight) row.

    The budget is ``share`` times the total word count and is allocated by weight. Targets are
    capped at ``max_repeats`` times the source size, and the excess is redistributed by weight until
    all are within their caps. Null weights count as 0. If every source is capped, the total falls
    short of the budget.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = checkpoint(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    max_target = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = max_target < F.col("weight") * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_target, F.col("weight") * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight


def mix_sources(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    keep_unused: bool = False,
    output: str = "mix",
) -> DataFrame:
    """Resample each document at its source's sampling rate, ``target / source_size``.

    Each document is emitted floor(rate) times, plus once more with probability equal to the
    fractional part of the rate. Sampling hashes the seed, id and text, so it is reproducible and
    duplicate rows each produce the same number of copies.

    The ``output`` struct contains the one-based ``copy`` number, the ``size`` in words,
    ``source_size`` and ``target``. With ``keep_unused``, an unsampled document is emitted once as
    copy 0. Null text has size 0, and null ids and sources are sampled like any other value. Sources
    with no words or no target are not sampled. Other columns are preserved, and empty input
    produces empty output.
    """
    key_col, plan_col, size_col, copy_col = (
        unique_column_name(docs, name) for name in ("key", "plan", "size", "copy")
    )
    rate = F.try_divide("target", "source_size").alias("rate")
    sampling_plans = targets.select(
        _source_key().alias(key_col),
        F.struct("source_size", "target", rate).alias(plan_col),
    )
    keyed_docs = docs.withColumns({key_col: _source_key(), size_col: _word_count()})
    joined = lookup_join(
        keyed_docs, sampling_plans, [key_col], salt_from_columns("doc_id", "text")
    )

    rate = F.coalesce(F.col(plan_col)["rate"], F.lit(0.0))
    copy_count = F.floor(rate) + (
        deterministic_uniform(seed, "doc_id", "text") < rate % 1
    ).cast("long")
    unused_placeholder = F.lit([0] if keep_unused else []).cast("array<bigint>")
    copy_numbers = F.when(copy_count > 0, F.sequence(F.lit(1), copy_count)).otherwise(
        unused_placeholder
    )
    result = F.struct(
        F.col(copy_col).alias("copy"),
        F.col(size_col).alias("size"),
        F.col(plan_col)["source_size"].alias("source_size"),
        F.col(plan_col)["target"].alias("target"),
    )
    resampled = joined.withColumn(copy_col, F.explode(copy_numbers))
    return resampled.withColumn(output, result).drop(
        key_col, plan_col, size_col, copy_col
    )
