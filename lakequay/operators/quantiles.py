"""Approximate quantiles per group, computed from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTS = (50, 90, 99)


def compute_quantiles(
    df: DataFrame,
    group_column: str,
    value_columns: Sequence[str],
    count_column: str,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Return one row per group and ``pct``, with the exact row count and each column's quantile.

    Each estimate is an observed value, with a relative rank error of at most 1/10,000.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = df.groupBy(group_column).agg(
        F.count("*").alias(count_column),
        *(
            F.percentile_approx(name, fractions, 10_000).alias(name)
            for name in value_columns
        ),
    )
    exploded = aggregated.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded.select(
        group_column,
        "pct",
        count_column,
        *(F.get(name, "place").alias(name) for name in value_columns),
    )
