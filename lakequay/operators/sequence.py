"""Skew-resistant window operations per key (running totals, lag, lead, as-of).

A window partitioned by key sorts all of a key's rows in one task, and one file name may account
for a third of a log. This module splits each key's rows into slices. Windows run within a slice,
and one summary row per slice carries running totals and lag/lead values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakequay.session import checkpoint

_SLICE = "_slice"
_ALL_ROWS = "_whole"


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add window columns, partitioned by ``keys`` and sorted by ``order``.

    ``totals`` are running sums including the current row. ``previous`` and ``following`` are the
    nearest non-null values strictly before and after it. Keys must not be null, and ``order`` must
    be unique within a key. Without keys, the window spans all rows.

    By default the slices are range partitions, which stay balanced under skew. ``slice_by`` skips
    that repartition when a bounded slice is known; it must be non-decreasing along ``order``.
    """
    keyed, keys = (
        (df, keys) if keys else (df.withColumn(_ALL_ROWS, F.lit(0)), [_ALL_ROWS])
    )
    if slice_by is None:
        partitioned = keyed.repartitionByRange(*keys, *order)
        sliced = checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    else:
        sliced = keyed.withColumn(_SLICE, slice_by)
    slice_keys = [*keys, _SLICE]
    sort_key = F.struct(*order)
    lag_windows = _preceding_rows_window(slice_keys, order), _preceding_rows_window(
        keys, [_SLICE]
    )
    lead_windows = _preceding_rows_window(
        slice_keys, [F.desc(name) for name in order]
    ), _preceding_rows_window(keys, [F.desc(_SLICE)])

    local_exprs = {}
    slice_aggs = []
    carry_exprs = []
    output_exprs = {}
    for name, value in (totals or {}).items():
        carry_column = f"_{name}"
        local_exprs[name] = F.sum(value).over(
            lag_windows[0].rowsBetween(Window.unboundedPreceding, 0)
        )
        slice_aggs.append(F.sum(value).alias(carry_column))
        carry_exprs.append(F.sum(carry_column).over(lag_windows[1]).alias(carry_column))
        output_exprs[name] = F.col(name) + F.coalesce(carry_column, F.lit(0))
    directions = [
        (previous, F.max_by, *lag_windows),
        (following, F.min_by, *lead_windows),
    ]
    for values, agg_func, row_window, slice_window in directions:
        for name, value in (values or {}).items():
            carry_column = f"_{name}"
            local_exprs[name] = F.last(value, ignorenulls=True).over(row_window)
            slice_aggs.append(
                agg_func(value, F.when(value.isNotNull(), sort_key)).alias(carry_column)
            )
            carry_exprs.append(
                F.last(carry_column, ignorenulls=True)
                .over(slice_window)
                .alias(carry_column)
            )
            output_exprs[name] = F.coalesce(name, carry_column)

    carryover = (
        sliced.groupBy(slice_keys).agg(*slice_aggs).select(*slice_keys, *carry_exprs)
    )
    joined = sliced.withColumns(local_exprs).join(carryover, slice_keys, "left")
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in output_exprs.items())
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order)).alias("row")
    return df.groupBy(*keys).agg(last_row).select("row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, using the same approach as :func:`last_per_key`."""
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order)).alias("row")
    return df.groupBy(*keys).agg(first_row).select("row.*")
