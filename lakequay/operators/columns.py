"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters can use without recomputing it.

    With a plain projection, predicate pushdown would re-evaluate ``expr`` for each filter. Spark
    does not push these filters below a generator, so the value is exploded from a one-element array.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
