"""Tests that skew-safe operators match plain windows and joins while distributing the hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakequay.operators import joins
from lakequay.operators.sequence import first_per_key, with_window_columns, last_per_key
from tests.files import rows


@pytest.fixture
def skewed(spark):
    """Return rows where half have key 0 and values are so sparse that some slices are all null."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 ELSE id % 101 END AS key",
        "CASE WHEN id % 1999 < 4 THEN id END AS value",
    )


def get_max_partition_fraction(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("slice_by", [None, "id div 100"])
def test_with_window_columns_matches_plain_window(skewed, as_if_large, slice_by):
    result_df = with_window_columns(
        skewed,
        ["key"],
        ["id"],
        totals={"number": F.lit(1)},
        previous={"before": F.col("value")},
        following={"after": F.col("value")},
        slice_by=slice_by and F.expr(slice_by),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert rows(result_df) == rows(expected_df)
    assert get_max_partition_fraction(result_df.checkpoint()) < 0.35


def test_first_and_last_per_key(skewed):
    bounds_df = skewed.groupBy("key").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    assert rows(first_per_key(skewed, ["key"], ["id"]), "key", "id") == rows(
        bounds_df, "key", "first"
    )
    assert rows(last_per_key(skewed, ["key"], ["id"]), "key", "id") == rows(
        bounds_df, "key", "last"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("fits", [True, False])
def test_lookup_join_broadcasts_only_within_limit(
    spark, skewed, monkeypatch, capsys, how, fits
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100_000 if fits else 1000)
    facts_df = skewed.withColumn("key", F.nullif("key", F.lit(7)))
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(
        facts_df, lookup_df, ["key"], joins.salt_from_columns("id"), how
    )
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == fits


def test_salted_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(101).toDF("key")
    assert (
        get_max_partition_fraction(
            joins.lookup_join(skewed, lookup_df, ["key"], joins.salt_from_columns("id"))
        )
        < 0.2
    )


@pytest.mark.parametrize("count", [0, 3, 50, 1000])
def test_small_key_sets_are_pushed_down_to_history_scan(spark, tmp_path, capsys, count):
    source_df = spark.range(2000).selectExpr("nullif(string(id), '1') AS name", "id")
    source_df.write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    batch_df = source_df.filter(f"id < {count}")
    matched_df = joins.filter_by_batch_keys(
        history_df, batch_df.union(batch_df), ["name"]
    )
    assert rows(matched_df) == rows(batch_df.dropna())
    matched_df.explain("formatted")
    assert ("In(name" in capsys.readouterr().out) == (count in (3, 50))


def test_filter_by_batch_keys_matches_invalid_utf8_key(spark):
    # Synthetic corrupted name.
    history_df = spark.range(2).selectExpr(
        "if(id = 0, string(X'FF'), 'a') AS name", "id"
    )
    assert rows(
        joins.filter_by_batch_keys(history_df, history_df.filter("id = 0"), ["name"]),
        "id",
    ) == [(0,)]


def test_get_latest_per_key_prefers_newer_history_over_late_candidate(spark):
    candidates_df = spark.createDataFrame(
        [("a", 1), ("b", 5), ("b", 6)], "key string, time int"
    )
    history_df = spark.createDataFrame(
        [("a", 2), ("b", 2), ("c", 9)], "key string, time int"
    )
    assert rows(
        joins.get_latest_per_key(candidates_df, history_df, "key", ["time"])
    ) == [("a", 2), ("b", 6)]
