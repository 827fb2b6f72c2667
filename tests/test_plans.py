"""Tests for the physical plan properties required to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lakequay.operators import profile
from lakequay.operators.joins import SALT_BY_POSITION, lookup_join
from lakequay.queries import inbox, messages, raw
from lakequay.session import preferring
from lakequay.sources import csv_files, datasets, listing, storage
from lakequay.sources.snapshot import read_table
from tests.files import write_file, make_recording_csv


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan_text: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text)
    return set(re.findall(r"(\w+)#", ", ".join(exchange_inputs)))


def test_read_blocks_shuffles_only_file_metadata(spark, tmp_path, plan):
    files_df = listing.list_csv_files(
        spark, str(write_file(tmp_path, "a.csv", make_recording_csv(1)))
    )
    shuffled_columns = get_shuffled_columns(plan(csv_files.read_blocks(files_df)))
    assert shuffled_columns == {*files_df.columns, "part", "start", "stop"}


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_profiling_neither_sorts_nor_shuffles_all_lines(
    spark, data_root, plan, monkeypatch, broadcast_limit
):
    count_plans = []
    original_measure = profile.freeze_and_measure

    def capture_plan_and_measure(df, *aggregates):
        count_plans.append(plan(df))
        return original_measure(df, *aggregates)

    monkeypatch.setattr(profile, "freeze_and_measure", capture_plan_and_measure)
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        fetch_plan = plan(raw.file_profile(spark, str(data_root / "sf0.01")))
    shuffled_columns = get_shuffled_columns(count_plans[0])
    assert "file_id" in shuffled_columns and not shuffled_columns & {"line", "line_no"}
    assert "SortAggregate" not in count_plans[0] + fetch_plan
    assert re.search(r"LessThanOrEqual\(line_no,\d\d?\)", fetch_plan)


def test_salting_by_position_spreads_identical_rows_across_partitions(
    spark, as_if_large
):
    facts_df = spark.range(100_000).selectExpr("1 AS key")
    lookup_df = spark.sql("SELECT 1 AS key")
    joined_df = lookup_join(facts_df, lookup_df, ["key"], SALT_BY_POSITION, "inner")
    counts = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 100_000 and max(counts) < 30_000


def test_file_partition_count_scales_with_input_size(spark, plan):
    size_expr = "if(id = 0, 10000000000000L, 1000000000L) AS byte_count"
    parts_100tb_df = storage.split_into_parts(
        spark.range(90_001).selectExpr("id", size_expr)
    )
    plan_text = plan(storage.repartition_parts(parts_100tb_df, "id"))
    num_partitions = re.search(r"(\d+)\), REPARTITION_BY_NUM", plan_text)[1]
    by_partition = parts_100tb_df.groupBy(
        F.expr(f"pmod(hash(id) + bigint(part), {num_partitions})")
    )
    assert (
        by_partition.agg(F.expr("sum(stop - start) AS size"))
        .filter("size > 1 << 30")
        .isEmpty()
    )


def test_single_file_content_is_not_broadcast(spark, tmp_path, plan):
    files_df = listing.list_csv_files(
        spark, str(write_file(tmp_path, "a.csv", make_recording_csv(1)))
    )
    large_df = spark.range(10**9).selectExpr("string(id) AS name")
    stored_df = datasets.read_datasets(
        files_df.withColumn("uri", F.lit(f"file://{tmp_path}"))
    )
    for content_df in (
        csv_files.read_lines(files_df),
        csv_files.read_rows(files_df, ";"),
        stored_df,
    ):
        assert "Broadcast" not in plan(large_df.join(content_df, "name"))


def test_delivery_health_pushes_down_topic_filter_and_prunes_payload(
    spark, awkward_dir, plan
):
    plan_text = plan(messages.delivery_health(spark, awkward_dir))
    assert plan_text.count("EqualTo(topic,user)") == 2
    assert "record_value" not in plan_text


def test_oldest_files_uses_top_k_without_global_sort(spark, awkward_dir, plan):
    plan_text = plan(inbox.oldest_files(spark, awkward_dir, k=3))
    assert "TakeOrderedAndProject" in plan_text
    assert "Exchange" not in plan_text


def test_read_columns_pushes_down_filters_and_prunes_columns(
    spark, awkward_dir, tmp_path, plan
):
    datasets.write_datasets(
        read_table(spark, awkward_dir, "curated_rows"), str(tmp_path)
    )
    union_df = datasets.read_columns(spark, str(tmp_path), ["Time", "Note"])
    plan_text = plan(union_df.filter("Time = '1'").select("dataset"))
    assert "EqualTo(Time,1)" in plan_text
    assert "ReadSchema: struct<Time:string>" in plan_text
