"""Check estimates that have no SQL equivalent against exact counts or held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakequay import CsvRules
from lakequay.operators import curated as curated_operators
from lakequay.operators.quantiles import PERCENTS, compute_quantiles
from lakequay.operators.suggest import suggest_columns
from lakequay.queries import curated, inbox, messages, raw
from lakequay.queries.expected import with_shared_ctes
from tests.compare import run_sql
from tests.files import rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(sql), data_dir).to_pylist()
    ]


def assert_percentiles_within_tolerance(estimates: list[tuple], groups: dict) -> None:
    assert [row[:2] for row in estimates] == [
        (g, pct) for g in sorted(groups) for pct in PERCENTS
    ]
    for group, pct, count, estimate in estimates:
        values = groups[group]
        assert count == len(values)
        assert estimate in values
        assert 100 * sum(value <= estimate for value in values) >= (pct - 1) * count
        assert 100 * sum(value < estimate for value in values) <= (pct + 1) * count


def test_approximate_quantiles_of_large_groups(spark):
    values = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id * id % 1000003 AS value"
    )
    groups = {
        group: [n * n % 1000003 for n in range(group, 200_000, 2)] for group in (0, 1)
    }
    assert_percentiles_within_tolerance(
        rows(compute_quantiles(values, "group", ["value"], "n")), groups
    )


def test_file_size_quantiles(spark, data_dir):
    result = raw.file_size_quantiles(spark, data_dir)
    for metric in ("byte_count", "row_count"):
        groups = run_exact_query(
            f"SELECT status, list({metric}) FROM judged_raws GROUP BY ALL", data_dir
        )
        estimates = rows(result, "status", "pct", "file_count", metric)
        assert_percentiles_within_tolerance(estimates, dict(groups))


def test_turnaround_quantiles(spark, data_dir):
    turnaround_sql = """
        SELECT done.sent_at::DATE, list((epoch_us(done.sent_at) - epoch_us(landed.sent_at)) // 1000)
        FROM (FROM records WHERE starts_with(code, 'converted')) AS done
        ASOF JOIN (FROM records WHERE code = 'landed') AS landed
            ON done.file_name = landed.file_name AND done.sent_at >= landed.sent_at
        GROUP BY ALL
    """
    estimates = rows(messages.turnaround_quantiles(spark, data_dir))
    assert_percentiles_within_tolerance(
        estimates, dict(run_exact_query(turnaround_sql, data_dir))
    )


def assert_close_to_distinct_counts(
    estimates: list[tuple], exact_counts: list[tuple]
) -> None:
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for (*_, value_count, estimate), (*_, distinct_count) in zip(
        estimates, exact_counts
    ):
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
        assert (estimate == 0) == (value_count == 0)
        assert estimate <= value_count


def test_column_distinct_estimates(spark, data_dir):
    counts_sql = """
        SELECT dataset, name, count(value), count(DISTINCT value) FROM stored_cells GROUP BY ALL
    """
    estimates = rows(curated.column_distinct_estimates(spark, data_dir))
    assert_close_to_distinct_counts(
        estimates, sorted(run_exact_query(counts_sql, data_dir))
    )


def test_distinct_estimates_of_high_cardinality_columns(spark):
    cardinalities = [3, 400, 9000, 150_000]
    cells_sql = ", ".join(
        f"struct('{n}' AS name, string(id % {n}) AS value)" for n in cardinalities
    )
    large_df = spark.range(300_000).selectExpr(
        "'d' AS dataset", f"array({cells_sql}) AS cells"
    )
    exact_counts = sorted(("d", str(n), 300_000, n) for n in cardinalities)
    assert_close_to_distinct_counts(
        rows(curated_operators.estimate_distinct_counts(large_df)), exact_counts
    )


def test_non_empty_uploads_get_valid_suggestion_per_required_column(spark, data_dir):
    columns_by_file = dict(
        run_exact_query(
            "SELECT file_id, names FROM judged_uploads WHERE row_count > 0", data_dir
        )
    )
    suggestions = rows(inbox.suggest_required_columns(spark, data_dir))
    assert [row[:2] for row in suggestions] == [
        (file_id, name)
        for file_id in sorted(columns_by_file)
        for name in CsvRules.required
    ]
    for file_id, _, column_no, column_name, score in suggestions:
        assert columns_by_file[file_id][column_no] == column_name
        assert 0 <= score <= 1


def test_suggestion_accuracy_on_held_out_uploads(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_sql = """
        SELECT file_id FROM judged_uploads
        WHERE status = 'validated' AND row_count >= 20 AND raw_path NOT IN (SELECT path FROM raws)
    """
    held_out_ids = [file_id for (file_id,) in run_exact_query(held_out_sql, data_dir)]
    held_out_df = inbox.suggest_required_columns(spark, data_dir).filter(
        F.col("file_id").isin(held_out_ids)
    )
    is_correct = (F.col("column_name") == F.col("required_name")).cast("int")
    accuracy = dict(
        held_out_df.groupBy("required_name").agg(F.avg(is_correct)).collect()
    )
    assert len(held_out_ids) >= 500
    assert accuracy["Time"] >= 0.98
    assert accuracy["Vпр"] >= 0.8


def test_suggestions_are_independent_of_column_names_and_partitioning(spark):
    readings = [(f"10:00:{n:02d}", f"{300 + n},5", str(n)) for n in range(30)]
    files = {
        1: ["Time;Vпр;n", *(f"{time};{speed};{n}" for time, speed, n in readings)],
        2: [
            "Time;Vпр;x;y",
            *(f"{n};{time};{speed};{speed}" for time, speed, n in readings),
        ],
        3: ["a;b", ";", f"{'9' * 400};-{'9' * 400}", f"{'9' * 400};x"],
    }
    lines = spark.createDataFrame(
        [
            (file_id, *line)
            for file_id, content in files.items()
            for line in enumerate(content)
        ],
        "file_id long, line_no long, line string",
    )
    raw_files = spark.range(1, 2).toDF("file_id")
    uploads = spark.range(2, 4).toDF("file_id")
    suggestions = rows(suggest_columns(raw_files, uploads, lines, CsvRules()))
    assert [row[:4] for row in suggestions] == [
        (2, "Time", 1, "Vпр"),
        (2, "Vпр", 2, "x"),
        (3, "Time", 0, "a"),
        (3, "Vпр", 0, "a"),
    ]
    assert (
        rows(suggest_columns(raw_files, uploads, lines.repartition(5), CsvRules()))
        == suggestions
    )
