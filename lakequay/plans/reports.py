"""Render a templated report for each dataset and send it to the user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import SPEED_COLUMN, TIME_COLUMN, Inbox, Lake
from lakequay.functions import messages
from lakequay.functions.cells import parse_timestamp
from lakequay.functions.times import seconds_between
from lakequay.operators import notices
from lakequay.operators.curated import dataset_summary
from lakequay.plans import state
from lakequay.plans.intake import ingest_uploads
from lakequay.plans.landing import Release
from lakequay.plans.outbox import enqueue
from lakequay.session import checkpoint
from lakequay.sources import datasets, listing
from lakequay.sources.ledger import Ledger
from lakequay.sources.message_log import MessageLog

# Placeholders may reference any column of the report.
REPORT_TEMPLATE = """\
{dataset}: report
Rows: {row_count} in {column_count} columns, {filled_percent} % filled
Time: {first_time} to {last_time} ({duration_seconds} s), usable in {time_count} rows
Speed: {min_speed} to {max_speed}, mean {mean_speed}, usable in {speed_count} rows"""

_MISSING_METRIC = "n/a"
# For all other columns, a report only needs the count of non-null values.
_SUMMARY_COLUMNS = (TIME_COLUMN, SPEED_COLUMN)


def _compute_metrics(rows: DataFrame) -> DataFrame:
    if "filled_count" not in rows.columns:
        non_null_values = F.array_compact("cells.value")
        rows = rows.withColumns(
            {"cell_count": F.size("cells"), "filled_count": F.size(non_null_values)}
        )
    summary_df = dataset_summary(
        rows,
        F.max("cell_count").alias("column_count"),
        F.sum("filled_count").alias("value_count"),
    )
    time_bounds = (parse_timestamp(F.col(name)) for name in ("first_time", "last_time"))
    return summary_df.withColumns(
        {
            "mean_speed": F.round("mean_speed", 3),
            "filled_percent": F.round(100 * _fill_rate(), 1),
            "duration_seconds": seconds_between(*time_bounds),
        }
    )


def _fill_rate() -> Column:
    return F.col("value_count") / (F.col("row_count") * F.col("column_count"))


def build_dataset_reports(
    rows: DataFrame, template: str = REPORT_TEMPLATE
) -> DataFrame:
    """Return each dataset's metrics and the ``report`` text rendered from ``template``."""
    metrics_df = _compute_metrics(rows)
    display_values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(_MISSING_METRIC))
        for name in metrics_df.columns
    }
    return metrics_df.withColumn(
        "report", messages.render_template(template, display_values)
    )


def send_reports(
    rows: DataFrame, lake: Lake, template: str = REPORT_TEMPLATE
) -> DataFrame:
    """Store, publish and return a report for each dataset in ``rows``.

    Reports are deduplicated by text, so the user gets a new one only when the metrics change.
    """
    spark = rows.sparkSession
    reports_df = checkpoint(build_dataset_reports(rows, template))
    archive = Ledger(
        spark, lake.state_folder("reports"), reports_df.schema.toNullable().toDDL()
    )
    archive.add(archive.unseen(reports_df, ["dataset", "report"]))
    subject_id = F.xxhash64("dataset")
    messages_df = notices.user_messages(
        reports_df, lake.topics, "report", F.col("report"), subject_id
    )
    MessageLog(spark, lake, "report").publish(messages_df)
    return reports_df


def report_changes(
    spark: SparkSession, lake: Lake, template: str = REPORT_TEMPLATE
) -> DataFrame:
    """Run :func:`send_reports` incrementally, reading only datasets written since the last call."""
    reported_versions = state.reported_versions(spark, lake)
    stored_df = listing.zone_entries(spark, lake.curated_folder).dropna(
        subset=["dataset"]
    )
    changed_df = checkpoint(
        reported_versions.unseen(
            stored_df.select(*reported_versions.columns, "uri"),
            reported_versions.columns,
        )
    )
    rows = datasets.read_datasets(changed_df.select("dataset", "uri"), _SUMMARY_COLUMNS)
    reports_df = send_reports(rows, lake, template)
    reported_versions.add(changed_df)
    return reports_df


def ingest_and_report(
    spark: SparkSession,
    inbox: Inbox,
    lake: Lake,
    recipient: str,
    release: Release | None = None,
    template: str = REPORT_TEMPLATE,
) -> DataFrame:
    """Ingest the inbox and enqueue a report for ``recipient`` on each dataset written.

    No other dataset is read. A run is complete only once its reports are in the outbox, so a rerun
    after an interruption sends any missing reports. Returns the reports of the runs it completed.
    """
    report_store = state.run_reports(spark, lake)
    log = MessageLog(spark, lake, "report")
    run_ids = []

    def build_reports(written_df: DataFrame) -> DataFrame:
        uri = datasets.dataset_uri(spark, lake.curated_folder)
        rows = datasets.read_datasets(
            written_df.select("dataset", uri.alias("uri")), _SUMMARY_COLUMNS
        )
        reports_df = build_dataset_reports(rows, template).join(
            written_df.select("dataset", "file_id"), "dataset"
        )
        extra_columns = {"fill_rate": _fill_rate(), "recipient": F.lit(recipient)}
        return reports_df.withColumns(extra_columns).withColumnRenamed(
            "report", "report_text"
        )

    def publish_reports(run_id: str, written_df: DataFrame) -> None:
        reports_df = report_store.once(run_id, lambda: build_reports(written_df))
        batch_id = f"report-{run_id}"
        text = F.col("report_text")
        subject_id = F.col("file_id")
        log.publish(
            notices.user_messages(reports_df, lake.topics, "report", text, subject_id),
            batch_id,
        )
        enqueue(log.read([batch_id]), lake, recipient, F.lit(1))
        run_ids.append(run_id)

    ingest_uploads(
        listing.list_uploads(spark, inbox),
        lake,
        release,
        listed=inbox,
        then=publish_reports,
    )
    return report_store.read(run_ids)
