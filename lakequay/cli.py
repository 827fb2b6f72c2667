"""Run a job from the command line."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakequay.config import CsvRules, Inbox, Lake, Topics
from lakequay.plans import (
    backfill,
    clearing,
    compaction,
    conversion,
    intake,
    landing,
    repair,
    reports,
    restore,
    state,
    typed_copies,
    validation,
)
from lakequay.plans.capture import take_snapshot
from lakequay.plans.outbox import requeue_undelivered
from lakequay.queries.catalogue import QUERIES
from lakequay.session import get_spark
from lakequay.sources import datasets
from lakequay.sources.message_log import MessageLog, kafka_records
from lakequay.streaming import alerts
from lakequay.streaming import inbox as inbox_streams
from lakequay.streaming import messages as message_streams
from lakequay.streaming import requests as request_streams
from lakequay.streaming.runner import await_all


def _build_csv_rules(args: Namespace) -> CsvRules:
    return CsvRules(args.separator, tuple(args.required))


def _build_lake(args: Namespace) -> Lake:
    topics = Topics(args.user_topic, args.admin_topic)
    return Lake(
        args.raw, args.curated, args.state, args.storage, _build_csv_rules(args), topics
    )


def _build_inbox(args: Namespace) -> Inbox:
    quiet_period = timedelta(seconds=args.quiet_seconds)
    return Inbox(args.inbox, args.numbered, args.files_per_run, quiet_period)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame | StreamingQuery:
    """Land, validate and convert the uploads in an inbox."""
    inbox = _build_inbox(args)
    lake = _build_lake(args)
    release = args.release
    if args.every:
        return inbox_streams.watch_inbox(
            spark, inbox, lake, release, args.every, args.report_to
        )
    if args.report_to:
        return reports.ingest_and_report(spark, inbox, lake, args.report_to, release)
    return intake.ingest_inbox(spark, inbox, lake, release)


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the uploads in an inbox to the raw zone, and request their validation."""
    return landing.land_inbox(
        spark, _build_inbox(args), _build_lake(args), args.release
    )


def _empty_inbox(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove uploads with an identical copy in the raw zone; without --release, only list them."""
    return clearing.clear_inbox(
        spark, _build_inbox(args), _build_lake(args), args.release
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the given raw files, and request conversion of those that pass."""
    return validation.validate_paths(spark, args.paths, _build_lake(args))


def _request_conversion(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert one raw file without validating it, and notify the user."""
    return conversion.convert_path(spark, args.source, args.target, _build_lake(args))


def _serve_validations(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Process the validation requests queued by the landing step."""
    requests = state.validation_requests(spark, _build_lake(args)).stream()
    return request_streams.serve_validations(requests, _build_lake(args), args.every)


def _serve_conversions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Process the conversion requests queued by the validation step."""
    requests = state.conversion_requests(spark, _build_lake(args)).stream()
    return request_streams.serve_conversions(
        requests, _build_lake(args), every=args.every
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check a CSV file or folder for rows and required columns; exit with 1 if any file fails."""
    return validation.check_files(spark, args.source, _build_csv_rules(args))


def _convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a CSV file, or each file in a folder, to a Parquet dataset."""
    return conversion.csv_to_parquet(
        spark, args.source, args.target, _build_csv_rules(args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert the raw files whose dataset is missing or out of date."""
    return backfill.backfill_raw_zone(spark, _build_lake(args))


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert rejected raw files that are comma- or tab-delimited."""
    return conversion.recover_other_separators(spark, _build_lake(args))


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert raw files that were rejected only for a misspelled required column."""
    return repair.repair_headers(spark, _build_lake(args))


def _restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore raw files and datasets to their latest versions as of a given time."""
    as_of = args.time.replace(tzinfo=args.time.tzinfo or UTC)
    dataset_rows = [(name,) for name in args.datasets]
    selected_df = (
        spark.createDataFrame(dataset_rows, "dataset string") if dataset_rows else None
    )
    return restore.restore_versions(spark, _build_lake(args), as_of, selected_df)


def _cast_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a typed copy of each curated dataset, and list the rejected values."""
    curated_datasets = datasets.list_datasets(spark, _build_lake(args).curated_folder)
    return typed_copies.write_typed_copies(
        datasets.read_datasets(curated_datasets), args.target
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge all curated datasets into one table partitioned by day, and count rows per day."""
    merged = compaction.compact_datasets(
        spark, _build_lake(args).curated_folder, args.target
    )
    return merged.groupBy("recording_day").count()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send the user a report on each curated dataset that has changed."""
    return reports.report_changes(spark, _build_lake(args)).drop("report")


def _read_message_stream(
    spark: SparkSession, args: Namespace, *topics: str
) -> DataFrame:
    if args.kafka:
        return kafka_records(spark, args.kafka, topics)
    return MessageLog(spark, _build_lake(args)).stream()


def _relay(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Queue the user's messages in the outbox."""
    records = _read_message_stream(spark, args, args.user_topic)
    return message_streams.relay_messages(
        records, _build_lake(args), args.recipient, args.every
    )


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Requeue logged messages that have not been delivered."""
    lake = _build_lake(args)
    records = MessageLog(spark, lake).read()
    attempts = state.delivery_log(spark, lake).read()
    return requeue_undelivered(records, attempts, lake, args.recipient)


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the event archive, file statuses, hourly counts and stalled conversion tracking."""
    lake = _build_lake(args)
    topics = [args.user_topic, args.admin_topic]
    records = _read_message_stream(spark, args, *topics)
    await_all(
        message_streams.archive_events(records, lake, topics, args.every),
        message_streams.track_statuses(records, lake, args.every),
        message_streams.count_outcomes(records, lake, args.every),
        alerts.track_waits(records, lake, every=args.every),
    )
    return alerts.stalled_conversions(spark, lake, datetime.now(UTC))


def _forward(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Forward the message log to Kafka."""
    return message_streams.forward_to_kafka(
        spark, _build_lake(args), args.servers, args.every
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the inbox, the raw and curated zones and the logs as queryable tables."""
    take_snapshot(spark, _build_inbox(args), _build_lake(args), args.folder)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a snapshot."""
    return QUERIES[args.name](spark, args.folder)


def _add_rules_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--separator", default=CsvRules.separator, help="field separator"
    )
    parser.add_argument(
        "--required", nargs="*", default=CsvRules.required, metavar="COLUMN"
    )


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument("source", help="CSV file or folder")
    _add_rules_options(parser)


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--storage", default=Lake.storage, help="prefix for the three folders"
    )
    parser.add_argument("--raw", default=Lake.raw, help="folder of the raw copies")
    parser.add_argument(
        "--curated", default=Lake.curated, help="folder of the datasets"
    )
    parser.add_argument(
        "--state", default=Lake.state, help="folder of the jobs' own tables"
    )
    parser.add_argument("--user-topic", default=Topics.user)
    parser.add_argument("--admin-topic", default=Topics.admin)
    _add_rules_options(parser)


def _add_inbox_options(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="folder that users drop files into")
    parser.add_argument(
        "--numbered", action="store_true", help="uploads lie at <number>/<path>"
    )
    parser.add_argument(
        "--files-per-run", type=int, help="take only the oldest so many at a time"
    )
    parser.add_argument(
        "--quiet-seconds", type=float, default=0, help="leave newer files to grow"
    )


def _add_release_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--release",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="your function that removes the originals which are safely copied",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 seconds'"
    )


def _add_consumer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="read this broker, not the message log"
    )
    _add_stream_options(parser)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakequay", description=__doc__)
    parser.add_argument(
        "--output", metavar="FOLDER", help="store the whole result as Parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable, *options: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in options:
            add_options(subparser)
        return subparser

    inbox_options = _add_inbox_options, _add_release_options, _add_lake_options
    ingest = add_command("ingest", _ingest, *inbox_options, _add_stream_options)
    ingest.add_argument(
        "--report-to", metavar="CHAT", help="report on each dataset written"
    )
    add_command("land", _land, *inbox_options)
    add_command("empty-inbox", _empty_inbox, *inbox_options)
    validate = add_command("validate", _validate, _add_lake_options)
    validate.add_argument(
        "paths", nargs="+", metavar="path", help="such as /lake/raw/a.csv"
    )
    request = add_command("request-conversion", _request_conversion, _add_lake_options)
    request.add_argument("source", help="such as /lake/raw/a.csv")
    request.add_argument(
        "target", nargs="?", help="by default the dataset of that name"
    )
    add_command(
        "serve-validations", _serve_validations, _add_lake_options, _add_stream_options
    )
    add_command(
        "serve-conversions", _serve_conversions, _add_lake_options, _add_stream_options
    )
    add_command("check", _check, _add_source_options)
    convert = add_command("convert", _convert, _add_source_options)
    convert.add_argument("target", help="dataset, or the folder for several")
    add_command("backfill", _backfill, _add_lake_options)
    add_command("recover", _recover, _add_lake_options)
    add_command("repair", _repair, _add_lake_options)
    restore_parser = add_command("restore", _restore, _add_lake_options)
    restore_parser.add_argument(
        "time", type=datetime.fromisoformat, help="such as 2024-03-05T23:30, in UTC"
    )
    restore_parser.add_argument(
        "datasets", nargs="*", metavar="dataset", help="by default all"
    )
    add_command("type", _cast_types, _add_lake_options).add_argument(
        "target", help="folder for the copies"
    )
    add_command("compact", _compact, _add_lake_options).add_argument(
        "target", help="the merged table"
    )
    add_command("report", _report, _add_lake_options)
    for sender_parser in (
        add_command("relay", _relay, _add_lake_options, _add_consumer_options),
        add_command("catch-up", _catch_up, _add_lake_options),
    ):
        sender_parser.add_argument("recipient", help="chat that the messages are for")
    add_command("monitor", _monitor, _add_lake_options, _add_consumer_options)
    forward = add_command("forward", _forward, _add_lake_options, _add_stream_options)
    forward.add_argument("servers", help="Kafka broker")
    snapshot = add_command("snapshot", _snapshot, _add_inbox_options, _add_lake_options)
    snapshot.add_argument("folder", help="new folder for the tables")
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("folder", help="folder of the snapshot")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    result = args.job(spark or get_spark(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return int(
        args.command == "check" and not result.filter("status <> 'validated'").isEmpty()
    )
