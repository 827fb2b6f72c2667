"""Status messages for the outcomes of each pipeline step.

A *message* has ``message_id``, ``subject_id``, ``seq``, ``topic``, ``code`` and ``text``. Its id
is derived only from its subject and step, so reruns produce the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.config import Topics
from lakequay.functions import messages, names


@dataclass(frozen=True)
class Subject:
    """The entity a message refers to: its kind, id column and file name column."""

    kind: str
    id_column: str
    file_column: str


UPLOAD = Subject("upload", "file_id", "raw_name")
VALIDATION_REQUEST = Subject("validation request", "request_id", "source_file")
CONVERSION_REQUEST = Subject("conversion request", "request_id", "source_file")
RAW_FILE = Subject("raw file", "file_id", "name")


def _build_messages(
    df: DataFrame,
    subject: Subject,
    topics: Topics,
    codes: Sequence[str],
    **template_args: Column,
) -> DataFrame:
    """Build one message per row from the template for its ``code``."""
    code = F.col("code")
    subject_id = F.col(subject.id_column)
    file_name = F.col(subject.file_column)
    seq = messages.message_seq(code)
    template_args = {"file": file_name, "request_id": subject_id, **template_args}
    return df.select(
        F.md5(F.concat_ws("/", F.lit(subject.kind), subject_id, seq, file_name)).alias(
            "message_id"
        ),
        subject_id.alias("subject_id"),
        seq.alias("seq"),
        F.when(code == "missing_parameter", topics.admin)
        .otherwise(topics.user)
        .alias("topic"),
        code,
        messages.message_text(code, codes, template_args).alias("text"),
    )


def landing_messages(uploads: DataFrame, topics: Topics) -> DataFrame:
    """Build a ``landed`` message per upload, preceded by ``renamed`` if sanitizing renamed it."""
    codes = F.when(F.col("renamed"), F.lit(["renamed", "landed"])).otherwise(
        F.lit(["landed"])
    )
    events = uploads.withColumn("code", F.explode(codes))
    return _build_messages(
        events, UPLOAD, topics, ["renamed", "landed"], name=F.col("path")
    )


def validation_messages(
    results: DataFrame, subject: Subject, topics: Topics
) -> DataFrame:
    """Build a message for each row's ``status``. Requests without a path go to the admin topic."""
    return _build_messages(
        results.withColumnRenamed("status", "code"),
        subject,
        topics,
        messages.REQUEST_STATUSES,
        missing_columns=F.col("missing_columns"),
    )


def outcome_messages(
    outcomes: DataFrame, subject: Subject, topics: Topics, target: Column | None = None
) -> DataFrame:
    """Build a message per non-null ``outcome``. ``target`` defaults to the dataset's file name."""
    if target is None:
        target = names.add_suffix(F.col("dataset"), names.PARQUET_EXTENSION)
    attempted = outcomes.withColumnRenamed("outcome", "code").filter(
        F.col("code").isNotNull()
    )
    return _build_messages(
        attempted, subject, topics, messages.OUTCOME_CODES, target=target
    )


def conversion_messages(outcomes: DataFrame, topics: Topics) -> DataFrame:
    """Build an outcome message per conversion request, deriving missing file names from paths."""
    source, target = (
        F.coalesce(f"{side}_file", names.file_name(F.col(f"path_to_{side}_file")))
        for side in ("source", "target")
    )
    with_source = outcomes.withColumn("source_file", source)
    return outcome_messages(with_source, CONVERSION_REQUEST, topics, target)


def user_messages(
    df: DataFrame,
    topics: Topics,
    code: str,
    text: Column,
    subject_id: Column | None = None,
) -> DataFrame:
    """Build a custom (non-catalog) message per row, identified by code, subject id and text."""
    subject_id = F.lit(subject_id).cast("long")
    return df.select(
        F.md5(F.concat_ws("/", F.lit(code), subject_id, text)).alias("message_id"),
        subject_id.alias("subject_id"),
        F.lit(None).cast("int").alias("seq"),
        F.lit(topics.user).alias("topic"),
        F.lit(code).alias("code"),
        text.alias("text"),
    )
