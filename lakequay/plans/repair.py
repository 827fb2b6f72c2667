"""Convert raw files that were rejected only because a required column is spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakequay.config import CsvRules, Lake
from lakequay.functions import csv_text, messages, names
from lakequay.operators import notices, profile
from lakequay.operators.columns import with_computed_once
from lakequay.operators.zones import with_dataset
from lakequay.plans.conversion import convert_to_datasets
from lakequay.session import checkpoint
from lakequay.sources import csv_files, datasets, listing
from lakequay.sources.message_log import MessageLog

_MESSAGE_TEMPLATE = "{file}: converted to {target} with {found} read as {required}"


def _matches_required_name(field: Column, name: Column) -> Column:
    return F.lower(F.translate(field, " ()", "")) == F.lower(name)


def with_repaired_header(files: DataFrame, rules: CsvRules) -> DataFrame:
    """Return invalid ``files`` that are convertible after renaming one field per missing column.

    A header field matches a required name if they differ only in case, spaces and parentheses.
    Adds ``lacking`` (the missing names), ``found`` (their matching fields) and ``renamed_columns``
    (the curated column names).
    """
    invalid_df = files.filter(F.col("status") == "invalid")
    parsed_df = with_computed_once(
        invalid_df, "fields", csv_text.split_fields("header", rules.separator)
    )
    missing_names = csv_text.missing_names(F.col("columns"), rules.required)

    def find_matches(name: Column) -> Column:
        return F.filter("fields", lambda field: _matches_required_name(field, name))

    def correct_field(field: Column) -> Column:
        return F.coalesce(
            F.get(
                F.filter(
                    missing_names, lambda name: _matches_required_name(field, name)
                ),
                0,
            ),
            field,
        )

    unambiguous_df = parsed_df.filter(
        F.forall(missing_names, lambda name: F.size(find_matches(name)) == 1)
    ).withColumns(
        {
            "lacking": missing_names,
            "found": F.flatten(F.transform(missing_names, find_matches)),
            "corrected": F.transform("fields", correct_field),
        }
    )
    corrected_df = with_computed_once(
        unambiguous_df, "columns", csv_text.column_names_from_fields("corrected")
    )
    renamed_df = corrected_df.withColumn(
        "renamed_columns", F.transform("columns", names.curated_name)
    )
    is_writable = csv_text.is_writable("renamed_columns") & names.is_valid_dataset_name(
        F.col("dataset")
    )
    return renamed_df.filter((F.size(missing_names) == 0) & is_writable)


def repair_headers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Convert each repairable raw file to its dataset, then notify the user once per version.

    Raw files are not modified. Returns each ``dataset``, its ``found_names`` and its ``uri``.
    """
    headers_df = csv_files.peek_files(with_dataset(listing.list_raw_files(spark, lake)))
    status_df = profile.with_status(headers_df, lake.rules, F.col("has_rows"))
    repaired_df = checkpoint(with_repaired_header(status_df, lake.rules))
    convert_to_datasets(repaired_df, lake.curated_folder, lake.rules.separator)
    values = {
        "file": F.col("name"),
        "target": names.add_suffix(F.col("dataset"), names.PARQUET_EXTENSION),
        "found": csv_text.format_bracketed_names(F.col("found")),
        "required": csv_text.format_bracketed_names(F.col("lacking")),
    }
    messages_df = notices.user_messages(
        repaired_df,
        lake.topics,
        "repaired",
        messages.render_template(_MESSAGE_TEMPLATE, values),
        listing.version_id(),
    )
    MessageLog(spark, lake, "repair").publish(messages_df)
    uri = datasets.dataset_uri(spark, lake.curated_folder).alias("uri")
    return repaired_df.select(
        "dataset", F.array_join("found", "|").alias("found_names"), uri
    )
