from __future__ import annotations

import os.path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakequay.functions import locations, names
from tests import by_hand

NAME_LIST_STRATEGY = st.lists(
    st.text("a.B_ ()\t\n\x1c\x85\xa0\u2003\u200bя", max_size=9), min_size=150
)


def apply_column_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(NAME_LIST_STRATEGY)
def test_stem_and_clean_stem_match_python_reference(spark, values):
    assert apply_column_function(spark, names.stem, values) == [
        os.path.splitext(value)[0] for value in values
    ]
    cleaned = apply_column_function(spark, names.clean_stem, values)
    assert cleaned == [by_hand.clean_stem(value) for value in values]
    assert apply_column_function(spark, names.clean_stem, cleaned) == cleaned


def test_file_and_column_names_are_cleaned_by_different_rules(spark):
    values = ["a b", "a  b", "a   b", " a ", "run (1)", "a\tb", "()"]
    expected_stems = ["a_b", "a_b", "a__b", "a", "run_(1)", "a\tb", "()"]
    expected_columns = ["a_b", "a__b", "a___b", "_a_", "run_1", "a\tb", ""]
    assert apply_column_function(spark, names.clean_stem, values) == expected_stems
    assert apply_column_function(spark, names.curated_name, values) == expected_columns


def test_only_visible_top_level_csv_files_are_pending(spark):
    pending = ["a.csv", " .csv", " _a.csv", "a.txt.csv"]
    ignored = [
        "",
        ".csv",
        ".a.csv",
        "_a.csv",
        "a.CSV",
        "a.csv ",
        "b/a.csv",
        "a.csv.tmp",
    ]
    assert (
        apply_column_function(spark, names.is_pending, pending + ignored)
        == [True] * 4 + [False] * 8
    )


def test_dataset_folder_names_are_visible_and_round_trip(spark):
    plain_names = ["007", "a b", "50%20", "x.", "я+#[1]"]
    edge_case_names = ["", "..", "_a", "a/b", "a%2Fb/", "%~_a", "a\0"]
    folders = apply_column_function(
        spark, locations.dataset_folder, plain_names + edge_case_names
    )
    assert folders[:5] == [f"{name}.parquet" for name in plain_names]
    assert not any(folder[0] in "._" or "/" in folder for folder in folders)
    assert (
        apply_column_function(spark, locations.folder_dataset, folders)
        == plain_names + edge_case_names
    )


def test_long_dataset_names_get_distinct_folders_within_length_limit(spark):
    folders = apply_column_function(
        spark, locations.dataset_folder, ["🛩" * 99 + "a", "🛩" * 99 + "b"]
    )
    assert len(set(folders)) == 2
    assert all(len(folder.encode()) <= names.MAX_NAME_BYTES for folder in folders)


def test_hashed_folder_resolves_only_to_matching_dataset_name(spark):
    name = "п" * 125
    (folder,) = apply_column_function(spark, locations.dataset_folder, [name])
    resolved = apply_column_function(
        spark,
        lambda name_col: locations.folder_dataset(F.lit(folder), name_col),
        [name, "x"],
    )
    assert resolved == [name, folder.removesuffix(".parquet")]


def test_target_locations_do_not_overlap_or_escape_output_folder(spark):
    paths = [
        "/a/b.parquet",
        "a/b.parquet",
        "/a//b.parquet",
        "/a/./b.parquet",
        "/../b.parquet",
    ]
    paths += ["/a/b.parquet/c.parquet", "/a/b.parquet/", "/a", "/", "..", "/b.parquet"]
    targets = apply_column_function(spark, locations.target_location, paths)
    assert targets[0] == "a/b.parquet"
    assert len(set(targets)) == len(paths)
    assert all(
        os.path.normpath(f"/out/{target}") == f"/out/{target}" for target in targets
    )
    assert not any(
        target.startswith(f"{other}/") for target in targets for other in targets
    )
