"""Tests for parsing CSV text and reading CSV files. The malformed inputs are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lakequay import CsvRules
from lakequay.functions import csv_text
from lakequay.operators.profile import profile_lines
from lakequay.plans.conversion import csv_to_parquet
from lakequay.sources import csv_files
from lakequay.sources.listing import list_csv_files
from tests import awkward, by_hand
from tests.files import HEADER, read_dataset, write_file, make_recording_csv, rows


def generate_all_strings(alphabet: list[str], max_length: int) -> list[tuple[str]]:
    lengths = range(1, max_length + 1)
    return [
        ("".join(parts),)
        for length in lengths
        for parts in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("separator", [";", "\t", "|", "'"])
def test_split_fields_matches_reference_for_all_short_lines(spark, separator):
    lines = spark.createDataFrame(
        generate_all_strings(["a", separator, '"', "\\", " "], 6), "line string"
    )
    parsed_cols = csv_text.split_fields("line", separator), csv_text.unquote_line(
        "line", separator
    )
    for line, fields, unquoted in lines.select("line", *parsed_cols).collect():
        assert fields == by_hand.fields(line, separator), line
        parts = unquoted.split(separator)
        assert fields == [
            part.replace(csv_text.INNER_SEPARATOR, separator) or None for part in parts
        ]


def test_column_names_match_reference_for_all_short_headers(spark):
    headers = spark.createDataFrame(
        generate_all_strings([";", "я", "Я", "Σ", "_c1", '"'], 5), "header string"
    )
    parsed_df = headers.withColumn("names", csv_text.column_names("header", ";"))
    for header, names, writable in parsed_df.select(
        "*", csv_text.is_writable("names")
    ).collect():
        assert names == by_hand.column_names(header), header
        assert writable == (len({name.lower() for name in names}) == len(names)), header


def test_long_quoted_field_is_preserved(spark):
    lines = spark.createDataFrame([('1;"' + 'a;\\"' * 200_000 + '"',)], "line string")
    assert lines.select(csv_text.split_fields("line", ";")).first()[0] == [
        "1",
        'a;"' * 200_000,
    ]


def test_invalid_separator_is_rejected():
    with pytest.raises(ValueError, match="separator"):
        CsvRules(separator='"')


def test_conversion_matches_spark_csv_reader_per_file(spark, tmp_path):
    contents = [
        f"{HEADER}\n",
        f"\n\n{HEADER}\n\n  \n\t\n1;2\n;\n",
        f"\N{BYTE ORDER MARK}{HEADER}\r\n007; 12,5 \r\n",
        f"{HEADER}\r1;2\r3;4",
        f"Vпр;Time\n1\n2;3;4\n{HEADER}\nVпр;Time\n#1;2\n",
        f'{HEADER}\n1;"a\nb"\n',
        '"Time";"Vпр"\n"a;b";""\n"x""y";3" pipe\n"say \\"hi\\"";"c:\\\\d"\n"a" ;"a;b"c\n',
        "Time;time;Vпр;\n1;2;3;4\n",
        "Time,Vпр\n1,2\n",
        make_recording_csv(1).encode("cp1251"),
    ]
    sources = [
        write_file(tmp_path / "in", f"{n}.csv", content)
        for n, content in enumerate(contents)
    ]
    csv_to_parquet(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for source in sources:
        expected = (
            spark.read.csv(str(source), header=True, sep=";").toArrow().to_pydict()
        )
        converted = read_dataset(tmp_path / "out" / f"{source.stem}.parquet")
        assert list(converted.items()) == list(expected.items()), source.read_bytes()


@pytest.fixture(scope="module")
def scrambled(tmp_path_factory):
    """Return a directory of fuzzed CSV files and the expected non-blank lines of each file."""
    rng = random.Random(3)
    fragments = [b"\n", b"\n", b"\r\n", b"\r", b" ", b";", b"a"]
    fragments += ["я".encode(), b"\xff", b"\xef\xbb\xbf"]
    contents = {f"{n}.csv": b"".join(rng.choices(fragments, k=n)) for n in range(60)}
    contents["_long:header.csv"] = b" \n" * 9000 + b"h;" * 9000 + b"\n1\n2"
    contents[".long row.csv"] = b"h\n1\n" + b"x" * 20_000 + b"\n3\n"
    folder = tmp_path_factory.mktemp("scrambled")
    for name, content in contents.items():
        write_file(folder, name, content)
    return str(folder), {
        name: by_hand.non_blank_lines(content) for name, content in contents.items()
    }


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_rows_and_profiles_are_independent_of_block_boundaries(
    spark, scrambled, block_bytes
):
    folder, lines_by_file = scrambled
    files = list_csv_files(spark, folder).filter(F.col("byte_count") < block_bytes * 20)
    lines_by_file = {name: lines_by_file[name] for (name,) in rows(files, "name")}
    profiles = csv_files.profile_files(files, block_bytes)
    assert rows(profiles, "name", "header", "row_count") == [
        (name, lines[0] if lines else None, len(lines[1:]))
        for name, lines in lines_by_file.items()
    ]
    rows_df = csv_files.read_rows(files, ";", block_bytes=block_bytes)
    assert [
        tuple(row)
        for row in rows_df.select("name", "row_no", "fields").sort(1, 2).collect()
    ] == [
        (name, row_no, by_hand.fields(line)[: len(by_hand.fields(lines[0]))])
        for name, lines in lines_by_file.items()
        for row_no, line in enumerate(lines[1:], 1)
    ]


def test_peek_files_matches_full_read(spark, scrambled):
    folder, lines_by_file = scrambled
    previews = csv_files.peek_files(list_csv_files(spark, folder))
    assert rows(previews, "name", "header", "has_rows") == [
        (name, lines[0] if lines else None, len(lines) > 1)
        for name, lines in sorted(lines_by_file.items())
    ]


@pytest.mark.parametrize("block_bytes", [5, 4096])
def test_lines_round_trip(spark, tmp_path, block_bytes):
    for name, lines in awkward.CONTENTS.items():
        write_file(tmp_path, f"{name}.csv", "".join(f"{line}\n" for line in lines))
    write_file(tmp_path, "unended.csv", "a\rb\r\n\nc")
    expected = {**awkward.CONTENTS, "unended": ["a", "b\r", "", "c"]}
    lines_df = csv_files.read_lines(list_csv_files(spark, str(tmp_path)), block_bytes)
    actual = rows(lines_df, "name", "line_no", "line")
    assert len({row[:2] for row in actual}) == len(actual)
    for stem, lines in expected.items():
        assert [
            line for name, _, line in actual if name == f"{stem}.csv"
        ] == lines, stem


def test_profile_lines_matches_raw_file_contents(spark):
    contents = list(awkward.CONTENTS.values())
    lines = [
        (n, 5 * i, line)
        for n, file_lines in enumerate(contents)
        for i, line in enumerate(file_lines)
    ]
    profiles = profile_lines(
        spark.range(len(contents)).toDF("file_id"),
        spark.createDataFrame(lines, "file_id long, line_no long, line string"),
    )
    for file_id, *profile in rows(
        profiles, "file_id", "header", "row_count", "byte_count"
    ):
        content = "".join(f"{line}\n" for line in contents[file_id]).encode()
        header, *data_rows = by_hand.non_blank_lines(content) or [None]
        assert profile == [header, len(data_rows), len(content)]


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    files = list_csv_files(
        spark, str(write_file(tmp_path, "big.csv", make_recording_csv(*range(20_000))))
    )
    blocks = csv_files.read_blocks(files, block_bytes=1000)
    partition_counts = blocks.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("lines")).alias("rows")
    )
    counts = [count for (count,) in rows(partition_counts, "rows")]
    assert sum(counts) == 20_000
    assert max(counts) < 20_000 / 6


def test_read_fails_if_file_changes_after_listing(spark, tmp_path):
    files = list_csv_files(
        spark, str(write_file(tmp_path, "a.csv", make_recording_csv(1)))
    )
    write_file(tmp_path, "a.csv", make_recording_csv(1, 2))
    with pytest.raises(PythonException, match="changed since it was listed"):
        csv_files.profile_files(files).collect()
