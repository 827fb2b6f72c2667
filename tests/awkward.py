"""A small snapshot of edge cases. All names, contents and messages are synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakequay.sources.snapshot import SCHEMAS
from tests.files import HEADER, timestamp_at

BOM = "\N{BYTE ORDER MARK}"

# Fits within the file name length limit with ".csv", but not with ".parquet".
LONG_NAME = "п" * 125

CONTENTS = {
    "plain": [HEADER, "1;2", "1;2", "3;12,5"],
    "shuffled": [HEADER, "3;12,5", "1;2", "1;2"],
    "zero": [],
    "blank": ["", " \t", "\r"],
    "header_only": ["", HEADER, "  "],
    "mark_only": [BOM],
    "marked": [f"{BOM}{HEADER}\r", "007; 5 \r", "\r", ";\r", f"{HEADER}\r"],
    "mark_then_header": [f"{BOM} ", HEADER, BOM, "1;2"],
    "three_marks": [BOM, f"{BOM} ", f"{BOM}  ", HEADER],
    "late_mark": ["", f"{BOM}{HEADER}", "1;2"],
    "two_marks": [f"{BOM}{BOM}{HEADER}", "1;2"],
    "ragged": ["Note (x);Vпр;Time", "a", "a;b;c;d", ";;;x", '"";"";""', "a;b;c;"],
    "quoted": [
        '"Time";"Vпр";"a;b"',
        '"x;y";"x""y";"a\\"b"',
        '1;3" pipe;"open;end',
        '"a;b"c;d',
    ],
    "line_like": [f"{HEADER};n", '1;"a\u2028b\x85";c\x0bd', "1;\0;x" + "é" * 30_000],
    "repeated": ["Time;time;Vпр;", "1;2;3;4"],
    "renumbered": [f"{HEADER};_c3;", "1;2;3;4"],
    "clash": [f"{HEADER};a b;A_b;()", "1;2;3;4;5"],
    "odd_names": [f"{HEADER};a.b;`c`;k=v;x|y;dataset;ü\t", "1;2;3;4;5;6;7;8"],
    "commas": ['Time,"Vпр",a;b', '1,"2,5",3', "\t\t"],
    "tabs": ["Time\tVпр\tx,y", "1\t\t3", "\t\t", '"a\tb"\t2'],
    "commas_clash": ["Time,Vпр,a b,a_b", "1,2,3,4"],
    "misspelt": ['TIME;" Vпр ()";(vпр)', "1;2;3"],
    "repairable": ["H (m);(v ПР);;TIME;x;X", "1;2;3;4", "", "H (m);(v ПР)", ";"],
    "repaired_clash": ["time;Vпр;a b;a_b", "1;2"],
    "look_alike": ["Time;Vnp", "1;2"],
    "code_page": ["Time;V\ufffd\ufffd", "1;2"],
    "spliced": [
        "Vпр;Time",
        *(
            f"1;2024-02-{day} 00:00:00.{ms}"
            for day in (28, 30, 29, 27)
            for ms in (125, 125, 250)
        ),
        "1",
        '1;"2024-03-10 02:30:00.000"',
    ],
}

_UPLOADS = [
    *((f"{name}.csv", name) for name in CONTENTS),
    *(
        ("a b.csv", name)
        for name in ("plain", "plain", "shuffled", "ragged", "zero", "zero")
    ),
    ("a  b.csv", "odd_names"),
    ("a_b.csv", "clash"),
    ("A_b.csv", "plain"),
    (" _hidden.csv", "plain"),
    (" .dot.csv", "plain"),
    ("  .csv", "plain"),
    ("\x1f\xa0x   y\t.v2\x85.csv", "marked"),
    ("50%20 #1 [a]{b,c}+?=*\\:.csv", "quoted"),
    ("007.csv", "plain"),
    ("%~x.csv", "plain"),
    (f"{LONG_NAME}.csv", "plain"),
    ("old.csv", "look_alike"),
    ("leftover.csv", "look_alike"),
    ("stored.csv", "plain"),
    ("apart.csv", "plain"),
    ("mixed.csv", "plain"),
    ("🛩.csv", "plain"),
    ("～.csv", "plain"),
    *(
        (path, "plain")
        for path in ("sub/a.csv", "sub", ".csv", "_a.csv", "a.CSV", "a.csv ", "a")
    ),
]
_RAW_FILES = [
    *((f"{name}.csv", name) for name in CONTENTS),
    *(
        (name, "plain")
        for name in ("_hidden.csv", ".csv", "007.csv", "a_b.csv", "x..csv")
    ),
    ("50%20_#1_[a]{b,c}+?=*\\:.csv", "quoted"),
    ("_commas.csv", "commas"),
    (f"{LONG_NAME}.csv", "repairable"),
]
_MESSAGE_TEMPLATES = [
    "x y.csv: renamed to {}",
    "{}: stored in the raw zone",
    "{}: stored in the raw zone",
    "{}: passed validation",
    "{}: passed validation",
    "{}: written to a.parquet",
    "{}: replaced ",
    "{}: conversion failed",
    "{}: not found",
    "{}: no data rows",
    "{}: missing columns <Time>",
    "request 7: no path given",
    "{}: Passed validation",
    "{}: x: not found",
    "{}: not found\n",
    "",
]
_CELLS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _build_file_tables() -> dict[str, list[tuple]]:
    inbox = [
        (n, path, timestamp_at(n % 3), timestamp_at(60 - n % 4 * 20))
        for n, (path, _) in enumerate(_UPLOADS)
    ]
    raw = [
        (f"/lake/raw/{name}", 1000 + n, timestamp_at())
        for n, (name, _) in enumerate(_RAW_FILES)
    ]
    indexed_files = [*enumerate(_UPLOADS), *enumerate(_RAW_FILES, 1000)]
    lines = [
        (file_id, line_index * (1 + file_id % 3 * 9000) - 2, line)
        for file_id, (_, content_key) in indexed_files
        for line_index, line in enumerate(CONTENTS[content_key])
    ]
    inbox[-1] = (*inbox[-1][:3], timestamp_at(40, hours=72))
    raw[0] = (raw[0][0], inbox[0][0], timestamp_at())
    return {"inbox_files": inbox, "raw_files": raw, "file_lines": lines[::-1]}


def _build_curated_rows() -> list[tuple]:
    readings = [
        ("2024-02-29 23:59:59.999", " -1,5 "),
        ("2024-03-10 02:30:00.000", "007"),
        ("0001-01-01 00:00:00.000", "1e3"),
        ("1582-10-10 00:00:00.000", "\t1"),
        ("2023-02-29 00:00:00.000", "1."),
        ("0000-01-01 00:00:00.000", "NaN"),
        ("2024-01-01 24:00:00.000", "١"),
        ("2024-01-01 00:00:60.000", "1\n"),
        ("2024-01-01 00:00:00", ""),
        (None, None),
        ("1", "2"),
        *[("3", "12,5")] * 3,
    ]
    slow_row = [("Time", "1"), ("Vпр", "2")]
    fast_row = [("Time", "3"), ("Vпр", "12,5")]
    edge_case_names = [
        "007",
        "_hidden",
        "",
        "a/b",
        "..",
        "%~x",
        "a+b %20#[c]:",
        "plain.parquet",
    ]
    edge_case_names += [LONG_NAME, LONG_NAME * 9]
    integers = ["+1", " -007 ", "9" * 18, "1e999", "x"]
    doubles = ["1,2E+02", "3e5", "9" * 19, ".5", None]
    timestamps = [*(time for time, _ in readings[1:5]), " 9999-12-31 23:59:59.999 "]
    return [
        *(
            ("typed", list(zip(["n", "N (x)", "t"], row)))
            for row in zip(integers, doubles, timestamps)
        ),
        *(
            ("stored", [("Vпр", speed), ("Time", time), ("Ny", None)])
            for time, speed in readings
        ),
        *(
            (name, [("TIME", name), ("note", ""), ("a.b", None)])
            for name in edge_case_names
        ),
        *[("apart", [("x", None)])] * 2,
        ("a_b", [("time", "1"), ("Vпр", "2"), ("NY", "🛩")]),
        *(("plain", row) for row in (slow_row, fast_row, fast_row)),
        *(("shuffled", row) for row in (slow_row, fast_row, slow_row)),
        ("mixed", [("Time", "1"), ("Vпр", "2")]),
        ("mixed", [("Vпр", "12,5"), ("Note", "n"), ("Time", "3")]),
    ]


def _build_log_tables(raw_paths: list[str]) -> dict[str, list[tuple]]:
    choice = random.Random(5).choice
    timestamps = [
        timestamp_at(m, microseconds=us)
        for m in (0, 1, 2, 15, 30, 31, 90)
        for us in (0, 1, 999)
    ]
    invalid_paths = [
        None,
        "",
        "/lake/raw/",
        "/lake/raw/..",
        "plain.csv",
        "/lake/raw//plain.csv",
    ]
    invalid_paths += [
        "/lake/raw/../raw/plain.csv",
        "/lake/raw/_versions",
        f"/lake/raw/{'x' * 300}",
        "a\0",
    ]
    sources = [*raw_paths, *invalid_paths, *[raw_paths[0]] * 12]
    targets = [None, "", "/", "a", "/a", "/a/b.parquet", "a/b.parquet", "/a//b.parquet"]
    targets += [
        "/a/b.parquet/c.parquet",
        "/../b.parquet",
        "/a/_b.parquet",
        f"/{'я' * 200}.parquet",
    ]
    flags = [None, "", "True", "TRUE", "true\n", "False"]
    values = [
        text.format(name).encode()
        for text in _MESSAGE_TEMPLATES
        for name in ("plain.csv", "я.csv", "")
    ]
    values += [None, b"\xff: not found", b"\xed\xa0\x80", b"\xc0\xaf"]
    records = [
        (choice(["user", "user", "admin", "User"]), n % 3, n // 3) for n in range(200)
    ]
    logs = {
        "validation_requests": [
            (n, choice(timestamps), path) for n, path in enumerate(sources * 2)
        ],
        "conversion_requests": [
            (
                n,
                choice(timestamps),
                path,
                *map(choice, (targets, [None, "s"], [None, "t"], flags)),
            )
            for n, path in enumerate(sources * 2)
        ],
        "topic_messages": [
            (*record, choice(timestamps), None, choice(values)) for record in records
        ],
        "delivery_log": [
            (
                *choice([*records, ("user", 9, 9)]),
                choice(timestamps),
                choice([200, 200, 500, None]),
            )
            for _ in range(200)
        ],
        "inbox_polls": [
            (
                choice(timestamps),
                choice(_UPLOADS[-12:])[0],
                choice([None, timestamp_at(), timestamp_at(1)]),
                choice([None, 0, 5]),
            )
            for _ in range(90)
        ],
    }
    latency_cases = [
        (timestamp_at(), "on time.csv: passed validation"),
        (timestamp_at(15), "on time.csv: replaced a.parquet"),
        (timestamp_at(), "late.csv: passed validation"),
        (timestamp_at(15, microseconds=1), "late.csv: replaced a.parquet"),
        (timestamp_at(), "failed.csv: passed validation"),
        (timestamp_at(), "failed.csv: conversion failed"),
    ]
    logs["topic_messages"] += [
        ("user", 5, 2 * n, sent_at, None, text.encode())
        for n, (sent_at, text) in enumerate(latency_cases)
    ]
    return {name: rows + rows[::7] for name, rows in logs.items()}


def build_tables() -> dict[str, list[tuple]]:
    file_tables = _build_file_tables()
    entries = [
        ("plain.parquet", "DIRECTORY", timestamp_at()),
        ("plain", "FILE", timestamp_at()),
        ("marked.parquet", "FILE", timestamp_at(microseconds=-1)),
        ("ragged.parquet", "DIRECTORY", timestamp_at(1)),
        ("quoted.parquet.tmp", "DIRECTORY", timestamp_at()),
        ("007.PARQUET", "DIRECTORY", timestamp_at()),
        ("old.parquet", "DIRECTORY", timestamp_at()),
        ("leftover.txt", "FILE", timestamp_at()),
        (".parquet", "FILE", timestamp_at()),
    ]
    return {
        **file_tables,
        **_build_log_tables([path for path, _, _ in file_tables["raw_files"]]),
        "target_entries": [(name, kind, 0, time) for name, kind, time in entries],
        "curated_rows": _build_curated_rows(),
    }


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    if name == "curated_rows":
        schema = pa.schema([("dataset", pa.string()), ("cells", _CELLS_TYPE)])
    else:
        columns = (column.split() for column in SCHEMAS[name].split(","))
        schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_snapshot(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)
