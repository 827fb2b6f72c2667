"""Character-by-character reference implementations for testing the Spark parsing and naming rules."""

from __future__ import annotations

from itertools import groupby


def clean_stem(stem: str) -> str:
    runs = ((character, len(list(run))) for character, run in groupby(stem.strip()))
    return "".join("_" * ((n + 1) // 2) if c == " " else c * n for c, n in runs)


def non_blank_lines(content: bytes) -> list[str]:
    text = content.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}")
    lines = text.replace("\r", "\n").split("\n")
    return [line for line in lines if any(character > " " for character in line)]


def _parse_quoted_field(line: str, start: int) -> tuple[str, int]:
    """Return the unescaped text of the quoted field at ``start`` and its exclusive end offset."""
    text, pos = "", start + 1
    while pos < len(line) and line[pos] != '"':
        if line[pos : pos + 2] in ('\\"', "\\\\"):
            pos += 1
        text += line[pos]
        pos += 1
    return text, min(pos + 1, len(line))


def fields(line: str, separator: str = ";") -> list[str | None]:
    values, start = [], 0
    while start <= len(line):
        text, quote_end = (
            _parse_quoted_field(line, start)
            if line.startswith('"', start)
            else (None, start)
        )
        end = (line + separator).index(separator, quote_end)
        if text is None or any(character > " " for character in line[quote_end:end]):
            text = line[start:end]
        values.append(text or None)
        start = end + 1
    return values


def column_names(header: str) -> list[str]:
    names = fields(header)
    lowercase_names = [name.lower() for name in names if name]
    return [
        (
            f"_c{n}"
            if not name
            else f"{name}{n}" if lowercase_names.count(name.lower()) > 1 else name
        )
        for n, name in enumerate(names)
    ]
