"""Executor-side helpers that read a byte range of a CSV file in line-aligned blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa

from lakequay.sources.storage import open_file

_PEEK_BYTES = 8192
_UTF8_BOM = b"\xef\xbb\xbf"
_LINE_END = re.compile(rb"[\r\n]")
_LINE_FEED = re.compile(rb"\n")
_NON_BLANK_BYTE = re.compile(rb"[^\x00-\x20]")
_HEADER_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?(?:[\x00-\x20]*[\r\n])?([^\r\n]*)")

# A block's line mask keeps line feeds, drops blank bytes and replaces every other byte with x.
_BLANK_BYTES = bytes(range(0x21)).replace(b"\n", b"")
_LINE_MASK_TABLE = b"".join(b"\n" if byte in b"\n" else b"x" for byte in range(256))


def read_header(stream: pa.NativeFile) -> tuple[str | None, int]:
    """Return the first non-blank line and its end offset."""
    length = _PEEK_BYTES
    while (match := _HEADER_PATTERN.match(stream.read_at(length, 0))).end() == length:
        length *= 4
    header = (
        match[1].decode(errors="replace") if _NON_BLANK_BYTE.search(match[1]) else None
    )
    return header, match.end()


def _find_byte(stream: pa.NativeFile, pattern: re.Pattern[bytes], offset: int) -> int:
    """Return the offset of the first match at or after ``offset``, or of EOF if there is none."""
    while offset < stream.size() and (chunk := stream.read_at(_PEEK_BYTES, offset)):
        if match := pattern.search(chunk):
            return offset + match.start()
        offset += len(chunk)
    return offset


def _require_size(uri: str, stream: pa.NativeFile, expected_size: int) -> None:
    if stream.size() != expected_size:
        raise OSError(f"{uri} has changed since it was listed")


def peek(uri: str) -> Iterator[tuple]:
    """Yield the header and whether the file has any data rows."""
    with open_file(uri) as stream:
        header, header_end = read_header(stream)
        yield header, _find_byte(stream, _NON_BLANK_BYTE, header_end) < stream.size()


def fetch_rows(
    block_bytes: int, uri: str, size: int, start: int, stop: int
) -> Iterator[tuple]:
    """Yield the block index, file header and data lines for each block.

    Every line is preceded by a line feed, regardless of the file's line endings.
    """
    with open_file(uri) as stream:
        _require_size(uri, stream, size)
        header, header_end = read_header(stream)
        bounds = [start, *range(start + block_bytes, stop, block_bytes), stop]
        line_ends = (
            _find_byte(stream, _LINE_END, pos) if pos > header_end else header_end
            for pos in bounds
        )
        for block_index, (begin, end) in enumerate(
            pairwise(line_ends), start // block_bytes
        ):
            yield block_index, header, stream.read_at(end - begin, begin).replace(
                b"\r", b"\n"
            )


def count_rows(
    block_bytes: int, uri: str, size: int, start: int, stop: int
) -> Iterator[tuple]:
    """Like :func:`fetch_rows`, but yield the non-blank line count instead of the lines."""
    for block_index, header, content in fetch_rows(block_bytes, uri, size, start, stop):
        yield block_index, header, content.translate(
            _LINE_MASK_TABLE, _BLANK_BYTES
        ).count(b"\nx")


class LineCounter:
    """Count non-blank lines across consecutive blocks that need not be line-aligned.

    A line is counted in the block with its first non-blank byte, so per-part counts can be summed.
    """

    def __init__(self, stream: pa.NativeFile, start: int):
        self.count = 0
        self._text_start = (
            len(_UTF8_BOM) if stream.read_at(len(_UTF8_BOM), 0) == _UTF8_BOM else 0
        )
        self._last = b""
        while not self._last and start > self._text_start:
            stop = start
            start = max(start - _PEEK_BYTES, self._text_start)
            self._last = self._outline(stream.read_at(stop - start, start))[-1:]
        self._last = self._last or b"\n"

    @staticmethod
    def _outline(block: bytes) -> bytes:
        return block.replace(b"\r", b"\n").translate(_LINE_MASK_TABLE, _BLANK_BYTES)

    def add(self, offset: int, block: bytes) -> None:
        line_mask = self._last + self._outline(
            block[max(self._text_start - offset, 0) :]
        )
        self.count, self._last = self.count + line_mask.count(b"\nx"), line_mask[-1:]


def fetch_lines(
    block_bytes: int, uri: str, size: int, start: int, stop: int
) -> Iterator[tuple]:
    """Yield the offset of each block's first line and all its lines, including line endings."""
    with open_file(uri) as stream:
        _require_size(uri, stream, size)
        bounds = [*range(start, stop, block_bytes), stop]
        line_starts = (
            _find_byte(stream, _LINE_FEED, pos - 1) + 1 if pos else 0 for pos in bounds
        )
        for begin, end in pairwise(line_starts):
            if begin < end:
                yield begin, stream.read_at(end - begin, begin)
