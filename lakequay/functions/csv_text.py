"""Column expressions for parsing CSV lines, fields and headers.

Spark's CSV source applies one header to all input files, and ``from_csv`` needs one schema for all
rows. Each upload has its own header, so this module treats headers as data and rows as arrays of
fields. Parsing follows the rules of Spark's CSV source with ``header=True``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Fields never span lines, so a line feed is a safe placeholder for a separator inside a field.
INNER_SEPARATOR = "\n"

# The text between quotes. Possessive quantifiers avoid stack growth and backtracking on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"\\]++|\\.?)*+'
# A quoted field, possibly unterminated. A field with text after its closing quote is left as is.
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})(?:"[\x00-\x20]*)?\z'
_ESCAPED_CHAR_PATTERN = r'\\(["\\])'


def _sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def is_filled(line: Column) -> Column:
    """Whether the line is non-blank, i.e. has a character above U+0020.

    The first character usually qualifies, so it is checked before the regex.
    """
    return (line >= "!") | line.rlike(r"[^\x00-\x20]")


def strip_line_ending(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def split_lines(text: Column) -> Column:
    """Split text into lines. Lines ending in CRLF keep the trailing carriage return."""
    normalized = F.regexp_replace(text, r"\r(?!\n)", "\n")
    return F.split(F.regexp_replace(normalized, r"\n\z", ""), "\n")


def split_non_blank_lines(text: Column) -> Column:
    """Split text on line feeds and drop blank lines."""
    return F.filter(F.split(text, "\n"), is_filled)


def _split_quoted_fields_sql(line: str, separator: str) -> str:
    """Build SQL that splits a line into fields, handling arbitrary quoting."""
    sep_pattern = re.escape(separator)
    field_pattern = (
        rf'(?s){sep_pattern}((?:"{_QUOTED_TEXT_PATTERN}"?)?[^{sep_pattern}]*+)'
    )
    quoted = _sql_literal(_QUOTED_FIELD_PATTERN)
    escaped = _sql_literal(_ESCAPED_CHAR_PATTERN)
    return f"""
        transform(
            regexp_extract_all({_sql_literal(separator)} || {line}, {_sql_literal(field_pattern)}),
            written -> CASE WHEN startswith(written, '"') AND written RLIKE {quoted}
                THEN regexp_replace(regexp_extract(written, {quoted}), {escaped}, '$1')
                ELSE written
            END
        )"""


def _branch_on_quoting_sql(
    line: str, separator: str, fast_path: Callable[[str], str], fallback: str
) -> str:
    """Build SQL that uses ``fast_path`` if quotes are absent or redundant, else ``fallback``."""
    sep_pattern = re.escape(separator)
    redundant_quotes = rf'\A(?:(?:"[^"\\{sep_pattern}]*+"|[^"{sep_pattern}]*+)(?:{sep_pattern}|\z))*+\z'
    unquoted = f"""replace({line}, '"')"""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN {fast_path(line)}
             WHEN {line} RLIKE {_sql_literal(redundant_quotes)} THEN {fast_path(unquoted)}
             ELSE {fallback}
        END"""


def _field_strings_sql(line: str, separator: str) -> str:
    sep_literal = _sql_literal(re.escape(separator))
    fallback = _split_quoted_fields_sql(line, separator)
    return _branch_on_quoting_sql(
        line, separator, lambda unquoted: f"split({unquoted}, {sep_literal})", fallback
    )


def _unquote_line_sql(line: str, separator: str) -> str:
    sep_literal = _sql_literal(separator)
    mask_separators = f"text -> replace(text, {sep_literal}, '{INNER_SEPARATOR}')"
    fallback = f"array_join(transform({_split_quoted_fields_sql(line, separator)}, {mask_separators}), {sep_literal})"
    return _branch_on_quoting_sql(line, separator, lambda unquoted: unquoted, fallback)


def _fields_sql(line: str, separator: str) -> str:
    return f"transform({_field_strings_sql(line, separator)}, text -> CASE WHEN text <> '' THEN text END)"


def split_fields(line: str, separator: str) -> Column:
    """Split the column ``line`` into unquoted, untrimmed fields. Empty fields become null."""
    return F.expr(_fields_sql(line, separator))


def split_field_strings(line: str, separator: str) -> Column:
    """Like :func:`split_fields`, but keep empty fields as empty strings, at half the cost."""
    return F.expr(_field_strings_sql(line, separator))


def field_value(text: Column) -> Column:
    """Return a field from :func:`split_field_strings`, or null if it is empty."""
    return F.when(text != "", text)


def unquote_line(line: str, separator: str) -> Column:
    """Unquote the column ``line``, masking embedded separators so the rest all delimit fields."""
    return F.expr(_unquote_line_sql(line, separator))


def unquote_lines(lines: str, separator: str) -> Column:
    """Apply :func:`unquote_line` to each element of the array column ``lines``."""
    return F.expr(f"transform({lines}, line -> {_unquote_line_sql('line', separator)})")


def field_count(unquoted_line: Column, separator: str) -> Column:
    return (
        F.length(unquoted_line)
        - F.length(F.replace(unquoted_line, F.lit(separator)))
        + 1
    )


def _lowercase_names_sql(names: str) -> str:
    """Build SQL that lowercases all names in one call, relying on names having no line feeds."""
    return rf"split(lower(array_join({names}, '\n', '')), '\n')"


def column_names(header: str, separator: str) -> Column:
    """Parse column names from the column ``header``; return an empty array if it is null.

    An empty name becomes ``_c<index>``, and duplicate names (case-insensitive) get their index
    appended.
    """
    return column_names_from_fields(_fields_sql(header, separator))


def column_names_from_fields(fields: str) -> Column:
    """Like :func:`column_names`, for a header already split into the array column ``fields``."""
    # Each single-element transform binds a value so it is computed once rather than per column.
    return F.expr(f"""
        coalesce(transform(array({fields}), named ->
            transform(array({_lowercase_names_sql("named")}), lowered ->
                transform(array(size(array_distinct(lowered)) < size(lowered)), has_repeats ->
                    transform(named, (name, number) -> CASE
                        WHEN name IS NULL THEN '_c' || number
                        WHEN has_repeats
                         AND size(array_remove(lowered, lowered[number])) < size(lowered) - 1
                            THEN name || number
                        ELSE name
                    END)
                )[0]
            )[0]
        )[0], array())""")


def duplicate_names(names: str) -> Column:
    """Return the case-insensitive duplicates in the array column ``names``, lowercased."""
    return F.expr(f"""
        transform(array(sort_array({_lowercase_names_sql(names)})), ordered ->
            filter(ordered, (name, place) -> name = get(ordered, place + 1))
        )[0]""")


def is_writable(names: str) -> Column:
    """Whether ``names`` are valid Parquet columns: at least one, none empty and no duplicates."""
    distinct_names = f"array_except({_lowercase_names_sql(names)}, array(''))"
    return F.expr(f"size({distinct_names}) = greatest(size({names}), 1)")


def missing_names(columns: Column, required: Sequence[str]) -> Column:
    """Return the required names missing from ``columns`` (exact match), in ``required`` order."""
    return F.array_except(F.lit(list(required)).cast("array<string>"), columns)


def format_bracketed_names(names: Column) -> Column:
    """Format names as ``<a>, <b>``; return null if there are none."""
    formatted = F.concat(F.lit("<"), F.array_join(names, ">, <"), F.lit(">"))
    return F.when(F.size(names) > 0, formatted)
