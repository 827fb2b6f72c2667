"""Status message templates, and expressions for rendering and parsing messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class MessageTemplate(NamedTuple):
    """A status message template. ``seq`` is the pipeline step that emits the message."""

    seq: int
    text: str


# Status message templates keyed by code, in pipeline order.
MESSAGE_TEMPLATES = {
    "renamed": MessageTemplate(1, "{name}: renamed to {file}"),
    "landed": MessageTemplate(2, "{file}: stored in the raw zone"),
    "missing_parameter": MessageTemplate(3, "request {request_id}: no path given"),
    "not_found": MessageTemplate(3, "{file}: not found"),
    "empty": MessageTemplate(3, "{file}: no data rows"),
    "invalid": MessageTemplate(3, "{file}: missing columns {missing_columns}"),
    "validated": MessageTemplate(3, "{file}: passed validation"),
    "converted": MessageTemplate(4, "{file}: written to {target}"),
    "converted_overwrite": MessageTemplate(4, "{file}: replaced {target}"),
    "conversion_failed": MessageTemplate(4, "{file}: conversion failed"),
}
FILE_STATUSES = ("empty", "invalid", "validated")
REQUEST_STATUSES = ("missing_parameter", "not_found", *FILE_STATUSES)
CONVERTED_CODES = ("converted", "converted_overwrite")
OUTCOME_CODES = (*CONVERTED_CODES, "conversion_failed")
OTHER_CODE = "other"

_BODY_SEPARATOR = ": "


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill the placeholders in ``template`` from ``values``. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(values[name])
    return F.concat_ws("", *parts)


def message_text(
    code: Column, codes: Sequence[str], values: Mapping[str, Column]
) -> Column:
    """Render the message for ``code``, which must be one of ``codes``."""
    return F.coalesce(
        *(
            F.when(code == key, render_template(MESSAGE_TEMPLATES[key].text, values))
            for key in codes
        )
    )


def message_seq(code: Column) -> Column:
    """Return the pipeline step that emits ``code``, or null for an unknown code."""
    map_entries = ", ".join(
        f"'{key}', {template.seq}" for key, template in MESSAGE_TEMPLATES.items()
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), code)


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8; return null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def message_body(text: Column) -> Column:
    """Return the text after the first ``": "`` separator, or null if there is no separator."""
    separator_pos = F.instr(text, _BODY_SEPARATOR)
    return F.when(
        separator_pos > 0, F.substr(text, separator_pos + len(_BODY_SEPARATOR))
    )


def message_code(body: Column) -> Column:
    """Return the code whose template matches a :func:`message_body`, or ``other`` if none does."""
    matches = []
    for code, template in MESSAGE_TEMPLATES.items():
        prefix, open_brace, _ = template.text.partition(_BODY_SEPARATOR)[2].partition(
            "{"
        )
        matches.append(
            F.when(body.startswith(prefix) if open_brace else body == prefix, code)
        )
    return F.coalesce(*matches, F.lit(OTHER_CODE))


def message_file(text: Column, body: Column, code: Column) -> Column:
    """Extract the raw file name from a message. For a rename, return the new name."""
    rename_prefix = (
        MESSAGE_TEMPLATES["renamed"]
        .text.partition(_BODY_SEPARATOR)[2]
        .partition("{")[0]
    )
    return F.when(
        code == "renamed", F.substr(body, F.lit(len(rename_prefix) + 1))
    ).when(
        ~code.isin(OTHER_CODE, "missing_parameter"),
        F.substring_index(text, _BODY_SEPARATOR, 1),
    )
