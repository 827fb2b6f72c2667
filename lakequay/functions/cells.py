"""Represent rows of any schema as ``cells``: an array of (name, value) structs in column order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day, a timestamp such as 2024-02-05 13:45:10.250, and a decimal (point or comma).
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d {_TIME_OF_DAY_PATTERN}\.\d{{3}}\z"
_NUMBER_PATTERN = r"\A *+-?\d++([.,]\d++)? *+\z"


def cell_value(cells: Column, name: str) -> Column:
    """Look up a value by exact column name; return null if the row has no such column."""
    index = F.array_position(cells["name"], name).cast("int") - 1
    return F.get(cells["value"], index)


def serialize_row(cells: Column) -> Column:
    """Serialize the row's non-null values as ``a=1|b=2``, sorted by column name."""
    non_null_cells = F.sort_array(
        F.filter(cells, lambda cell: cell["value"].isNotNull())
    )
    pairs = F.transform(
        non_null_cells, lambda cell: F.concat_ws("=", cell["name"], cell["value"])
    )
    return F.array_join(pairs, "|")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string as UTC; return null if it is malformed."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a :func:`parse_timestamp` result as its original string, in any session time zone."""
    # The extra microsecond prevents the cast from dropping trailing zeros.
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00.000001'")
    utc_timestamp = epoch + F.expr("INTERVAL 1 MILLISECOND") * F.unix_millis(timestamp)
    return utc_timestamp.cast("string").substr(1, 23)


def is_time_of_day(text: Column) -> Column:
    return text.rlike(rf"\A{_TIME_OF_DAY_PATTERN}(\.\d{{3}})?\z")


def is_number(text: Column) -> Column:
    return text.rlike(_NUMBER_PATTERN)


def recorded_number(text: Column) -> Column:
    """Parse a plain decimal number as a double; return null for any other text."""
    return F.when(
        is_number(text), F.replace(text, F.lit(","), F.lit(".")).cast("double")
    )
