"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floor_micros(timestamp: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, unit_micros)


def utc_hour(timestamp: Column) -> Column:
    return F.timestamp_micros(_floor_micros(timestamp, _HOUR_MICROS))


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        (_floor_micros(timestamp, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return micros_between(start, end) / 1e6
