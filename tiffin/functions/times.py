"""Arithmetic on TIMESTAMP_NTZ columns, which represent UTC throughout the warehouse.

Several built-ins, such as ``date_trunc`` and ``timestampdiff``, convert through the session time zone and
shift timestamps that fall into a daylight-saving gap. These expressions give the same result in every time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_lit(value: datetime | date) -> Column:
    """Create a TIMESTAMP_NTZ literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_lit(value: timedelta) -> Column:
    """Create an interval literal."""
    return expr(f"INTERVAL {value // MICROSECOND} MICROSECONDS")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``timestamp``."""
    micros = epoch_micros(timestamp)
    width_micros = lit(width // MICROSECOND)
    return call_function("div", micros - pmod(micros, width_micros), width_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function(
        "div", _to_column(end) - _to_column(start), interval_lit(MICROSECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(timestamp_lit(EPOCH), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_lit(EPOCH) + interval_lit(MICROSECOND) * _to_column(micros)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return from_epoch_micros(unix_micros(instant))


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def hour_start(timestamp: Column | str) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + interval_lit(HOUR) * hour(
        timestamp
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week, as a date."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    return trunc(day_of(timestamp), "month")
