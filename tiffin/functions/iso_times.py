"""ISO-8601 timestamp parsing. Spark's casts accept some invalid formats and reject some valid ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    make_date,
    regexp_replace,
    rpad,
    substring_index,
    translate,
    weekday,
    weekofyear,
    when,
)

from tiffin.functions.times import from_instant

_COMMON_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"
# Matches the basic or extended format: a calendar, ordinal or week date; a time with hour, minute, second
# or fractional-second precision; and an optional UTC offset.
_FULL_ISO_PATTERN = (
    r"^\d{4}(-?)(?:\d\d\1\d\d|\d{3}|W\d\d\1[1-7])"
    r"T(?<clock>\d\d(?:(:?)\d\d(?:\3\d\d)?)?)(?:(?<=\d{6}|:\d\d:\d\d)[.,](?<fraction>\d+))?"
    r"(?<offset>Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to UTC, or return null if invalid. Assumes UTC when there is no offset."""
    fast_path = when(text.rlike(_COMMON_ISO_PATTERN), text.try_cast("timestamp_ntz"))
    return fast_path.when(text.rlike(_FULL_ISO_PATTERN), _parse_any_format(text))


def _parse_any_format(text: Column) -> Column:
    date_part = _to_calendar_date(translate(substring_index(text, "T", 1), "-", ""))
    time_digits = rpad(
        translate(regexp_replace(text, _FULL_ISO_PATTERN, "${clock}"), ":", ""), 6, "0"
    )
    time_part = regexp_replace(time_digits, "(..)(..)(..)", "T$1:$2:$3")
    with_offset = regexp_replace(text, r"(T[\d:.,]+)\z", "$1Z")
    suffix = regexp_replace(with_offset, _FULL_ISO_PATTERN, ".${fraction}0${offset}")
    return from_instant(concat(date_part, time_part, suffix).try_cast("timestamp"))


def _to_calendar_date(basic_date: Column) -> Column:
    """Convert 20251201, 2025335 or 2025W491 to "2025-12-01"; null if the week or ordinal day is out of range."""

    def extract_int(start: int, length: int) -> Column:
        return basic_date.substr(start, length).try_cast("int")

    year, week = extract_int(1, 4), extract_int(6, 2)
    # January 4 is always in ISO week 1.
    jan_4 = make_date(year, lit(1), lit(4))
    week_date = date_add(jan_4, 7 * (week - 1) + extract_int(8, 1) - 1 - weekday(jan_4))
    ordinal_date = date_add(jan_4, extract_int(5, 3) - 4)
    return (
        when(
            basic_date.contains("W"),
            when(weekofyear(week_date) == week, week_date).cast("string"),
        )
        .when(
            F.length(basic_date) == 7,
            when(F.year(ordinal_date) == year, ordinal_date).cast("string"),
        )
        .otherwise(regexp_replace(basic_date, "(....)(..)(..)", "$1-$2-$3"))
    )
