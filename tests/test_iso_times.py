from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import product

from pyspark.sql.functions import col, explode, lit, split

from tests.support import tuples
from tiffin.functions.iso_times import parse_iso_time


def parse_with_spark(spark, texts) -> dict[str, datetime | None]:
    df = spark.range(1).select(explode(split(lit(";".join(texts)), ";")).alias("text"))
    return dict(tuples(df.select("text", parse_iso_time(col("text")).alias("time"))))


def parse_with_python(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def test_calendar_and_week_dates_match_python_parser_at_any_precision(spark):
    week_dates = [
        f"{year}-W{week:02}-{day}"
        for year, week, day in product((2020, 2021, 2025), (0, 1, 53, 54), (1, 7))
    ]
    dates = [
        "2025-03-09",
        "20240229",
        "2025-02-29",
        "20251301",
        "2025W491",
        "2025-W49-8",
        *week_dates,
    ]
    times = [
        "02",
        "02:30",
        "0230",
        "02:30:15",
        "023015",
        "023015.25",
        "23:59:59,1234567",
        "25",
        "12:60",
    ]
    offsets = ["", "Z", "+02", "-0130", "+05:45"]
    texts = [
        f"{date}T{time}{offset}"
        for date, time, offset in product(dates, times, offsets)
    ]
    assert parse_with_spark(spark, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_ordinal_dates_parse_only_when_day_of_year_is_in_range(spark):
    expected = {}
    for year, separator, day in product(
        (2024, 2025), ("-", ""), (0, 1, 60, 365, 366, 367, 999)
    ):
        timestamp = datetime(year, 1, 1, 12, 30) + timedelta(days=day - 1)
        expected[f"{year}{separator}{day:03}T12:30"] = (
            timestamp if timestamp.year == year else None
        )
    assert parse_with_spark(spark, expected) == expected


def test_malformed_timestamps_parse_to_null(spark):
    texts = [
        "",
        "2025-12-01",
        "2025-12-01T",
        "2025-1201T12",
        "2025-12T12",
        "2025-W49T12",
        "2025-12-01 12:00:00",
    ]
    texts += [
        f"2025-12-01T{time}"
        for time in (
            "1",
            "12:",
            "12:0000",
            "1200:00",
            "12:00:00.",
            "12:00:00+25",
            "12 ",
        )
    ]
    assert parse_with_spark(spark, texts) == dict.fromkeys(texts)
