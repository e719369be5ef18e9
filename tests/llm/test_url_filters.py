"""Tests for URL filtering. All URLs and filter lists are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.llm.corpora import assert_colliding_columns_preserved, with_working_names
from tests.support import assert_same_rows, tuples
from tiffin.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    validity_intervals,
    with_effective_rule,
)


def day(offset: int | None) -> datetime | None:
    return None if offset is None else datetime(2025, 1, 1) + timedelta(days=offset)


def create_entries_df(spark, rows):
    schema = "list_name string, pattern string, action string, listed_at timestamp_ntz"
    return spark.createDataFrame([(*row[:3], day(row[3])) for row in rows], schema)


def create_captures_df(spark, rows):
    return spark.createDataFrame(
        [(url, day(offset)) for url, offset in rows],
        "url string, fetched_at timestamp_ntz",
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("ads", "Bad.example", "block", 1),
        ("ads", "bad.example", "block", 1),
        ("ads", "*.bad.example.", "remove", 3),
        ("ads", "https://bad.example/", " Allow", 5),
        ("ads", "bad.example", "allow", 7),
        ("ads", "bad.example", "block", 7),
        (None, "bad.example/Shop/", "block", 2),
        *[
            ("ads", None, "block", 1),
            ("ads", "", "block", 1),
            ("ads", "a.example", None, 1),
        ],
        *[("ads", "bad.example", "maybe", 2), ("ads", "bad.example", "remove", None)],
    ]
    expected = [
        ("bad.example", "", "ads", "block", day(1), day(3)),
        ("bad.example", "", "ads", "allow", day(5), day(7)),
        ("bad.example", "", "ads", "block", day(7), None),
        ("bad.example", "/Shop", None, "block", day(2), None),
    ]
    assert_same_rows(validity_intervals(create_entries_df(spark, entries)), expected)


def test_drop_blocked_handles_url_variants_boundaries_and_nulls(spark):
    entries = [
        ("l", "bad.example", "block", 1),
        ("l", "bad.example", "remove", 9),
        ("l", "bad.example/ok", "allow", 1),
    ]
    blocked = [
        ("http://bad.example", 1),
        ("HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z", 8),
        ("bad.example/okay", 2),
        ("//bad.example/OK", 2),
        ("http://bad.example\\@good.example/", 2),
        (f"http://{'a.' * 5000}bad.example/{'b/' * 100_000}", 2),
    ]
    allowed = [
        *[
            ("http://bad.example/", 0),
            ("http://bad.example/", 9),
            ("http://bad.example/", None),
        ],
        *[("http://bad.example/ok/x", 2), ("http://m.bad.example//ok?x", 2)],
        *[
            ("http://notbad.example/", 2),
            ("http://bad.example.org/", 2),
            ("http://good.example/?u=//bad.example", 2),
        ],
        *[
            ("http://bad.example@good.example/", 2),
            (None, 2),
            (None, 2),
            ("", 2),
            ("::", 2),
            ("http://[::1]/", 2),
        ],
    ]
    captures_df = with_working_names(
        create_captures_df(spark, blocked + allowed).selectExpr("*", "1 AS ruling")
    )
    filtered_df = drop_blocked(captures_df, create_entries_df(spark, entries))
    assert filtered_df.columns == captures_df.columns
    assert_same_rows(
        filtered_df.select("url", "fetched_at"),
        [(url, day(offset)) for url, offset in allowed],
    )
    assert_colliding_columns_preserved(filtered_df)


def test_effective_rules_match_replay_of_list_entries(spark):
    rng = random.Random(1)
    hosts = ["hot.example"] * 3 + ["a.hot.example", "b.example", "example"]
    paths = ["", "/x", "/x/y", "/z"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            rng.randrange(2, 30),
        )
        for _ in range(120)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(32)) for _ in range(600)
    ]

    def resolve_rule(host: str, path: str, fetch_day: int) -> tuple:
        latest_rules = {}
        for name, domain, prefix, action, listed_day in sorted(
            entries, key=lambda row: (row[4], ACTIONS.index(row[3]))
        ):
            if (
                listed_day <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and f"{path}/".startswith(f"{prefix}/")
            ):
                latest_rules[name, domain, prefix] = (
                    len(domain),
                    len(prefix),
                    action,
                    name,
                    domain + prefix,
                )
        active_rules = [rule for rule in latest_rules.values() if rule[2] != "remove"]
        return (
            (*max(active_rules)[2:], len(active_rules)) if active_rules else (None,) * 4
        )

    result_df = with_effective_rule(
        create_captures_df(
            spark,
            [
                (f"https://{host}{path}", fetch_day)
                for host, path, fetch_day in captures
            ],
        ),
        create_entries_df(
            spark,
            [
                (name, domain + prefix, *change)
                for name, domain, prefix, *change in entries
            ],
        ),
    )
    assert_same_rows(
        result_df.select(
            "url",
            "fetched_at",
            "ruling.action",
            "ruling.list_name",
            "ruling.pattern",
            "ruling.active_rules",
        ),
        [
            (
                f"https://{host}{path}",
                day(fetch_day),
                *resolve_rule(host, path, fetch_day),
            )
            for host, path, fetch_day in captures
        ],
    )


@pytest.mark.parametrize(
    "captures, entries",
    [([], [("l", "a.example", "block", 0)]), ([("http://a.example", 1)], [])],
)
def test_empty_tables(spark, captures, entries):
    assert len(
        tuples(
            drop_blocked(
                create_captures_df(spark, captures), create_entries_df(spark, entries)
            )
        )
    ) == len(captures)
