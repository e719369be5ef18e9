"""Tests that compare generic operators with brute-force results and check their query plans under key skew."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    count_shuffles,
    tuples,
    values,
)
from tiffin.operators.components import connected_components
from tiffin.operators.edit_distance import similar_texts
from tiffin.operators.groups import repeat_rows, top_n_per_key
from tiffin.operators.hot_keys import SALT_COUNT_COLUMN, HotKeys, lookup_distinct
from tiffin.operators.id_sets import build_id_bitmap, without_ids
from tiffin.operators.intervals import compute_concurrency, overlapping_pairs
from tiffin.operators.joins import fits_broadcast, lookup
from tiffin.operators.running import (
    running_max,
    running_sum,
    with_row_index,
    with_running_aggregates,
)
from tiffin.operators.set_similarity import most_similar_sets
from tiffin.session import temporary_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition and hide partition boundary bugs."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def table(spark):
    def make_df(column_names: str, rows: list[tuple]) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), names=column_names.split())
        )

    return make_df


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, 60_000, numPartitions=8)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, 1 + id % 1000) AS key", "xxhash64(id) AS id"
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, skewed):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_settings):
        joined = (
            lookup(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_salt_count_is_proportional_to_row_count(skewed, hot_key):
    df = skewed.replace(0, hot_key, "key")
    salt_counts_df = (
        HotKeys(df, "key").with_shares(df, "key").select("key", SALT_COUNT_COLUMN)
    )
    salt_counts = dict(tuples(salt_counts_df.distinct()))
    assert salt_counts[hot_key] == 27
    assert sum(count == 1 for count in salt_counts.values()) > 990


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distinct_distributes_hot_key_in_single_shuffle(spark, skewed, hot_key):
    df = skewed.union(skewed.filter("id % 5 = 0")).replace(0, hot_key, "key")
    lookup_df = spark.range(500).selectExpr(
        "INT(nullif(id, 7)) AS key", "STRING(id) AS name"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = lookup_distinct(df, lookup_df, "key", ["id"])
        assert count_shuffles(joined, "id") == 1
        assert_same_rows(joined, lookup(df.distinct(), lookup_df, "key"))
        assert (
            max(
                values(joined.withColumn("task", spark_partition_id()), "task").values()
            )
            < 12_000
        )


def test_lookup_distinct_deduplicates_heavily_duplicated_rows_before_shuffle(
    spark, skewed
):
    df = skewed.selectExpr("key", "IF(key = 0, 0, id) AS id")
    joined = lookup_distinct(
        df,
        spark.range(500).selectExpr("id AS key", "STRING(id) AS name"),
        "key",
        ["id"],
    )
    assert re.search(r"Exchange .*\n.*HashAggregate", get_executed_plan(joined))
    assert joined.count() == 40_001


def test_fits_broadcast_accounts_for_string_size(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert fits_broadcast(spark.range(10).selectExpr("id", "'short' AS text"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("id", "repeat('long', 1000) AS text")
        )
        assert not fits_broadcast(spark.range(1000))


def test_top_n_per_key_limits_rows_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_n_per_key(skewed, ["key"], ["id"], 3)
    )


def test_row_index_distributes_hot_key_across_partitions(skewed):
    indexed = (
        with_row_index(skewed, ["key"], ["id"], "position")
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    hot_key_rows = sorted(row[1:] for row in tuples(indexed) if row[0] == 0)
    assert [position for _, position, _ in hot_key_rows] == list(range(20_000))
    assert (
        max(count["counts"] for count in indexed["task"].value_counts().to_pylist())
        < 12_000
    )


def test_row_index_without_keys_does_not_reshuffle_materialized_rows(skewed):
    indexed = with_row_index(skewed, [], [desc("key"), "id"], "position")
    ordered = sorted(tuples(skewed), key=lambda row: (-row[0], row[1]))
    assert_same_rows(
        indexed, [(*row, position) for position, row in enumerate(ordered)]
    )
    assert count_shuffles(indexed.select("*"), "id") == 0


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sum_and_max_aggregate_preceding_rows(table, keys):
    rng = Random(1)
    key_choices = [1, 1, 2, None]
    value_choices = [*range(-9, 99), *[None] * 100]
    rows = [
        (rng.choice(key_choices), position, rng.choice(value_choices))
        for position in range(300)
    ]
    rows += [(3, position, None) for position in range(300, 400)]
    expected = []
    for key, position, value in rows:
        preceding = [
            row[2]
            for row in rows[:position]
            if row[2] is not None and (not keys or row[0] == key)
        ]
        expected.append(
            (key, position, value, sum(preceding), max(preceding, default=None))
        )
    shuffled = table("key place value", rng.sample(rows, len(rows)))
    aggregates = {"sum": running_sum("value"), "max": running_max("value")}
    assert_same_rows(
        with_running_aggregates(shuffled, keys, ["place"], aggregates), expected
    )


def test_repeat_rows_handles_counts_beyond_one_chunk(table):
    counts = [("none", 0), ("one", 1), ("chunk", 100_000), ("more", 200_001)]
    assert_same_rows(
        repeat_rows(table("name copies", counts), "copies").groupBy("name").count(),
        counts[1:],
    )


def test_connected_components_match_brute_force_on_chain_star_and_random_edges(table):
    rng = Random(2)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(900, 990)),
        (7000, 7000),
        (5, 2**62),
        (5, 2**62),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)]
    expected = [
        (node, min(group))
        for group in brute_force.components(edges)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(connected_components(table("a b", edges)), expected)


def test_connected_components_converge_on_chain_requiring_many_iterations(table):
    chain = Random(2).sample(range(20_000), 20_000)
    assert values(
        connected_components(table("a b", list(zip(chain, chain[1:])))), "root"
    ) == {0: 19_999}


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_text_pairs_match_brute_force(table, max_edits):
    rng = Random(3)
    rows = [
        (rng.choice("xxy"), "".join(rng.choices("aabé𝒳", k=rng.randrange(9))))
        for _ in range(250)
    ]
    pairs = [
        (a[0], a[1], b[1])
        for a, b in combinations(sorted(set(rows)), 2)
        if a[0] == b[0]
    ]
    expected = [
        (*pair, edits)
        for pair in pairs
        if (edits := brute_force.edit_distance(*pair[1:])) <= max_edits
    ]
    assert_same_rows(
        similar_texts(table("place name", rows), "place", "name", max_edits), expected
    )


@pytest.mark.parametrize("hub_degree", [1, 2, 6, 20, 50, 1000])
def test_most_similar_sets_are_exact_for_any_hub_degree(table, hub_degree):
    rng = Random(4)
    memberships = [(rng.randrange(60), rng.randrange(10, 110)) for _ in range(500)]
    for hub, degree in enumerate([80, 70, 45, 40, 30, 25]):
        memberships += [(set_id, hub) for set_id in rng.sample(range(80), degree)]
    sets = defaultdict(set)
    for set_id, element in memberships:
        sets[set_id].add(element)
    expected = []
    for set_id, query in sets.items():
        scored = [
            (-len(query & other) / len(query | other), key, len(query & other))
            for key, other in sets.items()
        ]
        top_k = sorted(
            candidate
            for candidate in scored
            if candidate[1] != set_id and candidate[2] >= 3
        )[:3]
        expected += [
            (set_id, other, shared, -score, rank)
            for rank, (score, other, shared) in enumerate(top_k, start=1)
        ]
    assert_same_rows(
        most_similar_sets(table("set_id element", memberships), 3, 3, hub_degree),
        expected,
    )


def test_overlapping_pairs_match_brute_force_across_interval_lengths(table):
    rng = Random(5)
    rows = set()
    for _ in range(150):
        start = datetime(1970, 1, 1) + timedelta(
            minutes=rng.choice([5, 5, 5000]) * rng.randrange(-20, 20)
        )
        duration = timedelta(
            minutes=rng.choice([1, 5, 5, 30, 30, 3000, 400_000, 2**31 - 1])
        )
        rows.add((rng.choice([1, 1, 2]), rng.randrange(100), start, start + duration))
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(sorted(rows), 2)
        if a[0] == b[0] and a[1] != b[1] and a[2] < b[3] and b[2] < a[3]
    ]
    intervals = table(
        "key id starts_at ends_at", [(*row[:2], *map(str, row[2:])) for row in rows]
    ).withColumns(
        {name: col(name).cast("timestamp_ntz") for name in ("starts_at", "ends_at")}
    )
    actual = overlapping_pairs(intervals, "key", "id").selectExpr(
        "key",
        "least(earlier.id, later.id)",
        "greatest(earlier.id, later.id)",
        "later.starts_at",
        "least(earlier.ends_at, later.ends_at)",
    )
    assert_same_rows(actual, expected)


def test_concurrency_handles_hot_cold_and_null_keys_with_ties_and_duplicates(table):
    rng = Random(6)
    rows = []
    for key in [0] * 600 + [None] * 3 + [*range(1, 100)] * 5:
        # Daylight saving time starts on this date in the session time zone.
        start = datetime(2025, 3, 9, 1, 45, 0, rng.choice([0, 0, 1])) + timedelta(
            minutes=5 * rng.randrange(9)
        )
        rows.append(
            (
                key,
                start,
                start
                + timedelta(minutes=rng.choice([*[5, 10] * 9, 1, 3000, 2**31 - 1])),
            )
        )
    expected = []
    for key in {row[0] for row in rows}:
        spans = sorted(row[1:] for row in rows if row[0] == key)
        negated_peak, peak_at = min(
            (-sum(start <= time < end for start, end in spans), time)
            for time, _ in spans
        )
        busy_time, max_end = timedelta(), datetime.min
        for start, end in spans:
            busy_time += max(end - max(start, max_end), timedelta())
            max_end = max(max_end, end)
        expected.append(
            (key, len(spans), -negated_peak, peak_at, busy_time.total_seconds())
        )
    intervals = table(
        "key starts_at ends_at", [(row[0], *map(str, row[1:])) for row in rows]
    ).withColumns(
        {name: col(name).cast("timestamp_ntz") for name in ("starts_at", "ends_at")}
    )
    assert_same_rows(compute_concurrency(intervals, "key"), expected)
    assert compute_concurrency(intervals.limit(0), "key").isEmpty()


def test_concurrency_shuffles_separate_start_and_end_events_only_for_hot_keys(skewed):
    start = expr("TIMESTAMP_NTZ '2025-12-01' + id % 10000 * INTERVAL 1 MINUTE")
    intervals = skewed.withColumns(
        {"starts_at": start, "ends_at": start + expr("INTERVAL 30 MINUTES")}
    )
    cold_key_result = compute_concurrency(intervals.filter("key != 0"), "key")
    assert (
        count_shuffles(cold_key_result, "starts_at"),
        count_shuffles(cold_key_result, "step"),
    ) == (1, 0)
    assert count_shuffles(compute_concurrency(intervals, "key"), "step") == 1


def test_id_bitmap_is_exact_at_word_boundaries_and_int64_limits(table):
    members = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    others = [-63, 1, 62, 65, 127, 2**63 - 2]
    bitmap = build_id_bitmap(
        table("id", [(value,) for value in (*members, 0, None)]), "id"
    )
    assert (
        sorted(
            values(
                without_ids(
                    table("id", [(value,) for value in members + others]), "id", bitmap
                ),
                "id",
            )
        )
        == others
    )


def test_id_bitmap_uses_one_row_per_64_sequential_ids(spark):
    assert (
        build_id_bitmap(
            spark.range(-32_000, 32_000).filter("id % 10 != 0"), "id"
        ).count()
        == 1000
    )
