"""Tests for balanced partitioning and partition-local joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_same_rows, values
from tiffin.operators.parts import PARTITION_COLUMN, Parts


@pytest.mark.parametrize("group", ["key", "-id", "7", "INT(NULL)"])
def test_partitions_are_balanced_and_lookup_matches_left_join_for_any_grouping(
    spark, group
):
    df = spark.range(10_000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 999 END AS key"
    )
    lookup_df = spark.range(500).selectExpr(
        "nullif(id, 7) AS key", "STRING(id) AS name"
    )
    partitioner = Parts(df, 5, expr(group))
    joined = partitioner.lookup(partitioner.deal(df), lookup_df, "key")
    assert_same_rows(
        joined.drop(PARTITION_COLUMN),
        df.join(lookup_df, "key", "left").select("id", "key", "name"),
    )
    assert values(joined, PARTITION_COLUMN) == pytest.approx(
        dict.fromkeys(range(5), 2000), rel=0.1
    )


def test_heavily_duplicated_rows_are_deduplicated_before_partitioning(spark):
    df = spark.range(60_000).selectExpr("IF(id % 2 = 0, 0, id) AS id")
    partitioner = Parts(df, 10, lit(0))
    partition_sizes = values(
        partitioner.deal(partitioner.thinned(df)), PARTITION_COLUMN
    )
    assert partition_sizes.total() == 30_001
    assert max(partition_sizes.values()) < 3300
