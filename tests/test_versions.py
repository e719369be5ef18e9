"""Test the point-in-time join of orders to restaurant versions, on tables where most ids are not hot keys."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests.support import assert_same_rows, run_sql, count_shuffles, write_tables
from tiffin.plain_sql import load_sql
from tiffin.session import temporary_settings
from tiffin.warehouse.versions import orders_with_restaurant_version


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (1000, 2)])
def test_orders_and_extracts_are_shuffled_once_unless_skewed_by_duplicates(
    spark, tmp_path, copies, shuffles
):
    rng = Random(1)

    def make_extract() -> list[dict]:
        # Names are synthetic. Each extract omits some ids and duplicates others.
        ids = [None, *rng.sample(range(600), 550), *rng.sample(range(600), 30)]
        return [
            {"restaurant_id": key, "restaurant_name": rng.choice([*"aaaab", "", None])}
            for key in ids
        ]

    snapshots = [
        row | {"snapshot_date": date(2025, 11, day)}
        for day in (5, 12, 19)
        for row in make_extract()
    ]
    times = [
        None,
        *(datetime(2025, 11, 1) + timedelta(hours=12 * step) for step in range(60)),
    ]
    restaurant_ids = [*range(620), *[1] * 200, *[None] * 50]
    orders = [
        {
            "order_id": i % 2000,
            "restaurant_id": rng.choice(restaurant_ids),
            "order_date": rng.choice(times),
        }
        for i in range(3000)
    ]
    near_duplicates = [order | {"order_status": ""} for order in orders[:100]]
    data_dir = write_tables(
        tmp_path,
        fact_orders=[*orders, *orders[:200], *near_duplicates, *[{}] * copies],
        restaurant_snapshots=snapshots + snapshots[-1:] * copies,
        dim_restaurants=make_extract(),
    )
    large_table_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, large_table_settings):
        joined = orders_with_restaurant_version(spark, data_dir)
        assert count_shuffles(joined, "order_status") == shuffles
        assert count_shuffles(joined, "restaurant_address") == shuffles
        assert_same_rows(
            joined,
            run_sql(data_dir, load_sql("warehouse/orders_with_restaurant_version")),
        )
