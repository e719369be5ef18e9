from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from tests.support import assert_same_rows, create_df, tuples, values
from tiffin.schema import CUSTOMERS, DRIVERS, ORDERS, STATUSES, VALID_RANGES
from tiffin.sources.tables import read_dimensions
from tiffin.warehouse.synthesis import random_orders, synthesize_orders


@pytest.fixture
def dimensions(spark, awkward_data):
    return read_dimensions(spark, awkward_data)


def assert_proportion_close(matches: list[bool], expected: float) -> None:
    standard_error = math.sqrt(expected * (1 - expected) / len(matches))
    assert abs(sum(matches) / len(matches) - expected) < 5 * standard_error


def test_five_orders_per_customer_with_consecutive_ids(spark, awkward_data, dimensions):
    orders = synthesize_orders(spark, awkward_data)
    customer_ids = set(values(dimensions[CUSTOMERS], "customer_id")) - {None}
    assert orders.dtypes == create_df(spark, ORDERS, []).dtypes
    assert sorted(values(orders, "order_id").elements()) == list(
        range(1000, 1000 + 5 * len(customer_ids))
    )


def test_every_column_is_uniform_over_its_valid_values(dimensions):
    end = datetime(2025, 3, 20)
    orders = (
        random_orders(dimensions, row_count=20_000, first_id=2**40, end_time=end)
        .toArrow()
        .to_pydict()
    )
    assert min(orders["order_id"]) == 2**40
    for dimension, df in dimensions.items():
        keys = set(values(df, dimension.key)) - {None}
        assert set(orders[dimension.key]) == keys
        for key in keys:
            assert_proportion_close(
                [value == key for value in orders[dimension.key]], 1 / len(keys)
            )
    for name, (lower, upper) in {
        **VALID_RANGES,
        "order_date": (end - timedelta(days=30), end),
    }.items():
        assert lower <= min(orders[name]) and max(orders[name]) <= upper
        assert_proportion_close(
            [value < lower + (upper - lower) / 2 for value in orders[name]], 0.5
        )
    assert (min(orders["delivery_fee"]), max(orders["delivery_fee"])) == VALID_RANGES[
        "delivery_fee"
    ]
    for status in STATUSES:
        outcomes = zip(orders["order_status"], orders["delivery_time"])
        matches = [value == status and minutes < 38 for value, minutes in outcomes]
        assert_proportion_close(matches, 1 / 8)


def test_rows_depend_on_seed_not_on_partitioning_or_duplicates(dimensions):
    repartitioned = {
        dimension: df.union(df).repartition(5) for dimension, df in dimensions.items()
    }
    orders = tuples(random_orders(dimensions, seed=7))
    assert_same_rows(random_orders(repartitioned, seed=7), orders)
    assert not set(tuples(random_orders(dimensions, seed=-7))) & set(orders)


def test_no_orders_when_a_dimension_has_only_null_keys(spark, dimensions):
    assert random_orders(
        dimensions | {DRIVERS: create_df(spark, DRIVERS, [{}])}, row_count=10
    ).isEmpty()
