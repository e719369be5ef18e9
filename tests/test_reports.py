"""Test reports against brute-force results, error bounds and edge cases that random data rarely covers."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import Decimal
from itertools import permutations

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, run_sql, tuples
from tiffin.plain_sql import with_shared_statements
from tiffin.reports.accounts import link_customer_accounts, match_similar_customers
from tiffin.reports.customers import approx_active_customers, idle_members
from tiffin.reports.deliveries import separate_delivery_delays
from tiffin.reports.restaurants import unusual_order_values
from tiffin.reports.stream_health import approx_arrival_lag_quantiles
from tiffin.schema import DRIVERS, ORDERS
from tiffin.warehouse.order_ids import approx_known_order_screen


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query(data_dir: str, statement: str) -> list[tuple]:
    return tuples(run_sql(data_dir, with_shared_statements(statement)))


def test_similar_customers(spark, data_dir):
    rows = query(
        data_dir,
        "SELECT customer_id, customer_name, customer_address FROM dim_customers",
    )
    accounts = [
        (row[0], row[1].strip(" ").lower(), row[2].strip(" ").lower())
        for row in rows
        if None not in row
    ]
    min_edits = {}
    for (left_id, name, address), (right_id, other_name, other_address) in permutations(
        accounts, 2
    ):
        if (
            left_id < right_id
            and address == other_address
            and address
            and name
            and other_name
        ):
            min_edits[left_id, right_id] = min(
                min_edits.get((left_id, right_id), 3),
                brute_force.edit_distance(name, other_name),
            )
    expected = [(*pair, edits) for pair, edits in min_edits.items() if edits <= 2]
    assert expected
    assert_same_rows(match_similar_customers(spark, data_dir), expected)


def test_linked_accounts(spark, data_dir):
    edges = []
    statement = "SELECT customer_id, customer_email, customer_phone FROM dim_customers WHERE customer_id IS NOT NULL"
    for account, email, phone in query(data_dir, statement):
        digits = re.sub("[^0-9]", "", re.split("[xX]", phone or "")[0])[-10:]
        edges.append(
            (account, email.strip(" ").lower() if "@" in (email or "") else account)
        )
        edges.append(
            (account, digits if len(digits) == 10 and int(digits) else account)
        )
    clusters = [
        {node for node in component if isinstance(node, int)}
        for component in brute_force.components(edges)
    ]
    expected = [
        (account, min(cluster), len(cluster))
        for cluster in clusters
        for account in cluster
    ]
    assert max(map(len, clusters)) > 2
    assert_same_rows(link_customer_accounts(spark, data_dir), expected)


def test_delivery_delays(spark, data_dir):
    rows = query(
        data_dir,
        """SELECT restaurant_id, driver_id, delivery_time FROM distinct_orders
        WHERE status = 'delivered' AND delivery_time BETWEEN 15 AND 60 AND restaurant_id + driver_id IS NOT NULL""",
    )
    fitted = brute_force.backfit(rows, sweeps=10, shrinkage=5)
    expected = [
        (("restaurant", "driver")[factor], level, *stats)
        for (factor, level), stats in fitted.items()
    ]
    assert_same_rows(separate_delivery_delays(spark, data_dir), expected)


def test_active_customers_are_within_three_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT kind, date_trunc(kind, order_date)::DATE, cuisine_type, count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM distinct_orders)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = tuples(approx_active_customers(spark, data_dir))
    assert len(estimates) == len(exact)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=2
    )


def test_lag_percentile_rank_error_is_within_tolerance(spark, data_dir):
    daily_lags = query(
        data_dir,
        """SELECT arrived_at::DATE, list_sort(list((epoch_us(arrived_at) - epoch_us(order_date)) / 1e6))
        FROM decoded_records WHERE order_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in tuples(approx_arrival_lag_quantiles(spark, data_dir))
    }
    assert len(estimates) == 4 * len(daily_lags)
    for day, sorted_lags in daily_lags:
        for percentile in (50, 90, 95, 99):
            count, estimate = estimates[day, percentile]
            rank = math.ceil(count * percentile / 100) - 1
            tolerance = math.ceil(count / 1000)
            assert count == len(sorted_lags)
            assert (
                sorted_lags[max(rank - tolerance, 0)]
                <= estimate
                <= sorted_lags[min(rank + tolerance, count - 1)]
            )


def test_order_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT order_id, count(*), EXISTS (FROM fact_orders f WHERE f.order_id = r.order_id)
        FROM decoded_records r WHERE order_id IS NOT NULL GROUP BY order_id""",
    )
    screened = tuples(approx_known_order_screen(spark, data_dir))
    assert_same_rows([row[:2] for row in screened], [row[:2] for row in exact])
    stored_ids, flagged_ids = (
        {order_id for order_id, _, flag in rows if flag} for rows in (exact, screened)
    )
    assert stored_ids and stored_ids <= flagged_ids
    assert len(flagged_ids - stored_ids) <= 0.01 * (len(exact) - len(stored_ids)) + 5


def test_outliers_strictly_exceed_six_deviations_at_half_cent_precision(spark):
    baseline = ["20.00"] * 4 + ["20.01"] * 4
    amounts = {
        1: [*baseline, "20.03", "20.04", "19.98", "19.97"],
        2: ["19.00"] * 4 + ["21.00"] * 4 + ["26.00", "13.99"],
        3: [*baseline, "99.00"],
        4: ["20.00"] * 9 + ["99.00"],
    }
    rows = [
        {
            "order_id": order_id,
            "restaurant_id": restaurant_id,
            "order_value": Decimal(amount),
        }
        for restaurant_id, values in amounts.items()
        for order_id, amount in enumerate(values)
    ]
    assert_same_rows(
        unusual_order_values(create_df(spark, ORDERS, rows + rows)).drop(
            "order_id", "order_date"
        ),
        [
            (1, Decimal("20.04"), 20.005, 0.005),
            (1, Decimal("19.97"), 20.005, 0.005),
            (2, Decimal("13.99"), 20.0, 1.0),
        ],
    )


def test_four_week_activity_window_includes_start_and_excludes_end(spark):
    times = {
        1: datetime(2025, 11, 3),
        2: datetime(2025, 11, 2, 23, 59, 59, 999_999),
        3: datetime(2025, 12, 1),
    }
    fact = create_df(
        spark,
        ORDERS,
        [{"driver_id": key, "order_date": time} for key, time in times.items()],
    )
    drivers = create_df(spark, DRIVERS, [{"driver_id": key} for key in times])
    assert_same_rows(
        idle_members(fact, {DRIVERS: drivers}),
        [("driver", 2, times[2], 29), ("driver", 3, None, None)],
    )
