"""Tests that models beat their baselines on holdout orders, avoid data leakage and handle edge cases."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.support import assert_same_rows, create_df, run_sql, count_shuffles, tuples
from tiffin.functions.times import timestamp_lit
from tiffin.models.cancellation import backtest_cancellation
from tiffin.models.churn import DEFAULT_FORECAST_TIME, backtest_churn
from tiffin.models.delivery_time import backtest_delivery_time
from tiffin.models.demand import DEFAULT_FORECAST_START, backtest_demand
from tiffin.models.evaluation import DEFAULT_HOLDOUT_START
from tiffin.models.fraud import rank_by_suspicion
from tiffin.models.recommendations import backtest_suggestions
from tiffin.models.segments import Segmentation, learn_segments
from tiffin.plain_sql import with_shared_statements
from tiffin.schema import DIMENSIONS, DRIVERS, ORDERS, RESTAURANTS
from tiffin.session import temporary_settings
from tiffin.sources.tables import read_dimensions, read_table


class Tables:
    def __init__(self, spark, data_dir: str) -> None:
        self.data_dir = data_dir
        self.fact, self.restaurants, self.drivers = (
            read_table(spark, data_dir, table)
            for table in (ORDERS, RESTAURANTS, DRIVERS)
        )

    def query(self, statement: str, **extra_tables) -> list[tuple]:
        return tuples(
            run_sql(self.data_dir, with_shared_statements(statement), **extra_tables)
        )

    def fact_before(self, cutoff: datetime) -> DataFrame:
        return self.fact.filter(col("order_date") < timestamp_lit(cutoff))


@pytest.fixture
def medium(spark, medium_data) -> Tables:
    return Tables(spark, medium_data)


@pytest.fixture
def awkward(spark, awkward_data) -> Tables:
    return Tables(spark, awkward_data)


def measures(folder) -> dict:
    return (folder / "evaluation.json").read_json()


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean([error**2 for error in errors]))


def distinct_values(df: DataFrame, column: str) -> set[tuple]:
    return set(tuples(df.select("order_id", "order_date", F.round(column, 4))))


def with_other_outcomes(fact: DataFrame, **outcomes) -> DataFrame:
    is_holdout = col("order_date") >= timestamp_lit(DEFAULT_HOLDOUT_START)
    altered = {
        name: when(is_holdout, F.expr(expr)).otherwise(col(name))
        for name, expr in outcomes.items()
    }
    return fact.withColumns(altered)


def test_delivery_time_beats_group_mean_baseline(medium, folder):
    result = backtest_delivery_time(
        medium.fact, medium.restaurants, medium.drivers, folder
    ).toArrow()
    holdout = medium.query("""WITH used AS (
            SELECT *, order_date < '2025-11-17' AS trains FROM distinct_orders
            WHERE status = 'delivered' AND delivery_time BETWEEN 15 AND 60
        )
        SELECT order_id, order_date, delivery_time, coalesce(
            avg(delivery_time) FILTER (trains) OVER (PARTITION BY driver_vehicle_type, floor(delivery_fee)),
            avg(delivery_time) FILTER (trains) OVER ()
        ) FROM used QUALIFY NOT trains""")
    assert_same_rows(
        result.drop_columns("predicted_minutes"), [row[:3] for row in holdout]
    )
    model, baseline = (
        root_mean_square(row[2] - row[3] for row in rows)
        for rows in (tuples(result), holdout)
    )
    assert model < 0.7 * baseline
    assert measures(folder) == pytest.approx(
        {"model_rmse": model, "baseline_rmse": baseline}
    )


def test_delivery_time_has_no_target_leakage_and_stays_in_range(awkward, folder):
    altered = with_other_outcomes(
        awkward.fact, delivery_time="75 - delivery_time", tip_amount="-tip_amount"
    )
    dimensions = (awkward.restaurants, awkward.drivers)
    original_predictions, altered_predictions = (
        distinct_values(
            backtest_delivery_time(fact, *dimensions, folder / name),
            "predicted_minutes",
        )
        for name, fact in (("first", awkward.fact), ("second", altered))
    )
    assert original_predictions and original_predictions == altered_predictions
    assert all(15 <= minutes <= 60 for *_, minutes in original_predictions)


def test_cancellation_beats_fee_ranking_and_constant_baselines(medium, folder):
    result = backtest_cancellation(medium.fact, medium.restaurants, folder).toArrow()
    labeled_orders = medium.query(
        """SELECT order_id, order_date, status = 'cancelled', coalesce(delivery_fee::DOUBLE, '-inf')
        FROM distinct_orders
        WHERE status IN ('delivered', 'cancelled') AND order_date IS NOT NULL"""
    )
    holdout = [row for row in labeled_orders if row[1] >= DEFAULT_HOLDOUT_START]
    assert_same_rows(result.drop_columns("cancel_chance"), [row[:3] for row in holdout])
    labels = result["was_cancelled"].to_numpy()
    probabilities = result["cancel_chance"].to_numpy()
    base_rate = np.mean(
        [row[2] for row in labeled_orders if row[1] < DEFAULT_HOLDOUT_START]
    )
    expected = {
        "model_auc": brute_force.area_under_roc(
            labels.tolist(), probabilities.tolist()
        ),
        "baseline_auc": brute_force.area_under_roc(*zip(*(row[2:] for row in holdout))),
        "model_mse": np.mean((probabilities - labels) ** 2),
        "baseline_mse": np.mean((base_rate - labels) ** 2),
    }
    assert (
        expected["model_auc"] > expected["baseline_auc"]
        and expected["model_mse"] < expected["baseline_mse"]
    )
    assert measures(folder) == pytest.approx(expected)


def test_cancellation_has_no_target_leakage_and_returns_probabilities(awkward, folder):
    swapped = "CASE lower(trim(order_status)) WHEN 'delivered' THEN 'Cancelled' WHEN 'cancelled' THEN 'Delivered' END"
    altered = with_other_outcomes(
        awkward.fact, order_status=swapped, delivery_time="1", tip_amount="-tip_amount"
    )
    original_predictions, altered_predictions = (
        distinct_values(
            backtest_cancellation(fact, awkward.restaurants, folder / name),
            "cancel_chance",
        )
        for name, fact in (("first", awkward.fact), ("second", altered))
    )
    assert original_predictions and original_predictions == altered_predictions
    assert all(0 <= probability <= 1 for *_, probability in original_predictions)


def test_models_train_on_single_minimal_order(spark, awkward, folder):
    order = {
        "customer_id": 1,
        "delivery_time": 30,
        "order_value": Decimal(20),
        "order_status": "Delivered",
    }
    fact = create_df(
        spark,
        ORDERS,
        [order | {"order_date": datetime(2025, month, 20)} for month in (9, 11)],
    )
    delivery_predictions = backtest_delivery_time(
        fact, awkward.restaurants, awkward.drivers, folder / "minutes"
    )
    assert tuples(delivery_predictions.select("predicted_minutes")) == [(30.0,)]
    cancellation_predictions = backtest_cancellation(
        fact, awkward.restaurants, folder / "chances"
    )
    # One delivered order, plus a prior pseudocount of 0.5 per class.
    assert cancellation_predictions.first().cancel_chance == pytest.approx(
        0.5 / 2, abs=0.01
    )
    assert 0 <= backtest_churn(fact, folder / "churn").first().churn_chance <= 1
    assert tuples(learn_segments(fact, folder / "segments")) == [(1, 2, 20.0, 0.0, 0)]


def test_churn_matches_recency_auc_and_beats_best_constant_baseline(medium, folder):
    result = backtest_churn(medium.fact, folder).toArrow()
    labels = result["churned"].to_numpy()
    probabilities = result["churn_chance"].to_numpy()
    recency = [
        DEFAULT_FORECAST_TIME - last_order_date
        for last_order_date in result["last_order_date"].to_pylist()
    ]
    expected = {
        "model_auc": brute_force.area_under_roc(
            labels.tolist(), probabilities.tolist()
        ),
        "baseline_auc": brute_force.area_under_roc(labels.tolist(), recency),
        "model_mse": np.mean((probabilities - labels) ** 2),
        "baseline_mse": np.var(labels),
    }
    assert (
        expected["model_auc"] > expected["baseline_auc"] - 0.01
        and expected["model_mse"] < expected["baseline_mse"]
    )
    assert measures(folder) == pytest.approx(expected)


def test_churn_has_no_temporal_leakage(awkward, folder):
    result = backtest_churn(awkward.fact, folder / "full")
    expected = awkward.query(
        """SELECT customer_id, count(*) FILTER (order_date < '2025-11-03') AS past_orders,
            max(order_date) FILTER (order_date < '2025-11-03'),
            NOT bool_or(order_date >= '2025-11-03' AND order_date < '2025-12-01')
        FROM distinct_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past_orders > 0"""
    )
    assert_same_rows(result.drop("churn_chance"), expected)
    history_only_result = backtest_churn(
        awkward.fact_before(DEFAULT_FORECAST_TIME), folder / "blind"
    )
    assert_same_rows(
        result.drop("churned"),
        history_only_result.drop("churned").filter("churn_chance BETWEEN 0 AND 1"),
    )


def test_segments_have_lower_inertia_than_single_feature_quantiles(medium, folder):
    result = learn_segments(medium.fact, folder).toArrow()
    expected = medium.query(
        """SELECT customer_id, count(*), avg(order_value), avg(coalesce(tip_amount, 0)) FROM distinct_orders
        WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_value BETWEEN 10 AND 100 GROUP BY ALL"""
    )
    assert_same_rows(result.drop_columns("segment_no"), expected)
    points = np.array(
        [(math.log(count), value, tip) for _, count, value, tip, _ in tuples(result)]
    )
    points, segments = (points - points.mean(axis=0)) / points.std(axis=0), result[
        "segment_no"
    ].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    for axis in range(3):
        bins = np.array_split(points[points[:, axis].argsort()], 5)
        assert ((points - centroids[segments]) ** 2).sum() < sum(
            len(group) * group.var(axis=0).sum() for group in bins
        )
    assert np.array(Segmentation.load(folder).centres) == pytest.approx(
        centroids, abs=0.05
    )


def test_recommendations_beat_popularity_baseline(medium, folder):
    recommendations = backtest_suggestions(medium.fact, folder).toArrow()
    ((model, baseline),) = medium.query(
        """WITH visits AS (
            SELECT DISTINCT customer_id, restaurant_id, order_date < '2025-11-17' AS known FROM fact_orders
            WHERE customer_id + restaurant_id IS NOT NULL AND order_date IS NOT NULL
        ), popular AS (
            FROM (SELECT DISTINCT customer_id FROM visits WHERE known)
            JOIN (SELECT restaurant_id, count(*) AS fans FROM visits WHERE known GROUP BY ALL) ON true
            ANTI JOIN (FROM visits WHERE known) USING (customer_id, restaurant_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY fans DESC, restaurant_id) <= 5
        )
        SELECT (SELECT count(DISTINCT customer_id) FROM suggested NATURAL JOIN visits WHERE NOT known),
            (SELECT count(DISTINCT customer_id) FROM popular NATURAL JOIN visits WHERE NOT known)""",
        suggested=recommendations,
    )
    assert model > 2 * baseline
    assert measures(folder) == {"model_hits": model, "baseline_hits": baseline}


def test_recommendations_are_unvisited_complete_and_have_no_temporal_leakage(
    awkward, folder
):
    history = awkward.fact_before(DEFAULT_HOLDOUT_START)
    result = tuples(backtest_suggestions(awkward.fact, folder / "full"))
    assert_same_rows(
        backtest_suggestions(history.union(history), folder / "blind"), result
    )
    visited_by_customer = defaultdict(set)
    for customer, restaurant in tuples(
        history.select("customer_id", "restaurant_id").dropna()
    ):
        visited_by_customer[customer].add(restaurant)
    assert {row[0] for row in result} <= set(visited_by_customer)
    for customer, visited in visited_by_customer.items():
        unvisited = set().union(*visited_by_customer.values()) - visited
        rows = sorted(row[1:] for row in result if row[0] == customer)
        assert [rank for rank, _, _ in rows] == list(
            range(1, min(5, len(unvisited)) + 1)
        )
        assert len({restaurant for _, restaurant, _ in rows} & unvisited) == len(rows)
        assert all(
            1 >= higher[2] >= lower[2] >= 0 for higher, lower in zip(rows, rows[1:])
        )


def test_demand_forecast_beats_seasonal_naive_baseline(medium, folder):
    result = tuples(backtest_demand(medium.fact, medium.restaurants, folder))
    hourly_rows = medium.query(
        "SELECT cuisine_type, date_trunc('hour', order_date), count(*) FROM distinct_orders GROUP BY ALL"
    )
    counts = defaultdict(
        int, {(cuisine, hour): count for cuisine, hour, count in hourly_rows if hour}
    )
    cuisines = {cuisine for cuisine, hour in counts if hour < DEFAULT_FORECAST_START}
    grid = [
        (cuisine, DEFAULT_FORECAST_START + timedelta(hours=hour))
        for cuisine in cuisines
        for hour in range(168)
    ]
    assert_same_rows(
        [row[:3] for row in result], [(*cell, counts[cell]) for cell in grid]
    )
    model = root_mean_square(actual - forecast for *_, actual, forecast in result)
    baseline = root_mean_square(
        counts[cell] - counts[cell[0], cell[1] - timedelta(weeks=1)] for cell in grid
    )
    assert model < 0.85 * baseline
    assert measures(folder) == pytest.approx(
        {"model_rmse": model, "baseline_rmse": baseline}
    )


def test_demand_forecast_learns_hourly_seasonality_per_cuisine(spark, folder):
    days = [DEFAULT_FORECAST_START + timedelta(days=day) for day in range(-70, 7)]
    events = [
        (key, day + timedelta(hours=hour))
        for day in days
        for key, hour in ((1, 8), (2, 19))
    ] * 100
    orders = [
        {"order_id": n, "restaurant_id": key, "order_date": time}
        for n, (key, time) in enumerate(events)
    ]
    restaurants = [
        {"restaurant_id": 1, "cuisine_type": "Breakfast"},
        {"restaurant_id": 2, "cuisine_type": "Dinner"},
    ]
    backtest_demand(
        create_df(spark, ORDERS, orders),
        create_df(spark, RESTAURANTS, restaurants),
        folder,
    )
    assert measures(folder) == {"model_rmse": 0, "baseline_rmse": 0}


def test_demand_forecast_has_no_temporal_leakage(awkward, folder):
    result = backtest_demand(awkward.fact, awkward.restaurants, folder / "full").drop(
        "actual_orders"
    )
    history_only_result = backtest_demand(
        awkward.fact_before(DEFAULT_FORECAST_START),
        awkward.restaurants,
        folder / "blind",
    )
    assert_same_rows(
        result,
        history_only_result.drop("actual_orders").filter(
            "forecast_orders BETWEEN 0 AND 1000"
        ),
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, folder):
    # All orders, including the fraudulent ones, are synthetic.
    rng, start = Random(6), datetime(2025, 11, 1)

    def make_order(order_id: int, **overrides) -> dict:
        customer_id = order_id % 10
        return {
            "order_id": order_id,
            "customer_id": customer_id,
            "restaurant_id": rng.randrange(10),
            "driver_id": rng.randrange(10),
            "order_date": start + timedelta(hours=order_id),
            "delivery_time": rng.randrange(25, 35),
            "order_value": Decimal(15 + 8 * customer_id + rng.randrange(4)),
            "delivery_fee": Decimal(rng.randrange(3, 6)),
            "tip_amount": Decimal(rng.randrange(4)),
        } | overrides

    anomalies = [
        make_order(2000, order_value=Decimal(90)),
        make_order(2001, driver_id=99),
    ]
    anomalies += [
        make_order(order_id, order_date=start - timedelta(days=1))
        for order_id in range(3002, 3052, 10)
    ]
    fact = create_df(spark, ORDERS, [*map(make_order, range(1000)), *anomalies, {}])
    dimensions = {
        dim: create_df(spark, dim, [{dim.key: key} for key in range(10)])
        for dim in DIMENSIONS
    }
    top_ranked = rank_by_suspicion(fact, dimensions, folder).filter(
        f"rank_no <= {len(anomalies)}"
    )
    assert dict(tuples(top_ranked.select("order_id", "main_reason"))) == {
        2000: "order_value_unusual_for_customer",
        2001: "unknown_driver",
        **dict.fromkeys(range(3002, 3052, 10), "many_orders_in_an_hour"),
    }


def test_each_order_is_ranked_once_by_descending_suspicion_score(
    spark, awkward, folder
):
    ranked = sorted(
        tuples(
            rank_by_suspicion(
                awkward.fact, read_dimensions(spark, awkward.data_dir), folder
            )
        )
    )
    assert_same_rows([row[3:] for row in ranked], awkward.fact.distinct())
    assert [row[0] for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(
        math.inf > higher[1] >= lower[1] >= 0
        for higher, lower in zip(ranked, ranked[1:])
    )


def test_ranking_shuffles_orders_three_times_when_profiles_exceed_broadcast_threshold(
    spark, folder, monkeypatch
):
    keys = ["order_id", *(dim.key for dim in DIMENSIONS)]
    orders = [
        dict.fromkeys(keys, n) | {"order_date": datetime(2025, 11, 1)}
        for n in range(1000)
    ]
    fact = create_df(spark, ORDERS, orders)
    dimensions = {
        dim: create_df(spark, dim, [{dim.key: key} for key in range(1000)])
        for dim in DIMENSIONS
    }
    original_checkpoint = type(fact).checkpoint
    shuffle_counts = []

    def checkpoint_spy(df):
        shuffle_counts.append(count_shuffles(df, "order_status"))
        return original_checkpoint(df)

    monkeypatch.setattr(type(fact), "checkpoint", checkpoint_spy)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        shuffle_counts.append(
            count_shuffles(rank_by_suspicion(fact, dimensions, folder), "order_status")
        )
    assert sum(shuffle_counts) == 3
