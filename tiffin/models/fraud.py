"""Rank orders for fraud review by how far they deviate from their customer, restaurant and driver profiles.

Each signal is an anomaly score: roughly the negative log-likelihood of the observation. The signals are summed
into the suspicion score, and the largest one is reported as the reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isqrt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    log,
    log1p,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.functions.times import day_of, hour_start
from tiffin.models.evaluation import round_prediction
from tiffin.operators.parts import (
    NUM_BUCKETS,
    PARTITION_COLUMN,
    Parts,
    choose_partition_count,
)
from tiffin.operators.running import with_row_index
from tiffin.reports.orders import distinct_orders
from tiffin.schema import (
    CUSTOMERS,
    DRIVERS,
    ORDERS,
    RESTAURANTS,
    VALID_RANGES,
    Dimension,
)
from tiffin.session import run_concurrently
from tiffin.sources.tables import read_dimensions, read_table
from tiffin.storage.location import Location
from tiffin.storage.workspace import cached, create_workspace
from tiffin.warehouse.audits import member_id_sets, with_unknown_member_flags
from tiffin.warehouse.members import member_attributes

_FLAGS = (
    "unknown_customer",
    "unknown_restaurant",
    "unknown_driver",
    "before_registration",
)

# The measures profiled for the members of each dimension.
_PROFILE_MEASURES = {
    CUSTOMERS: ("order_value", "tip_amount"),
    RESTAURANTS: ("order_value", "delivery_fee"),
    DRIVERS: ("delivery_time", "tip_amount"),
}

# Each member profile is smoothed with this many pseudo-observations that have the global mean and variance.
_PRIOR_ORDERS = 5
# Degrees of freedom of the Student's t distribution used for anomaly scores. Its heavy tails keep a single
# outlier from dominating all other signals.
_TAIL_WEIGHT = 6

# Initial values of the accumulator columns, the only scoring state carried between steps.
_DEFAULT_SCORE_EXPRS = (
    "0D AS suspicion_score",
    "STRING(NULL) AS main_reason",
    "0D AS greatest_surprise",
)
# Partitions coalesced per profile aggregation task, as a single one holds few orders per restaurant or driver.
_PARTS_PER_SUM = 16


def rank_by_suspicion(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], profile_dir: Location
) -> DataFrame:
    """Return every order with its suspicion_score, 1-based rank and main_reason.

    Member profiles are computed from valid values only and saved in ``profile_dir``. Each order is scored against
    leave-one-out profiles, so an outlier cannot mask itself.

    Orders are shuffled three times regardless of size: by customer, by restaurant and driver together, and by score.
    Profiles are joined within the orders' partitions and dropped before the next shuffle.
    """
    num_partitions = choose_partition_count(fact)
    customer_partitioner = Parts(fact, num_partitions, xxhash64(CUSTOMERS.key))
    grid_partitioner = Parts(fact, num_partitions, _grid_cell(num_partitions))
    with cached(_flagged_orders(fact, dimensions, customer_partitioner)) as orders:
        global_profile = _save_global_profile(orders, profile_dir)
        coalesced = orders.coalesce(
            max(
                num_partitions // _PARTS_PER_SUM,
                profile_dir.spark.sparkContext.defaultParallelism,
            )
        )
        profile_dfs = run_concurrently(
            profile_dir.spark,
            lambda dim: _saved_profiles(coalesced, dim, profile_dir),
            _PROFILE_MEASURES,
        )
        profiles = dict(zip(_PROFILE_MEASURES, profile_dfs))

        scores = {
            flag: when(col(flag), global_profile[f"rarity_{flag}"]) for flag in _FLAGS
        }
        scores["many_orders_in_an_hour"] = _TAIL_WEIGHT * log("orders_in_hour")
        unscored = orders.selectExpr("*", *_DEFAULT_SCORE_EXPRS).withColumn(
            "hour", hour_start("order_date")
        )
        scored = _accumulate_scores(
            customer_partitioner.lookup(
                unscored, _busy_hours(orders), CUSTOMERS.key, "hour"
            ),
            scores,
        )
        scored = _with_habits(
            scored, customer_partitioner, CUSTOMERS, profiles[CUSTOMERS], global_profile
        )
        scored = grid_partitioner.deal(scored.drop(PARTITION_COLUMN))
        for dimension in (RESTAURANTS, DRIVERS):
            scored = _with_habits(
                scored, grid_partitioner, dimension, profiles[dimension], global_profile
            )
        return _rank_by_score(scored)


def detect_suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored orders for fraud review, each with the main reason for its score."""
    fact = read_table(spark, data_dir, ORDERS)
    return rank_by_suspicion(
        fact,
        read_dimensions(spark, data_dir),
        create_workspace(spark, "fraud-profiles"),
    )


def _null_if_out_of_range(measure: str) -> str:
    lower, upper = VALID_RANGES[measure]
    return f"IF({measure} BETWEEN {lower} AND {upper}, DOUBLE({measure}), NULL)"


def _grid_cell(num_partitions: int) -> Column:
    """Hash an order to a 2D grid cell, so a restaurant's profile is needed in one row and a driver's in one column."""
    num_rows = isqrt(num_partitions)
    num_cols = NUM_BUCKETS // num_rows
    return expr(
        f"pmod(xxhash64(restaurant_id), {num_rows}) * {num_cols} + pmod(xxhash64(driver_id), {num_cols})"
    )


def _flagged_orders(
    fact: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    customer_partitioner: Parts,
) -> DataFrame:
    flagged = with_unknown_member_flags(
        customer_partitioner.thinned(fact), member_id_sets(dimensions)
    )
    orders = distinct_orders(customer_partitioner.deal(flagged))
    registrations = member_attributes(
        dimensions[CUSTOMERS], CUSTOMERS, "registration_date"
    )
    return (
        customer_partitioner.lookup(orders, registrations, CUSTOMERS.key)
        .withColumn(
            "before_registration", day_of("order_date") < col("registration_date")
        )
        .drop("registration_date")
    )


def _busy_hours(orders: DataFrame) -> DataFrame:
    """Count orders per customer and clock hour, keeping only hours with more than one order."""
    by_hour = orders.groupBy("customer_id", hour_start("order_date").alias("hour"))
    return (
        by_hour.agg(F.count("*").alias("orders_in_hour"))
        .dropna()
        .filter("orders_in_hour > 1")
    )


def _save_global_profile(orders: DataFrame, profile_dir: Location) -> Row:
    """Save and return the mean and variance of each measure's valid values, and the anomaly score of each flag."""
    global_profile = orders.agg(
        *(
            expr(f"nvl(avg({_null_if_out_of_range(name)}), 0) AS mean_{name}")
            for name in VALID_RANGES
        ),
        *(
            expr(
                f"greatest(var_pop({_null_if_out_of_range(name)}), 0.01) AS variance_{name}"
            )
            for name in VALID_RANGES
        ),
        *(
            expr(f"ln((count(*) + 1) / (count_if({flag}) + 1)) AS rarity_{flag}")
            for flag in _FLAGS
        ),
    ).first()
    (profile_dir / "overall.json").write_json(global_profile.asDict())
    return global_profile


def _saved_profiles(
    orders: DataFrame, dimension: Dimension, profile_dir: Location
) -> DataFrame:
    """Save and return the count, sum and sum of squares of the valid values per member and measure."""

    def aggregate_moments(measure: str) -> Column:
        value = _null_if_out_of_range(measure)
        moments = expr(
            f"(count({value}) AS n, sum({value}) AS total, sum({value} * {value}) AS squares)"
        )
        return moments.alias(f"{dimension.kind}_{measure}")

    by_member = orders.filter(f"{dimension.key} IS NOT NULL").groupBy(dimension.key)
    profiles = by_member.agg(*map(aggregate_moments, _PROFILE_MEASURES[dimension]))
    path = f"{profile_dir}/{dimension.kind}_profiles"
    profiles.write.parquet(path)
    return profile_dir.spark.read.schema(profiles.schema).parquet(path)


def _anomaly_score(dimension: Dimension, measure: str, global_profile: Row) -> Column:
    """Score an order's measure against the member's leave-one-out profile, with the global profile as a prior."""
    profile_col = f"{dimension.kind}_{measure}"
    current_value = f"nvl({_null_if_out_of_range(measure)}, 0)"
    prior_mean = global_profile[f"mean_{measure}"]
    prior_variance = global_profile[f"variance_{measure}"]
    count = (
        expr(
            f"nvl({profile_col}.n - INT({_null_if_out_of_range(measure)} IS NOT NULL), 0)"
        )
        + _PRIOR_ORDERS
    )
    total = (
        expr(f"nvl({profile_col}.total - {current_value}, 0)")
        + _PRIOR_ORDERS * prior_mean
    )
    sum_squares = expr(
        f"nvl({profile_col}.squares - {current_value} * {current_value}, 0)"
    ) + _PRIOR_ORDERS * (prior_variance + prior_mean**2)
    mean = total / count
    squared_z_score = F.pow(col(measure) - mean, 2) / (
        sum_squares / count - mean * mean
    )
    return (_TAIL_WEIGHT + 1) / 2 * log1p(squared_z_score / _TAIL_WEIGHT)


def _with_habits(
    orders: DataFrame,
    partitioner: Parts,
    dimension: Dimension,
    profiles: DataFrame,
    global_profile: Row,
) -> DataFrame:
    """Join one dimension's member profiles to the orders and accumulate the resulting anomaly scores."""
    measures = _PROFILE_MEASURES[dimension]
    scores = {
        f"{name}_unusual_for_{dimension.kind}": _anomaly_score(
            dimension, name, global_profile
        )
        for name in measures
    }
    return _accumulate_scores(
        partitioner.lookup(orders, profiles, dimension.key), scores
    )


def _accumulate_scores(orders: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Add the scores to suspicion_score and drop intermediate columns. Ties for main_reason go to the first score."""
    max_score = f"greatest(greatest_surprise, {', '.join(scores)})"
    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in scores)
    return orders.withColumns(
        {name: zeroifnull(score) for name, score in scores.items()}
    ).selectExpr(
        f"suspicion_score + {' + '.join(scores)} AS suspicion_score",
        f"CASE {max_score} WHEN greatest_surprise THEN main_reason {reason_cases} END AS main_reason",
        f"{max_score} AS greatest_surprise",
        *ORDERS.columns,
        PARTITION_COLUMN,
    )


def _rank_by_score(orders: DataFrame) -> DataFrame:
    score = round_prediction(col("suspicion_score")).alias("suspicion_score")
    scored = orders.select(score, "main_reason", *ORDERS.columns)
    ranked = with_row_index(
        scored, [], [desc("suspicion_score"), *ORDERS.columns], "position"
    )
    return ranked.selectExpr("position + 1 AS rank_no", *scored.columns)
