"""Forecast next week's order counts per cuisine and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    posexplode,
    sqrt,
)

from tiffin.functions.times import HOUR, interval_lit, hour_start, timestamp_lit
from tiffin.models.evaluation import (
    mean_squared_error,
    round_prediction,
    report_metrics,
)
from tiffin.operators.joins import lookup
from tiffin.reports.orders import distinct_orders
from tiffin.schema import ORDERS, RESTAURANTS
from tiffin.sources.tables import read_table
from tiffin.storage.location import Location
from tiffin.storage.versioned_table import VersionedTable
from tiffin.storage.workspace import materialize, create_workspace
from tiffin.warehouse.members import with_attributes

DEFAULT_FORECAST_START = datetime(2025, 11, 24)
FORECAST_SCHEMA = "cuisine_type string, hour_start timestamp_ntz, actual_orders bigint, forecast_orders double"

_HOURS_PER_WEEK = 168
# Exponential decay: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.85
# Candidate prior strengths: the order count at which a cuisine's own and the global seasonality get equal weight.
_SEASONALITY_PRIORS = (0, 300, 3_000, 30_000)
# Ridge penalty added to the variance of weeks_ago, which shrinks a trend fitted on very few weeks.
_TREND_RIDGE = 0.1


def hourly_counts(
    fact: DataFrame, restaurants: DataFrame, start: datetime
) -> DataFrame:
    """Count orders per cuisine and hour_no, where 0 is the clock hour at ``start`` and earlier hours are negative."""
    hour_offset = call_function(
        "div", hour_start("order_date") - timestamp_lit(start), interval_lit(HOUR)
    )
    orders = with_attributes(
        distinct_orders(fact, "order_date"), restaurants, RESTAURANTS, "cuisine_type"
    )
    return orders.groupBy("cuisine_type", hour_offset.alias("hour_no")).agg(
        count("*").alias("orders")
    )


def forecast_week(history: DataFrame) -> DataFrame:
    """Return forecast_orders per cuisine and hour_no for the week following the hourly counts in ``history``.

    Uses the candidate from ``_candidate_forecasts`` with the lowest validation MSE on the last week of history.
    """
    train_df = history.filter(f"hour_no < -{_HOURS_PER_WEEK}").withColumn(
        "hour_no", col("hour_no") + _HOURS_PER_WEEK
    )
    actuals = history.withColumn("hour_no", col("hour_no") + _HOURS_PER_WEEK)
    validation_df = lookup(
        _candidate_forecasts(train_df), actuals, "cuisine_type", "hour_no"
    ).fillna({"orders": 0})
    candidates = validation_df.select(
        "orders", posexplode("forecasts").alias("candidate", "forecast")
    )
    errors = candidates.groupBy("candidate").agg(
        round_prediction(mean_squared_error("forecast", "orders")).alias("error")
    )
    best = errors.orderBy("error", "candidate").first()
    forecast = round_prediction(col("forecasts")[best.candidate if best else 0])
    return _candidate_forecasts(history).select(
        "cuisine_type", "hour_no", forecast.alias("forecast_orders")
    )


def backtest_demand(
    fact: DataFrame,
    restaurants: DataFrame,
    output_dir: Location,
    start: datetime = DEFAULT_FORECAST_START,
) -> DataFrame:
    """Forecast the week from ``start`` using only earlier orders, and save the forecast with the actual counts.

    The metrics compare its RMSE with a seasonal naive baseline that repeats the previous week.
    """
    counts = materialize(hourly_counts(fact, restaurants, start))
    previous_week = counts.selectExpr(
        "cuisine_type",
        f"hour_no + {_HOURS_PER_WEEK} AS hour_no",
        "orders AS week_before",
    )
    comparison = forecast_week(counts.filter("hour_no < 0"))
    for observed in (
        counts.withColumnRenamed("orders", "actual_orders"),
        previous_week,
    ):
        comparison = lookup(comparison, observed, "cuisine_type", "hour_no")
    comparison = materialize(comparison.fillna(0))
    forecast_table = VersionedTable(output_dir / "forecast", FORECAST_SCHEMA)
    forecast_table.replace(
        comparison.withColumn(
            "hour_start", timestamp_lit(start) + interval_lit(HOUR) * col("hour_no")
        )
    )
    errors = comparison.agg(
        sqrt(mean_squared_error("forecast_orders", "actual_orders")).alias(
            "model_rmse"
        ),
        sqrt(mean_squared_error("week_before", "actual_orders")).alias("baseline_rmse"),
    )
    report_metrics(output_dir, errors.first().asDict())
    return forecast_table.read()


def forecast_hourly_demand(
    spark: SparkSession, data_dir: str, start: datetime = DEFAULT_FORECAST_START
) -> DataFrame:
    """Train on earlier weeks and return one week of forecast and actual order counts per cuisine and hour."""
    fact = read_table(spark, data_dir, ORDERS)
    restaurants = read_table(spark, data_dir, RESTAURANTS)
    return backtest_demand(
        fact, restaurants, create_workspace(spark, "demand-forecast"), start
    )


def _candidate_forecasts(history: DataFrame) -> DataFrame:
    """Build an array of candidate ``forecasts`` per cuisine and hour of next week. The first repeats the last week.

    The others multiply the expected weekly total by the cuisine's share and the hour-of-week share, weighting
    recent weeks more. They differ in how strongly a cuisine's seasonality is shrunk towards the global seasonality,
    and in whether the total includes a trend.
    """
    weeks_ago = f"(-1 - hour_no) DIV {_HOURS_PER_WEEK} + 1"
    weighted = history.selectExpr(
        "cuisine_type",
        "orders",
        f"{weeks_ago} AS weeks_ago",
        f"pmod(hour_no, {_HOURS_PER_WEEK}) AS hour_no",
        f"orders * pow({_WEEKLY_DECAY}, {weeks_ago} - 1) AS weight",
    )
    total_weight, *weekly_totals = _next_weekly_totals(weighted)
    hour_of_week = explode(expr(f"sequence(0L, {_HOURS_PER_WEEK - 1})"))
    grid = (
        weighted.groupBy("cuisine_type")
        .agg(F.sum("weight").alias("cuisine_weight"))
        .withColumn("hour_no", hour_of_week)
    )
    grid = lookup(
        grid,
        weighted.groupBy("hour_no").agg(
            (F.sum("weight") / total_weight).alias("common_share")
        ),
        "hour_no",
    )
    cuisine_hour_stats = weighted.groupBy("cuisine_type", "hour_no").agg(
        F.sum("weight").alias("own_weight"),
        expr("sum(orders) FILTER (WHERE weeks_ago = 1) AS last_week"),
    )
    grid = lookup(grid, cuisine_hour_stats, "cuisine_type", "hour_no").fillna(0)

    def build_seasonal_forecast(weekly_total: float, prior: int) -> Column:
        seasonal_share = expr(
            f"nvl(try_divide(own_weight + {prior} * common_share, cuisine_weight + {prior}), 0)"
        )
        return col("cuisine_weight") / total_weight * weekly_total * seasonal_share

    forecasts = [
        build_seasonal_forecast(total, prior)
        for total in weekly_totals
        for prior in _SEASONALITY_PRIORS
    ]
    return grid.select(
        "cuisine_type",
        "hour_no",
        array(col("last_week").cast("double"), *forecasts).alias("forecasts"),
    )


def _next_weekly_totals(weighted_history: DataFrame) -> tuple[float, float, float]:
    """Return the total history weight and two forecasts of next week's orders: weighted mean and linear trend.

    Weeks are weighted by their decayed order counts, so a sparse week has little influence on the slope.
    """
    weeks = weighted_history.groupBy("weeks_ago").agg(
        F.sum("orders").alias("orders"), F.sum("weight").alias("weight")
    )
    terms = ("weeks_ago", "orders", "weeks_ago * weeks_ago", "weeks_ago * orders")
    mean_exprs = [
        f"nvl(try_divide(sum(weight * {term}), sum(weight)), 0)" for term in terms
    ]
    total_weight, mean_age, mean_orders, mean_age_sq, mean_product = weeks.selectExpr(
        "sum(weight)", *mean_exprs
    ).first()
    slope = (mean_age * mean_orders - mean_product) / (
        mean_age_sq - mean_age * mean_age + _TREND_RIDGE
    )
    return total_weight or 1.0, mean_orders, max(0.0, mean_orders + slope * mean_age)
