"""Predict customer churn, defined as placing no order within the forecast horizon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, var_pop

from tiffin.functions.times import timestamp_lit, seconds_between
from tiffin.models.evaluation import (
    Measures,
    compute_roc_auc,
    mean_squared_error,
    round_prediction,
    report_metrics,
)
from tiffin.models.logistic import fit_logistic, with_probability
from tiffin.reports.orders import distinct_orders
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_table
from tiffin.storage.location import Location
from tiffin.storage.workspace import materialize, create_workspace

DEFAULT_FORECAST_TIME = datetime(2025, 11, 3)
DEFAULT_HORIZON = timedelta(days=28)

_COLD_START_PROBABILITY_EXPR = "1 - exp(-idle)"


def customer_histories(
    orders: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build per-customer features from orders before ``as_of``, and a churn label for the following ``horizon``.

    Time is measured in units of the horizon. The features capture frequency and recency rather than totals, so
    they are comparable between short and long histories.
    """
    age = seconds_between("order_date", timestamp_lit(as_of)) / horizon.total_seconds()
    log_recency = "ln(0.1 + least(idle, 4))"
    log_frequency = "ln(past_orders / (least(first_age - idle, 4) + 0.5))"
    features = expr(
        f"array({log_recency}, least(idle, 4), {log_frequency}, ln(1 + recent_weight))"
    )
    return (
        orders.withColumn("age", age)
        .groupBy("customer_id")
        .agg(
            expr("count_if(age > 0) AS past_orders"),
            expr("max(order_date) FILTER (WHERE age > 0) AS last_order_date"),
            expr("min(age) FILTER (WHERE age > 0) AS idle"),
            expr("max(age) AS first_age"),
            expr("sum(exp(-2 * age)) FILTER (WHERE age > 0) AS recent_weight"),
            expr("NOT bool_or(age <= 0 AND age > -1) AS churned"),
        )
        .filter("past_orders > 0")
        .withColumn("features", array_to_vector(features))
    )


def backtest_churn(
    fact: DataFrame,
    model_dir: Location,
    as_of: datetime = DEFAULT_FORECAST_TIME,
    horizon: timedelta = DEFAULT_HORIZON,
) -> DataFrame:
    """Predict churn within the horizon after ``as_of`` and return the predictions with the actual outcomes.

    The model is trained on a snapshot from one horizon earlier, so its label window ends where the forecast begins.
    The model and its metrics are written to ``model_dir``. If the history is too short to train on, the saved model
    is a cold-start heuristic whose probability increases with the time since the last order.
    """
    orders = materialize(
        distinct_orders(fact, "customer_id", "order_date").select(
            "customer_id", "order_date"
        )
    )
    train_df = customer_histories(orders, as_of - horizon, horizon)
    train_df = materialize(
        train_df.selectExpr("features", "CAST(churned AS DOUBLE) AS label")
    )
    customer_features = customer_histories(orders, as_of, horizon)
    if train_df.isEmpty():
        (model_dir / "rule.json").write_json({"chance": _COLD_START_PROBABILITY_EXPR})
        predictions = customer_features.withColumn(
            "chance", expr(_COLD_START_PROBABILITY_EXPR)
        )
    else:
        model = fit_logistic(train_df)
        model.save(f"{model_dir}/regression")
        predictions = with_probability(model, customer_features, "chance")
    probability = round_prediction(col("chance")).alias("churn_chance")
    predictions = materialize(
        predictions.select(
            "customer_id",
            "past_orders",
            "last_order_date",
            "churned",
            probability,
            "idle",
        )
    )
    report_metrics(model_dir, _measures(predictions))
    return predictions.drop("idle")


def predict_customer_churn(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_FORECAST_TIME
) -> DataFrame:
    """Return each customer's four-week churn probability and the actual outcome."""
    return backtest_churn(
        read_table(spark, data_dir, ORDERS),
        create_workspace(spark, "churn-model"),
        as_of,
    )


def _measures(predictions: DataFrame) -> Measures:
    """Compute MSE and ROC AUC. The baselines are the best constant probability and a ranking by recency."""
    errors = predictions.agg(
        mean_squared_error("churn_chance", "churned").alias("model_mse"),
        var_pop(col("churned").cast("int")).alias("baseline_mse"),
    )
    scores = {"model_auc": col("churn_chance"), "baseline_auc": col("idle")}
    return errors.first().asDict() | compute_roc_auc(predictions, "churned", scores)
