"""Predict the probability that a new order will be cancelled."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit

from tiffin.functions.orders import has_status
from tiffin.functions.times import timestamp_lit
from tiffin.models.evaluation import (
    DEFAULT_HOLDOUT_START,
    Measures,
    compute_roc_auc,
    mean_squared_error,
    round_prediction,
    report_metrics,
)
from tiffin.models.features import OrderFeatures
from tiffin.models.logistic import fit_logistic, with_probability
from tiffin.operators.joins import lookup
from tiffin.reports.orders import distinct_orders
from tiffin.schema import CANCELLED, DELIVERED, ORDERS, RESTAURANTS
from tiffin.sources.tables import read_table
from tiffin.storage.location import Location
from tiffin.storage.workspace import materialize, create_workspace
from tiffin.warehouse.members import with_attributes

_FEATURES = OrderFeatures(
    measures=("delivery_fee", "order_value", "restaurant_rating"),
    categories=("cuisine_type",),
)

# Smoothing prior: a restaurant's own history gets half the weight at about this many expected cancellations.
_PRIOR_CANCELLATIONS = 20


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on order attributes, with the odds scaled by the restaurant's cancellation history.

    Status, delivery time and tip are excluded to avoid leakage, as they are unknown when the order is placed.
    """

    regression: LogisticRegressionModel
    restaurant_factors: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> CancellationModel:
        """Fit on delivered or cancelled orders that have a was_cancelled label and restaurant attributes."""
        regression = fit_logistic(_FEATURES.examples(orders, "was_cancelled"))
        base_predictions = with_probability(regression, _FEATURES.of(orders), "chance")
        factor = (count_if("was_cancelled") + _PRIOR_CANCELLATIONS) / (
            F.sum("chance") + _PRIOR_CANCELLATIONS
        )
        return cls(
            regression,
            base_predictions.groupBy("restaurant_id").agg(factor.alias("factor")),
        )

    @classmethod
    def load(cls, model_dir: Location) -> CancellationModel:
        factors = model_dir.spark.read.parquet(f"{model_dir}/restaurant_factors")
        return cls(LogisticRegressionModel.load(f"{model_dir}/regression"), factors)

    def save(self, model_dir: Location) -> None:
        self.regression.save(f"{model_dir}/regression")
        self.restaurant_factors.write.parquet(f"{model_dir}/restaurant_factors")

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add cancel_chance. Unseen restaurants get the regression's unadjusted probability."""
        base_predictions = with_probability(
            self.regression, _FEATURES.of(orders), "chance"
        )
        scored = lookup(base_predictions, self.restaurant_factors, "restaurant_id")
        pos_weight = expr("chance * nvl(factor, 1)")
        neg_weight = 1 - col("chance")
        return scored.select(
            *orders.columns,
            round_prediction(pos_weight / (pos_weight + neg_weight)).alias(
                "cancel_chance"
            ),
        )


def backtest_cancellation(
    fact: DataFrame,
    restaurants: DataFrame,
    model_dir: Location,
    holdout_start: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train on delivered or cancelled orders before ``holdout_start`` and score the holdout with the saved model.

    The model, its metrics and the baseline metrics are written to ``model_dir``. The result is empty if there
    is no training data.
    """
    orders = distinct_orders(
        fact.filter(has_status(DELIVERED, CANCELLED)), "order_date"
    ).select(
        *("order_id", "restaurant_id", "order_date", "order_value", "delivery_fee"),
        has_status(CANCELLED).alias("was_cancelled"),
    )
    orders = materialize(
        with_attributes(
            orders, restaurants, RESTAURANTS, "cuisine_type", "restaurant_rating"
        )
    )
    is_held_out = col("order_date") >= timestamp_lit(holdout_start)
    train_df = orders.filter(~is_held_out)
    if train_df.isEmpty():
        predictions = train_df.withColumn("cancel_chance", lit(0.0))
    else:
        CancellationModel.fit(train_df).save(model_dir)
        predictions = materialize(
            CancellationModel.load(model_dir).predict(orders.filter(is_held_out))
        )
        report_metrics(model_dir, _measures(predictions, train_df))
    return predictions.select(
        "order_id", "order_date", "was_cancelled", "cancel_chance"
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Train on earlier orders and return cancellation probabilities for delivered or cancelled holdout orders."""
    fact = read_table(spark, data_dir, ORDERS)
    restaurants = read_table(spark, data_dir, RESTAURANTS)
    return backtest_cancellation(
        fact, restaurants, create_workspace(spark, "cancellation-model"), holdout_start
    )


def _measures(predictions: DataFrame, train_df: DataFrame) -> Measures:
    """Compute MSE and ROC AUC. The baselines are the training cancellation rate and a ranking by delivery fee."""
    base_rate = train_df.agg(avg(col("was_cancelled").cast("int"))).first()[0]
    errors = predictions.agg(
        mean_squared_error("cancel_chance", "was_cancelled").alias("model_mse"),
        mean_squared_error(lit(base_rate), "was_cancelled").alias("baseline_mse"),
    )
    scores = {"model_auc": col("cancel_chance"), "baseline_auc": col("delivery_fee")}
    return errors.first().asDict() | compute_roc_auc(
        predictions, "was_cancelled", scores
    )
