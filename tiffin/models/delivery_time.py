"""Predict an order's delivery time from the features available when it is placed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, expr, floor, lit, sqrt

from tiffin.functions.orders import in_valid_range
from tiffin.functions.times import timestamp_lit
from tiffin.models.evaluation import (
    DEFAULT_HOLDOUT_START,
    Measures,
    mean_squared_error,
    report_metrics,
)
from tiffin.models.features import OrderFeatures
from tiffin.operators.effects import fit_additive_effects
from tiffin.operators.joins import lookup
from tiffin.reports.orders import delivered_orders
from tiffin.schema import DRIVERS, ORDERS, RESTAURANTS, VALID_RANGES
from tiffin.sources.tables import read_table
from tiffin.storage.location import Location
from tiffin.storage.workspace import materialize, create_workspace
from tiffin.warehouse.members import with_attributes

_FEATURES = OrderFeatures(
    measures=("delivery_fee", "order_value", "driver_rating"),
    categories=("cuisine_type", "driver_vehicle_type"),
)
_DIMENSION_KEYS = ("restaurant_id", "driver_id")


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Linear regression on order attributes, plus additive per-restaurant and per-driver effects.

    The fee is a proxy for distance. The tip is excluded to avoid leakage, as it is only known after delivery.
    """

    regression: LinearRegressionModel
    paces: dict[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame) -> DeliveryTimeModel:
        """Fit on delivered orders enriched with restaurant and driver attributes."""
        train_df = _FEATURES.examples(orders, "delivery_time")
        regression = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        residuals = regression.transform(_FEATURES.of(orders)).selectExpr(
            "*", "delivery_time - prediction AS residual"
        )
        effects = fit_additive_effects(
            residuals, "residual", _DIMENSION_KEYS, sweeps=2, shrinkage=3
        ).effects
        return cls(
            regression,
            {key: effects[key].select(key, "effect") for key in _DIMENSION_KEYS},
        )

    @classmethod
    def load(cls, model_dir: Location) -> DeliveryTimeModel:
        effects = {
            key: model_dir.spark.read.parquet(f"{model_dir}/pace_by_{key}")
            for key in _DIMENSION_KEYS
        }
        return cls(LinearRegressionModel.load(f"{model_dir}/regression"), effects)

    def save(self, model_dir: Location) -> None:
        self.regression.save(f"{model_dir}/regression")
        for key, effect_df in self.paces.items():
            effect_df.write.parquet(f"{model_dir}/pace_by_{key}")

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add predicted_minutes, clamped to the valid range and rounded to two decimals. Unseen keys get zero effect."""
        scored = self.regression.transform(_FEATURES.of(orders))
        for key, effect_df in self.paces.items():
            adjusted = expr("prediction + nvl(effect, 0)")
            scored = (
                lookup(scored, effect_df, key)
                .withColumn("prediction", adjusted)
                .drop("effect")
            )
        lower, upper = VALID_RANGES["delivery_time"]
        minutes = expr(f"round(least(greatest(prediction, {lower}), {upper}), 2)")
        return scored.select(*orders.columns, minutes.alias("predicted_minutes"))


def backtest_delivery_time(
    fact: DataFrame,
    restaurants: DataFrame,
    drivers: DataFrame,
    model_dir: Location,
    holdout_start: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train on the deliveries before ``holdout_start`` and score the holdout with the saved model.

    The model, its RMSE and that of a group-mean baseline are written to ``model_dir``. The result is empty if
    there is no training data.
    """
    orders = delivered_orders(
        fact.filter(in_valid_range("delivery_time")), "order_date"
    )
    orders = with_attributes(orders, restaurants, RESTAURANTS, "cuisine_type")
    orders = with_attributes(
        orders, drivers, DRIVERS, "driver_vehicle_type", "driver_rating"
    )
    orders = materialize(orders.drop("customer_id", "tip_amount", "order_status"))
    is_held_out = col("order_date") >= timestamp_lit(holdout_start)
    train_df = orders.filter(~is_held_out)
    if train_df.isEmpty():
        predictions = train_df.withColumn("predicted_minutes", lit(0.0))
    else:
        DeliveryTimeModel.fit(train_df).save(model_dir)
        predictions = materialize(
            DeliveryTimeModel.load(model_dir).predict(orders.filter(is_held_out))
        )
        report_metrics(model_dir, _errors(predictions, train_df))
    return predictions.select(
        "order_id", "order_date", "delivery_time", "predicted_minutes"
    )


def predict_delivery_time(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Train on earlier orders and return predicted and actual delivery times for the holdout orders."""
    tables = (
        read_table(spark, data_dir, table) for table in (ORDERS, RESTAURANTS, DRIVERS)
    )
    return backtest_delivery_time(
        *tables, create_workspace(spark, "delivery-time-model"), holdout_start
    )


def _errors(predictions: DataFrame, train_df: DataFrame) -> Measures:
    """Compute RMSE. The baseline is the training mean by vehicle type and floored fee, or else the global mean."""
    group_cols = ("driver_vehicle_type", "whole_fee")
    fee_bucket = floor("delivery_fee")
    means = (
        train_df.withColumn("whole_fee", fee_bucket)
        .groupBy(*group_cols)
        .agg(avg("delivery_time").alias("group_mean"))
    )
    baseline = coalesce(
        "group_mean", lit(train_df.agg(avg("delivery_time")).first()[0])
    )
    errors = lookup(
        predictions.withColumn("whole_fee", fee_bucket), means, *group_cols
    ).agg(
        sqrt(mean_squared_error("predicted_minutes", "delivery_time")).alias(
            "model_rmse"
        ),
        sqrt(mean_squared_error(baseline, "delivery_time")).alias("baseline_rmse"),
    )
    return errors.first().asDict()
