"""Reports on deliveries and delivery drivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, hour

from tiffin.functions.orders import delivered_at, has_status, in_valid_range, sum_amount
from tiffin.functions.times import week_start
from tiffin.operators.effects import fit_additive_effects
from tiffin.operators.groups import union_all
from tiffin.operators.intervals import overlapping_pairs
from tiffin.reports.orders import delivered_orders
from tiffin.schema import DELIVERED, DRIVERS, ORDERS, RESTAURANTS
from tiffin.sources.tables import read_table
from tiffin.warehouse.members import as_members, with_attributes


def weekly_earnings(fact: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute weekly deliveries, fees, tips and earnings per delivery hour by driver, including unknown drivers."""
    weekly_totals = (
        delivered_orders(fact, "driver_id", "order_date")
        .groupBy("driver_id", week_start("order_date").alias("week_start"))
        .agg(
            count("*").alias("delivery_count"),
            sum_amount("delivery_fee").alias("fees"),
            sum_amount("tip_amount").alias("tips"),
            expr("sum(greatest(delivery_time, 0)) AS delivery_minutes"),
        )
    )
    return with_attributes(weekly_totals, drivers, DRIVERS, "driver_name").selectExpr(
        *("driver_id", "week_start", "driver_name", "delivery_count", "fees", "tips"),
        "CAST(fees + tips AS DECIMAL(18,2)) AS earnings",
        "delivery_minutes",
        "try_divide(CAST(60 * (fees + tips) AS DOUBLE), delivery_minutes) AS earnings_per_hour",
    )


def compute_delivery_time_percentiles(
    fact: DataFrame, drivers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank delivery time percentiles by vehicle type and hour of day.

    Delivery times are whole minutes, so only a per-minute histogram needs to be sorted.
    """
    group_cols = ("driver_vehicle_type", "order_hour")
    orders = delivered_orders(fact.filter("delivery_time > 0"), "order_date")
    orders = orders.withColumn("order_hour", hour("order_date"))
    histogram = (
        with_attributes(orders, drivers, DRIVERS, "driver_vehicle_type")
        .groupBy(*group_cols, "delivery_time")
        .count()
    )
    window = Window.partitionBy(*group_cols)
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(window.orderBy("delivery_time"))
        )
        .withColumn("total", F.sum("count").over(window))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("delivery_count"),
            expr("sum(delivery_time * count) / sum(count) AS mean_minutes"),
            *(
                expr(
                    f"min(delivery_time) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}"
                )
                for p in percentiles
            ),
            F.max("delivery_time").alias("max_minutes"),
        )
    )


def simultaneous_deliveries(fact: DataFrame) -> DataFrame:
    """Return pairs of distinct delivered orders that overlap in time for a driver, with the overlap interval."""
    deliveries = (
        fact.filter(has_status(DELIVERED) & (col("delivery_time") > 0))
        .select(
            "driver_id",
            "order_id",
            col("order_date").alias("starts_at"),
            delivered_at().alias("ends_at"),
        )
        .dropna()
        .distinct()
    )
    return overlapping_pairs(deliveries, "driver_id", "order_id").selectExpr(
        "driver_id",
        "least(earlier.order_id, later.order_id) AS first_order_id",
        "greatest(earlier.order_id, later.order_id) AS second_order_id",
        "later.starts_at AS overlap_start",
        "least(earlier.ends_at, later.ends_at) AS overlap_end",
    )


def adjusted_delivery_times(
    fact: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute mean delivery time per restaurant and per driver, both raw and adjusted for the other's effect."""
    orders = delivered_orders(
        fact.filter(in_valid_range("delivery_time")), "restaurant_id", "driver_id"
    )
    model = fit_additive_effects(
        orders, "delivery_time", ("restaurant_id", "driver_id"), iterations, shrinkage
    )
    columns = (
        "row_count AS order_count",
        "mean AS mean_minutes",
        f"{model.mean!r}D + effect AS adjusted_minutes",
    )
    return union_all(
        as_members(model.effects[dim.key], dim, *columns)
        for dim in (RESTAURANTS, DRIVERS)
    )


def driver_weekly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly earnings per delivery driver from deduplicated orders."""
    return weekly_earnings(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, DRIVERS)
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p50, p90 and p99 delivery times by vehicle type and hour."""
    return compute_delivery_time_percentiles(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, DRIVERS)
    )


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of stored orders that the same driver was delivering concurrently."""
    return simultaneous_deliveries(read_table(spark, data_dir, ORDERS))


def separate_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute delivery delays to restaurants and drivers, using ten fitting iterations over the stored orders."""
    return adjusted_delivery_times(read_table(spark, data_dir, ORDERS))
