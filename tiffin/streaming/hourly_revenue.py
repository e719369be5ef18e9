"""Streaming hourly order counts and revenue per restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import sum_amount
from tiffin.functions.times import hour_start
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import Sink
from tiffin.storage.location import Location
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, start_on_new_orders


def hourly_revenue_table(location: Location) -> IncrementalTable:
    """Return the hourly revenue table, with one row per restaurant and clock hour."""
    schema = (
        "restaurant_id bigint, hour_start timestamp_ntz, order_count bigint, "
        "total_value decimal(18,2), total_fees decimal(18,2), max_value decimal(8,2)"
    )
    return IncrementalTable(location, schema, _aggregate_hourly_totals, "hour_start")


def start_hourly_revenue(
    records: DataFrame, totals: Sink, run: StreamRunConfig
) -> StreamingQuery:
    """Add each order's first record to the totals for its restaurant and hour, regardless of lateness."""
    orders = decoded_orders(
        records,
        ["order_id", "restaurant_id", "order_date", "order_value", "delivery_fee"],
    )
    return start_on_new_orders(
        orders,
        run,
        lambda batch, load_id: totals.append(_contributions(batch), load_id),
    )


def stream_restaurant_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return the final hourly totals per restaurant."""
    replay = Replay.of(spark, data_dir, "hourly-revenue")
    totals = hourly_revenue_table(replay.workspace / "totals")
    replay.feed(start_hourly_revenue(replay.stream(), totals, replay.run))
    return totals.read()


def _contributions(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset=["order_id", "restaurant_id", "order_date"]).select(
        "restaurant_id",
        hour_start("order_date").alias("hour_start"),
        lit(1).alias("order_count"),
        col("order_value").alias("total_value"),
        col("delivery_fee").alias("total_fees"),
        col("order_value").alias("max_value"),
    )


def _aggregate_hourly_totals(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("restaurant_id", "hour_start").agg(
        F.sum("order_count").alias("order_count"),
        sum_amount("total_value").alias("total_value"),
        sum_amount("total_fees").alias("total_fees"),
        F.max("max_value").alias("max_value"),
    )
