"""Order cancellation rate per cuisine over a one-hour window that slides every fifteen minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import has_status
from tiffin.operators.joins import lookup, prepare_lookup_table
from tiffin.schema import CANCELLED, RESTAURANTS
from tiffin.sources.tables import read_table
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.storage.location import Location
from tiffin.storage.workspace import materialize
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, state_table
from tiffin.warehouse.members import member_attributes

_ORDER_WINDOW_KEYS = ("order_id", "window_start", "cuisine_type")
_ORDER_WINDOW_SCHEMA = "order_id bigint, window_start timestamp_ntz, cuisine_type string, cancelled boolean"


def cancellation_rate_table(location: Location) -> IncrementalTable:
    """Return the cancellation rate table, with one row per window and cuisine."""
    schema = (
        "window_start timestamp_ntz, cuisine_type string, "
        "order_count bigint, cancelled_count bigint, cancel_rate double"
    )
    return IncrementalTable(location, schema, _aggregate_rates, "window_start")


def start_cancellation_rate(
    records: DataFrame,
    restaurants: DataFrame,
    rates: Sink,
    run: StreamRunConfig,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Count distinct orders and cancelled orders per cuisine in sliding windows of arrival time.

    Only an order's first occurrence and first cancellation in a window change the counts. Windows never
    close, so a shard can lag arbitrarily far behind the others.
    """
    cuisines = prepare_lookup_table(
        member_attributes(restaurants, RESTAURANTS, "cuisine_type")
    )
    state = state_table(
        run.progress / "sightings", _ORDER_WINDOW_SCHEMA, _deduplicate_per_window
    )

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        windowed = batch.withColumn(
            "window", window("arrival.arrived_at", window_duration, slide_duration)
        )
        enriched = lookup(windowed, cuisines, "restaurant_id").withColumns(
            {"window_start": col("window.start"), "cancelled": has_status(CANCELLED)}
        )
        order_windows = materialize(_deduplicate_per_window(enriched))
        previous = _deduplicate_per_window(
            state.changes_before(load_id, near=order_windows)
        )
        changes = lookup(
            order_windows,
            previous.withColumnRenamed("cancelled", "was_cancelled"),
            *_ORDER_WINDOW_KEYS,
        ).selectExpr(
            "*",
            "BIGINT(was_cancelled IS NULL) AS order_count",
            "BIGINT(cancelled AND was_cancelled IS NOT TRUE) AS cancelled_count",
        )
        append_all([(rates, changes), (state, order_windows)], load_id)

    orders = decoded_orders(
        records, ["order_id", "restaurant_id", "order_status"]
    ).filter("order_id IS NOT NULL")
    return run.start(orders, process_batch, single_use=True)


def stream_cuisine_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return the cancellation rate per cuisine and window, including partial windows."""
    replay = Replay.of(spark, data_dir, "cancellation-rate")
    rates = cancellation_rate_table(replay.workspace / "rates")
    replay.feed(
        start_cancellation_rate(
            replay.stream(), read_table(spark, data_dir, RESTAURANTS), rates, replay.run
        )
    )
    return rates.read()


def _deduplicate_per_window(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_ORDER_WINDOW_KEYS).agg(
        bool_or("cancelled").alias("cancelled")
    )


def _aggregate_rates(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("window_start", "cuisine_type")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("cancelled_count").alias("cancelled_count"),
        )
        .withColumn("cancel_rate", try_divide("cancelled_count", "order_count"))
    )
