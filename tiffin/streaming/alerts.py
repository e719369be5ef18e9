"""Streaming alerts for overdue orders and customer order bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import cents, from_cents, has_status
from tiffin.functions.records import with_arrival_columns
from tiffin.functions.times import interval_lit
from tiffin.operators.running import running_sum, with_running_aggregates
from tiffin.schema import CANCELLED, DELIVERED, PROCESSING
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.storage.versioned_table import VersionedTable
from tiffin.storage.workspace import materialize
from tiffin.streaming.recent import RecentRows
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import SeenIds, decoded_orders, start_on_new_orders

OVERDUE_SCHEMA = "order_id bigint, restaurant_id bigint, driver_id bigint, opened_at timestamp_ntz, due_at timestamp_ntz"
BURST_SCHEMA = "order_id bigint, customer_id bigint, arrived_at timestamp_ntz, recent_orders bigint, recent_value decimal(18,2)"


def start_overdue_alerts(
    records: DataFrame,
    alerts: Sink,
    run: StreamRunConfig,
    allowed: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append one alert for each order that is not delivered or cancelled within ``allowed`` of being opened.

    An order is opened by its first Processing record. It stays in a small state table until the stream's latest
    arrival time passes its due time, so the alert fires even if no further records arrive for that order.
    """
    pending_table = VersionedTable(run.progress / "waiting", OVERDUE_SCHEMA)
    opened_ids = SeenIds(run.progress / "opened")

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        opened = batch.filter("opened_at IS NOT NULL").select(
            "order_id", "restaurant_id", "driver_id", "opened_at"
        )
        newly_opened = opened_ids.unseen(opened, load_id)
        candidates = (
            pending_table.read()
            .unionByName(
                newly_opened.withColumn(
                    "due_at", col("opened_at") + interval_lit(allowed)
                )
            )
            .join(batch.select("order_id", "closed_at"), "order_id", "left")
            .filter("closed_at IS NULL OR closed_at > due_at")
        )
        is_overdue = col("due_at") < batch.agg(F.max("last_arrival")).scalar()
        append_all(
            [(alerts, candidates.filter(is_overdue)), (opened_ids, opened)], load_id
        )
        pending_table.replace(candidates.filter(~is_overdue), load_id)

    return run.start(_order_milestones(records), process_batch)


def with_recent_orders(orders: DataFrame, span: timedelta) -> DataFrame:
    """Add the customer's rolling order count and value over the ``span`` ending at each order's arrival.

    Each order is added to a running total on arrival and subtracted ``span`` later. Unlike a sliding window
    frame, this runs in linear time and is distributed across tasks, even when the data is skewed by customer.
    """
    is_expiry = col("leaves")
    arrived_at = col("arrival.arrived_at")
    sign = when(is_expiry, -1).otherwise(1)
    events = orders.withColumn("leaves", explode(lit([False, True]))).withColumns(
        {
            "event_at": when(is_expiry, arrived_at + interval_lit(span)).otherwise(
                arrived_at
            ),
            "order_step": sign,
            "cent_step": sign * zeroifnull(cents("order_value")),
        }
    )
    aggregates = {
        "orders_before": running_sum("order_step"),
        "cents_before": running_sum("cent_step"),
    }
    return (
        with_running_aggregates(
            events, ["customer_id"], ["event_at", "leaves", "arrival"], aggregates
        )
        .filter(~is_expiry)
        .select(
            *orders.columns,
            (col("orders_before") + 1).alias("recent_orders"),
            from_cents(col("cents_before") + col("cent_step")).alias("recent_value"),
        )
    )


def start_burst_alerts(
    records: DataFrame,
    alerts: Sink,
    run: StreamRunConfig,
    span: timedelta = timedelta(minutes=10),
    min_orders: int = 3,
) -> StreamingQuery:
    """Append one alert for each order that brings its customer's count within ``span`` to ``min_orders`` or more."""
    columns = ("order_id", "customer_id", "order_value")
    lookback = RecentRows(run.progress / "recent", columns, span)

    def process_batch(new_orders: DataFrame, load_id: LoadId) -> None:
        batch = materialize(new_orders.filter("customer_id IS NOT NULL"))
        if not batch.isEmpty():
            rolling_totals = with_arrival_columns(
                with_recent_orders(lookback.before(batch), span)
            )
            alerts.append(
                rolling_totals.filter(f"is_new AND recent_orders >= {min_orders}"),
                load_id,
            )
            lookback.advance(batch, load_id)

    return start_on_new_orders(
        decoded_orders(records, columns).filter("order_id IS NOT NULL"),
        run,
        process_batch,
    )


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return alerts for orders still open an hour after being opened."""
    replay = Replay.of(spark, data_dir, "overdue-orders")
    alerts = AppendTable(replay.workspace / "alerts", OVERDUE_SCHEMA)
    replay.feed(start_overdue_alerts(replay.stream(), alerts, replay.run))
    return alerts.read()


def stream_customer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return alerts for customers with three or more distinct orders in ten minutes."""
    replay = Replay.of(spark, data_dir, "customer-bursts")
    alerts = AppendTable(replay.workspace / "alerts", BURST_SCHEMA)
    replay.feed(start_burst_alerts(replay.stream(), alerts, replay.run))
    return alerts.read()


def _order_milestones(records: DataFrame) -> DataFrame:
    """Return the opening record, first close time and latest arrival so far for each order id in a micro-batch.

    The aggregates are kept in the state store. Records with a null id never open an order, but their arrival
    times still advance stream time.
    """
    is_opening = has_status(PROCESSING) & isnotnull("order_id")
    return (
        decoded_orders(
            records, ["order_id", "restaurant_id", "driver_id", "order_status"]
        )
        .groupBy("order_id")
        .agg(
            F.min(
                when(is_opening, struct("arrival", "restaurant_id", "driver_id"))
            ).alias("opening"),
            F.min(
                when(has_status(DELIVERED, CANCELLED), col("arrival.arrived_at"))
            ).alias("closed_at"),
            F.max("arrival.arrived_at").alias("last_arrival"),
        )
        .select(
            *(
                "order_id",
                "opening.restaurant_id",
                "opening.driver_id",
                "closed_at",
                "last_arrival",
            ),
            col("opening.arrival.arrived_at").alias("opened_at"),
        )
    )
