"""Live summary of each restaurant's orders by status: processing, on the way, delivered or cancelled.

Each order is counted once, using its *current* record: the one with the highest stage, with ties broken by latest
arrival. When the current record changes, the old one is retracted by an entry with the opposite sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import has_status, sum_amount, stage
from tiffin.schema import CANCELLED, DELIVERED, ON_THE_WAY, PROCESSING
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import LoadId, append_all
from tiffin.storage.location import Location
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import CurrentRecords, decoded_orders, most_advanced

_COLUMNS = ("order_id", "restaurant_id", "order_date", "order_value", "order_status")
_STATUS_BY_COUNT_COLUMN = {
    "processing_count": PROCESSING,
    "on_the_way_count": ON_THE_WAY,
    "delivered_count": DELIVERED,
    "cancelled_count": CANCELLED,
}


class OpenOrderSummary:
    """Order status summary with one row per restaurant.

    A min aggregate does not support retraction, so open orders are counted per order date until they close.
    """

    def __init__(self, location: Location) -> None:
        count_fields = ", ".join(f"{name} bigint" for name in _STATUS_BY_COUNT_COLUMN)
        schema = f"restaurant_id bigint, open_date timestamp_ntz, {count_fields}, open_value decimal(18,2)"
        self._entries = IncrementalTable(
            location, schema, _net_entries, "restaurant_id"
        )

    def append(self, signed_orders: DataFrame, load_id: LoadId) -> None:
        """Add orders whose ``sign`` is 1 and retract those whose ``sign`` is -1."""
        sign = col("sign")
        is_open = has_status(PROCESSING, ON_THE_WAY)
        entries = signed_orders.select(
            "restaurant_id",
            when(is_open, col("order_date")).alias("open_date"),
            *(
                when(has_status(status), sign).otherwise(0).alias(name)
                for name, status in _STATUS_BY_COUNT_COLUMN.items()
            ),
            when(is_open, sign * col("order_value")).alias("open_value"),
        )
        self._entries.append(entries, load_id)

    def read(self) -> DataFrame:
        return (
            self._entries.read()
            .groupBy("restaurant_id")
            .agg(*_totals(), F.min("open_date").alias("oldest_open_date"))
        )


def start_board(
    records: DataFrame, board: OpenOrderSummary, run: StreamRunConfig
) -> StreamingQuery:
    """Update the summary after each micro-batch, ignoring records with a null id or unknown status."""
    state = CurrentRecords(run.progress / "current", _COLUMNS)

    def process_batch(orders: DataFrame, load_id: LoadId) -> None:
        previous = state.before(orders, load_id)
        updated = most_advanced(previous.unionByName(orders))
        signed_orders = updated.withColumn("sign", lit(1)).unionByName(
            previous.withColumn("sign", lit(-1))
        )
        append_all([(board, signed_orders), (state, orders)], load_id)

    return run.start(
        decoded_orders(records, _COLUMNS).filter(isnotnull("order_id") & (stage() > 0)),
        process_batch,
    )


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return the final summary of open and closed orders per restaurant."""
    replay = Replay.of(spark, data_dir, "open-orders")
    summary = OpenOrderSummary(replay.workspace / "board")
    replay.feed(start_board(replay.stream(), summary, replay.run))
    return summary.read()


def _totals() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _STATUS_BY_COUNT_COLUMN),
        sum_amount("open_value").alias("open_value"),
    ]


def _net_entries(entries: DataFrame) -> DataFrame:
    any_nonzero = " OR ".join(
        f"{name} != 0" for name in (*_STATUS_BY_COUNT_COLUMN, "open_value")
    )
    return (
        entries.groupBy("restaurant_id", "open_date")
        .agg(*_totals())
        .filter(any_nonzero)
    )
