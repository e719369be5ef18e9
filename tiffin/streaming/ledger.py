"""An append-only revenue ledger. Cancellations and corrections add new entries; existing entries are immutable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import amount_paid, has_status, stage
from tiffin.functions.records import with_arrival_columns
from tiffin.operators.running import running_max, with_running_aggregates
from tiffin.schema import CANCELLED
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import CurrentRecords, status_sort_key, decoded_orders

LEDGER_SCHEMA = (
    "sequence_number bigint, entry_kind string, order_id bigint, arrived_at timestamp_ntz, "
    "restaurant_id bigint, amount decimal(10,2)"
)

_COLUMNS = (
    "order_id",
    "restaurant_id",
    "order_value",
    "delivery_fee",
    "tip_amount",
    "order_status",
)


def ledger_entries(orders: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Build ledger entries for new records, given each order's current record before the batch.

    A record's charge is its restaurant and amount paid, or null if it is cancelled. A record is ignored if an
    earlier one reached a higher stage. A record that changes the charge reverses the old one and books the new
    one, so an order's entries always sum to its current charge.
    """
    charge = when(
        ~has_status(CANCELLED), struct("restaurant_id", amount_paid().alias("amount"))
    )
    ranked_charge = struct(
        status_sort_key().alias("rank"), charge.alias("charge")
    ).alias("own")
    records = previous_state.withColumn("is_new", lit(False)).unionByName(
        orders.withColumn("is_new", lit(True))
    )
    history = records.select("order_id", "is_new", "arrival", ranked_charge)
    entries_expr = "stack(2, 'reversal', previous.charge, -1, 'booking', own.charge, 1) AS (entry_kind, charge, sign)"
    return (
        with_running_aggregates(
            history,
            ["order_id"],
            ["is_new", "arrival"],
            {"previous": running_max("own")},
        )
        .filter(
            "is_new AND nvl(own.rank > previous.rank, true) AND NOT own.charge <=> previous.charge"
        )
        .selectExpr("order_id", "arrival", entries_expr)
        .filter("charge IS NOT NULL")
        .selectExpr(
            "*",
            "charge.restaurant_id",
            "CAST(sign * charge.amount AS DECIMAL(10,2)) AS amount",
        )
        .transform(with_arrival_columns)
    )


def start_ledger(
    records: DataFrame, ledger: Sink, run: StreamRunConfig
) -> StreamingQuery:
    """Append each entry exactly once to a ``LEDGER_SCHEMA`` table, ignoring records with a null id or unknown status."""
    state = CurrentRecords(run.progress / "current", _COLUMNS)

    def process_batch(orders: DataFrame, load_id: LoadId) -> None:
        append_all(
            [
                (ledger, ledger_entries(orders, state.before(orders, load_id))),
                (state, orders),
            ],
            load_id,
        )

    return run.start(
        decoded_orders(records, _COLUMNS).filter(isnotnull("order_id") & (stage() > 0)),
        process_batch,
    )


def post_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream into a new ledger and return its bookings and reversals."""
    replay = Replay.of(spark, data_dir, "ledger")
    ledger = AppendTable(replay.workspace / "ledger", LEDGER_SCHEMA)
    replay.feed(start_ledger(replay.stream(), ledger, replay.run))
    return ledger.read()
