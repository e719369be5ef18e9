"""Upsert order status changes into the fact table without reverting an order to an earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import stage
from tiffin.operators.id_sets import build_id_bitmap, with_ids, with_membership_flag
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, decoded_schema, most_advanced


class CurrentOrders:
    """A fact table that supports upserts. Each row's ``outcome`` is kept (from the seed), inserted or replaced.

    The table is merge-on-read, so the seed is never rewritten. A merge stores one row per order, and superseded
    rows are filtered out at read time.
    """

    def __init__(self, location: Location) -> None:
        self._seed = AppendTable(location / "seed", ORDERS.schema)
        self._merged = IncrementalTable(
            location / "merged",
            decoded_schema(ORDERS.columns),
            most_advanced,
            "order_id",
        )

    def seed(self, fact_df: DataFrame) -> None:
        """Initialize the table with a copy of ``fact_df``, unless it is already seeded."""
        self._seed.append(fact_df, LoadId("seed"))

    def merge(self, orders: DataFrame, load_id: LoadId) -> None:
        """Upsert each order's highest-stage record, replacing all existing rows with its id.

        Ties are broken by latest arrival. An existing row is retained only if it has a higher stage, or has the
        same stage and is at least as recent. Merges are therefore idempotent and independent of micro-batch
        order.
        """
        self._merged.append(orders, load_id)

    def read(self) -> DataFrame:
        """Return the ten order columns and outcome of each current row. On a tie, updates replace seed rows."""
        seed_df = self._seed.read()
        updates = self._merged.read()
        matched_seed = with_ids(
            seed_df, "order_id", build_id_bitmap(updates, "order_id")
        )
        upserted = (
            updates.join(
                matched_seed.groupBy("order_id").agg(
                    F.max(stage()).alias("seeded_stage")
                ),
                "order_id",
                "left",
            )
            .filter(isnull("seeded_stage") | (stage() >= col("seeded_stage")))
            .select(
                *ORDERS.columns,
                expr("nvl2(seeded_stage, 'replaced', 'inserted') AS outcome"),
            )
        )
        retained = with_membership_flag(
            seed_df, "order_id", build_id_bitmap(upserted, "order_id"), "is_replaced"
        ).filter("NOT is_replaced")
        return upserted.unionByName(
            retained.select(*ORDERS.columns, lit("kept").alias("outcome"))
        )


def start_upsert(
    records: DataFrame, table: CurrentOrders, run: StreamRunConfig
) -> StreamingQuery:
    """Merge every micro-batch into the table. Records without an order id are ignored."""
    return run.start(
        decoded_orders(records).filter("order_id IS NOT NULL"),
        table.merge,
        single_use=True,
    )


def upsert_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire stored stream into a copy of the fact table and return the result."""
    replay = Replay.of(spark, data_dir, "upsert")
    table = CurrentOrders(replay.workspace / ORDERS.name)
    table.seed(read_table(spark, data_dir, ORDERS))
    replay.feed(start_upsert(replay.stream(), table, replay.run))
    return table.read()
