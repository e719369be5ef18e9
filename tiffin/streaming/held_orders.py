"""Preserve fact table referential integrity by buffering orders until their dimension members are loaded."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tiffin.schema import DIMENSIONS, ORDERS, Dimension
from tiffin.sources.extracts import check_lines
from tiffin.sources.tables import read_dimensions, read_extract_lines
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.storage.location import Location
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, start_on_new_orders
from tiffin.warehouse.audits import member_id_sets, with_unknown_member_flags

DEFAULT_LOAD_DAY = date(2025, 12, 5)

_RELEASE_WRITER = "release"


class PendingOrderBuffer:
    """Writes each order to ``fact`` exactly once, with ``outcome`` set to "direct", or "released" if it was held.

    ``get_dimensions`` returns the current dimension tables. They may change between a crash and the retry,
    so each routing decision is persisted before the fact table is written, and retries reuse that decision.
    """

    def __init__(
        self,
        location: Location,
        fact: Sink,
        get_dimensions: Callable[[], Mapping[Dimension, DataFrame]],
    ) -> None:
        self._held = AppendTable(location / "held", ORDERS.schema)
        self._released = AppendTable(location / "released", ORDERS.schema)
        self._fact = fact
        self._dimensions = get_dimensions

    def admit(self, orders: DataFrame, load_id: LoadId) -> None:
        """Write new orders whose foreign keys all resolve to the fact table, and buffer the rest."""
        self._held.append(self._checked(orders).filter("NOT resolves"), load_id)
        resolved_orders = orders.join(
            self._held.read_load(load_id), "order_id", "left_anti"
        )
        self._fact.append(resolved_orders.withColumn("outcome", lit("direct")), load_id)

    def release(self) -> None:
        """Write pending orders whose foreign keys now resolve to the fact table.

        Call after each dimension load. Safe to call while the stream is running.
        """
        load_count = self._released.load_count()
        if load_count:
            self._store_release(LoadId(_RELEASE_WRITER, load_count - 1))
        self._released.append(
            self._checked(self.waiting()).filter("resolves"),
            LoadId(_RELEASE_WRITER, load_count),
        )
        self._store_release(LoadId(_RELEASE_WRITER, load_count))

    def waiting(self) -> DataFrame:
        return self._held.read().join(self._released.read(), "order_id", "left_anti")

    def _checked(self, orders: DataFrame) -> DataFrame:
        id_bitmaps = member_id_sets(self._dimensions())
        all_keys_resolve = " AND ".join(
            f"NOT unknown_{dimension.kind}" for dimension in id_bitmaps
        )
        return with_unknown_member_flags(orders, id_bitmaps).withColumn(
            "resolves", expr(all_keys_resolve)
        )

    def _store_release(self, load_id: LoadId) -> None:
        self._fact.append(
            self._released.read_load(load_id).withColumn("outcome", lit("released")),
            load_id,
        )


def start_order_buffering(
    records: DataFrame, buffer: PendingOrderBuffer, run: StreamRunConfig
) -> StreamingQuery:
    """Route the first record of each order with a non-null id through the pending order buffer."""
    return start_on_new_orders(
        decoded_orders(records).filter("order_id IS NOT NULL"), run, buffer.admit
    )


def release_held_orders(
    spark: SparkSession, data_dir: str, load_day: date = DEFAULT_LOAD_DAY
) -> DataFrame:
    """Return each streamed order with its outcome: written directly, released after the extract load, or still held."""
    replay = Replay.of(spark, data_dir, "held-orders")
    dim_tables = {
        dimension: AppendTable(replay.workspace / dimension.name, dimension.schema)
        for dimension in DIMENSIONS
    }
    fact = AppendTable(
        replay.workspace / ORDERS.name, f"{ORDERS.schema}, outcome string"
    )
    buffer = PendingOrderBuffer(
        replay.workspace,
        fact,
        lambda: {dimension: table.read() for dimension, table in dim_tables.items()},
    )

    def load_dimensions(rows: Mapping[Dimension, DataFrame]) -> None:
        append_all(
            [(dim_tables[dimension], rows[dimension]) for dimension in DIMENSIONS],
            LoadId(),
        )

    load_dimensions(read_dimensions(spark, data_dir))
    replay.release(before=load_day)
    start_order_buffering(
        replay.stream(), buffer, StreamRunConfig(replay.run.progress, interval=None)
    ).awaitTermination()

    extracts = read_extract_lines(spark, data_dir)
    load_dimensions(
        {
            dimension: check_lines(lines, dimension).filter("reason IS NULL")
            for dimension, lines in extracts.items()
        }
    )
    buffer.release()
    replay.feed(start_order_buffering(replay.stream(), buffer, replay.run))
    return fact.read().unionByName(buffer.waiting().withColumn("outcome", lit("held")))
