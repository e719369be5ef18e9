"""State that streaming jobs persist across micro-batches.

State is stored in the job's progress directory, versioned by the id of the micro-batch that wrote it. A batch reads
only state from earlier batches, so replaying it after a crash is deterministic and independent of wall-clock time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.orders import stage
from tiffin.functions.payloads import with_order_fields
from tiffin.functions.records import ARRIVAL_TYPE, arrival
from tiffin.functions.times import MICROSECOND, epoch_micros, from_epoch_micros
from tiffin.operators.groups import first_per_key
from tiffin.operators.id_sets import ID_BITMAP_SCHEMA, united
from tiffin.operators.joins import lookup
from tiffin.schema import ORDERS
from tiffin.session import run_concurrently
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location
from tiffin.storage.workspace import cached
from tiffin.streaming.run import BatchHandler, StreamRunConfig

# An order id's position in an id bitmap. No id maps to word 2 ** 62, so it serves as the sentinel for null.
_WORD_INDEX_EXPR = f"nvl(shiftright(order_id, 6), {2**62})"
_BIT_MASK_EXPR = "shiftleft(1L, CAST(nvl(order_id, 0) & 63 AS INT))"


def decoded_orders(
    records: DataFrame, columns: Sequence[str] = tuple(ORDERS.columns)
) -> DataFrame:
    """Decode each record into the given order columns plus ``arrival``."""
    return with_order_fields(records, columns).select(*columns, arrival(records))


def state_table(
    location: Location, schema: str, combine: Callable, key: str = "order_id"
) -> IncrementalTable:
    """Return a state table. Only its own job reads it, so files superseded by compaction need no retention."""
    return IncrementalTable(location, schema, combine, key, retention=timedelta(0))


class BatchNotes:
    """Stores one integer per micro-batch. Empty batches may have no entry."""

    def __init__(self, location: Location) -> None:
        self._location = location

    def save(self, batch_id: int, value: int | None) -> None:
        (self._location / f"{batch_id}.json").remember(value)

    def latest(self, batch_id: int) -> int | None:
        """Return the latest value saved at or before ``batch_id``."""
        paths = (
            self._location / f"{candidate_id}.json"
            for candidate_id in range(batch_id, -1, -1)
        )
        return next((path.read_json() for path in paths if path.exists()), None)


class Watermark:
    """Tracks the running maximum order_date per micro-batch and derives the late-data cutoff from it."""

    def __init__(self, location: Location, allowed_lateness: timedelta) -> None:
        self._newest = BatchNotes(location)
        self._lateness = allowed_lateness

    def cutoff(self, load_id: LoadId) -> Column:
        """Return the batch's late-data cutoff, or null if there is none yet.

        This is the maximum order_date before the previous batch, truncated to milliseconds, minus the allowed lateness.
        """
        max_micros = self._newest.latest(load_id.number - 2)
        cutoff_micros = (
            None
            if max_micros is None
            else max_micros - max_micros % 1000 - self._lateness // MICROSECOND
        )
        return from_epoch_micros(lit(cutoff_micros).cast("bigint"))

    def is_late(self, load_id: LoadId) -> Column:
        """Return whether order_date is at or before the batch's cutoff; false if either is null."""
        return (col("order_date") <= self.cutoff(load_id)).eqNullSafe(True)

    def append(self, orders: DataFrame, load_id: LoadId) -> None:
        previous_max = lit(self._newest.latest(load_id.number - 1)).cast("bigint")
        max_micros = orders.agg(
            greatest(epoch_micros(F.max("order_date")), previous_max)
        ).first()[0]
        self._newest.save(load_id.number, max_micros)


class SeenIds:
    """A bitmap of the order ids seen in earlier micro-batches.

    Sequential ids take just over one bit each. Null is treated as a single id.
    """

    def __init__(self, location: Location) -> None:
        self._words = state_table(location, ID_BITMAP_SCHEMA, united, "word_no")

    def unseen(self, orders: DataFrame, load_id: LoadId) -> DataFrame:
        """Return the orders whose id was not seen in an earlier batch. ``orders`` should be cached."""
        seen_bitmap = self._words.changes_before(load_id, near=self._as_words(orders))
        return orders.join(
            seen_bitmap,
            expr(f"word_no = {_WORD_INDEX_EXPR} AND bits & {_BIT_MASK_EXPR} != 0"),
            "left_anti",
        )

    def append(self, orders: DataFrame, load_id: LoadId) -> None:
        self._words.append(self._as_words(orders), load_id)

    @staticmethod
    def _as_words(orders: DataFrame) -> DataFrame:
        return orders.selectExpr(
            f"{_WORD_INDEX_EXPR} AS word_no", f"{_BIT_MASK_EXPR} AS bits"
        )


class ExpiringIds:
    """Like ``SeenIds``, but an id expires once the watermark reaches the order_date it was added with."""

    def __init__(self, location: Location, watermark: Watermark) -> None:
        schema = "sort_key bigint, order_id bigint, order_date timestamp_ntz"
        self._orders = state_table(location, schema, lambda df: df, "sort_key")
        self._watermark = watermark

    def unseen(self, orders: DataFrame, load_id: LoadId) -> DataFrame:
        unexpired = self._orders.changes_before(
            load_id, near=self._keyed(orders)
        ).filter(~self._watermark.is_late(load_id))
        return lookup(orders, unexpired.select("order_id"), "order_id", how="left_anti")

    def append(self, orders: DataFrame, load_id: LoadId) -> None:
        """Add the ``unseen`` orders to the state. Duplicates do not extend an id's expiry."""
        self._orders.append(
            self._keyed(self.unseen(orders, load_id)),
            load_id,
            keep=~self._watermark.is_late(load_id),
        )

    @staticmethod
    def _keyed(orders: DataFrame) -> DataFrame:
        return orders.selectExpr(
            "nvl(order_id, 0) AS sort_key", "order_id", "order_date"
        )


def start_on_new_orders(
    orders: DataFrame, run: StreamRunConfig, handler: BatchHandler
) -> StreamingQuery:
    """Deduplicate ``decoded_orders``, passing each id's first record to ``handler`` in the batch it arrives in.

    ``dropDuplicates`` would keep an arbitrary record when a micro-batch has several for one order, and would
    send every duplicate of a hot key to the same task. Here duplicates are combined before the single shuffle.
    """
    seen_ids = SeenIds(run.progress / "seen_ids")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(first_per_key(batch_df, ["order_id"], ["arrival"])) as deduplicated:
            tasks = [
                partial(handler, seen_ids.unseen(deduplicated, load_id)),
                partial(seen_ids.append, deduplicated),
            ]
            run_concurrently(batch_df.sparkSession, lambda task: task(load_id), tasks)

    return run.start(orders, process_batch, single_use=True)


def status_sort_key() -> Column:
    """Return a key that sorts an order's records by stage, then by arrival."""
    return struct(stage().alias("stage"), "arrival")


def most_advanced(orders: DataFrame) -> DataFrame:
    """Return each order's current record: the one with the highest stage, breaking ties by latest arrival."""
    return first_per_key(orders, ["order_id"], [status_sort_key().desc()])


def decoded_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema of ``decoded_orders`` for the given columns."""
    return ", ".join(
        [
            *(f"{name} {ORDERS.field(name).spark_type}" for name in columns),
            f"arrival {ARRIVAL_TYPE}",
        ]
    )


class CurrentRecords:
    """Stores the ``most_advanced`` record of each order from earlier micro-batches. Ids must not be null."""

    def __init__(self, location: Location, columns: Sequence[str]) -> None:
        self._records = state_table(location, decoded_schema(columns), most_advanced)

    def before(self, orders: DataFrame, load_id: LoadId) -> DataFrame:
        """Return the state of the given orders prior to this batch. ``orders`` should be materialized."""
        order_ids = orders.select("order_id").distinct()
        return most_advanced(
            self._records.changes_before(load_id, near=orders).join(
                order_ids, "order_id", "left_semi"
            )
        )

    def append(self, orders: DataFrame, load_id: LoadId) -> None:
        self._records.append(orders, load_id)
