"""Deduplicate order records, either across the whole stream or within a debounce interval."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.records import with_arrival_columns
from tiffin.functions.times import interval_lit, time_bucket
from tiffin.schema import ORDERS
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId, Sink
from tiffin.streaming.recent import RecentRows
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, start_on_new_orders

FIRST_RECORD_SCHEMA = f"{ORDERS.schema}, sequence_number bigint"
DEBOUNCED_RECORD_SCHEMA = "sequence_number bigint, arrived_at timestamp_ntz, order_id bigint, order_date timestamp_ntz, order_status string"

DEFAULT_DEBOUNCE_INTERVAL = timedelta(minutes=10)


def start_dedup(
    records: DataFrame, target: Sink, run: StreamRunConfig
) -> StreamingQuery:
    """Append only the first record of each order to a ``FIRST_RECORD_SCHEMA`` table, regardless of lateness."""

    def process_batch(orders: DataFrame, load_id: LoadId) -> None:
        target.append(with_arrival_columns(orders), load_id)

    return start_on_new_orders(decoded_orders(records), run, process_batch)


def debounce_orders(orders: DataFrame, quiet_time: timedelta) -> DataFrame:
    """Drop records that arrive within ``quiet_time`` (inclusive) of the previous record with the same order_id.

    In a time bucket of that length, only the first record per id can be kept. Each bucket is therefore
    pre-aggregated to its first record and last arrival before the shuffle, regardless of the number of duplicates.
    """
    data_columns = [name for name in orders.columns if name != "arrival"]
    previous_arrival = lag("last_arrival").over(
        Window.partitionBy("order_id").orderBy("slot")
    )
    return (
        orders.groupBy(
            "order_id", time_bucket("arrival.arrived_at", quiet_time).alias("slot")
        )
        .agg(
            F.min(struct("arrival", *data_columns)).alias("first"),
            F.max("arrival.arrived_at").alias("last_arrival"),
        )
        .withColumn("quiet_from", previous_arrival + interval_lit(quiet_time))
        .filter("quiet_from IS NULL OR first.arrival.arrived_at > quiet_from")
        .select("first.*")
    )


def start_bounded_dedup(
    records: DataFrame,
    target: Sink,
    run: StreamRunConfig,
    quiet_time: timedelta = DEFAULT_DEBOUNCE_INTERVAL,
) -> StreamingQuery:
    """Debounce records by order id and append them to a ``DEBOUNCED_RECORD_SCHEMA`` table.

    Every record, kept or dropped, resets the TTL for its id, which ``dropDuplicatesWithinWatermark``
    cannot express. Only the last ``quiet_time`` of the stream is retained in state.
    """
    columns = ("order_id", "order_date", "order_status")
    lookback = RecentRows(run.progress / "recent", columns, quiet_time)

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        target.append(
            with_arrival_columns(
                debounce_orders(lookback.before(batch), quiet_time).filter("is_new")
            ),
            load_id,
        )
        lookback.advance(batch, load_id)

    return run.start(decoded_orders(records, columns), process_batch)


def dedup_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return the first record of each order."""
    replay = Replay.of(spark, data_dir, "dedup")
    target = AppendTable(replay.workspace / "orders", FIRST_RECORD_SCHEMA)
    replay.feed(start_dedup(replay.stream(), target, replay.run))
    return target.read()


def dedup_with_bounded_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream, dropping records that arrive within ten minutes of their order's previous record."""
    replay = Replay.of(spark, data_dir, "bounded-dedup")
    target = AppendTable(replay.workspace / "orders", DEBOUNCED_RECORD_SCHEMA)
    replay.feed(start_bounded_dedup(replay.stream(), target, replay.run))
    return target.read()
