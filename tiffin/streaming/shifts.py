"""Sessionize the order stream into delivery driver shifts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import interval_lit, time_bucket
from tiffin.storage.incremental_table import IncrementalTable
from tiffin.storage.loads import LoadId, Sink, append_all
from tiffin.storage.location import Location
from tiffin.storage.workspace import materialize
from tiffin.streaming.replay import Replay
from tiffin.streaming.run import StreamRunConfig
from tiffin.streaming.state import decoded_orders, state_table

DEFAULT_MAX_BREAK = timedelta(hours=2)

_TRIP_COLUMNS = ["driver_id", "order_id", "order_date"]
_TRIP_SCHEMA = "driver_id bigint, order_id bigint, order_date timestamp_ntz"


def shifts_table(
    location: Location, max_break: timedelta = DEFAULT_MAX_BREAK
) -> IncrementalTable:
    """Return a table with one row per shift: a sequence of a driver's trips with gaps of at most ``max_break``."""
    schema = "driver_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, trip_count bigint"
    return IncrementalTable(
        location, schema, lambda df: join_shifts(df, max_break), "driver_id"
    )


def start_shifts(
    records: DataFrame, shifts: Sink, run: StreamRunConfig
) -> StreamingQuery:
    """Deduplicate trips and append each as a single-trip shift to a ``shifts_table``, which merges them.

    A trip can arrive arbitrarily late and extend a shift or bridge two. This rules out session windows, which
    are finalized once the watermark passes.
    """
    seen_trips = state_table(run.progress / "trips", _TRIP_SCHEMA, lambda df: df)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        trips = materialize(batch_df.distinct())
        new_trips = trips.join(
            seen_trips.changes_before(load_id, near=trips), _TRIP_COLUMNS, "left_anti"
        )
        partial_shifts = new_trips.selectExpr(
            "driver_id",
            "order_date AS shift_start",
            "order_date AS shift_end",
            "1L AS trip_count",
        )
        append_all([(shifts, partial_shifts), (seen_trips, new_trips)], load_id)

    return run.start(
        decoded_orders(records, _TRIP_COLUMNS).select(*_TRIP_COLUMNS).dropna(),
        process_batch,
        single_use=True,
    )


def join_shifts(partial_shifts: DataFrame, max_break: timedelta) -> DataFrame:
    """Merge each driver's partial shifts that overlap or are at most ``max_break`` apart.

    Partial shifts that start in the same ``max_break``-sized time bucket always merge. Pre-aggregating them
    limits the window function to a few rows per driver per day, even for very busy drivers.
    """
    driver_window = Window.partitionBy("driver_id").orderBy("shift_start")
    merge_cutoff = F.max("shift_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval_lit(max_break)
    sessionized = (
        _merge_shifts_by_group(partial_shifts, time_bucket("shift_start", max_break))
        .withColumn("after_break", col("shift_start") > merge_cutoff)
        .withColumn("shift_no", count_if("after_break").over(driver_window))
    )
    return _merge_shifts_by_group(sessionized, col("shift_no"))


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stream and return all driver shifts, including those still in progress."""
    replay = Replay.of(spark, data_dir, "shifts")
    shifts = shifts_table(replay.workspace / "shifts")
    replay.feed(start_shifts(replay.stream(), shifts, replay.run))
    return shifts.read()


def _merge_shifts_by_group(partial_shifts: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_shifts.groupBy("driver_id", group_key.alias("group"))
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("trip_count").alias("trip_count"),
        )
        .drop("group")
    )
