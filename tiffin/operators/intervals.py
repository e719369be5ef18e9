"""Operators on keyed time intervals that run from ``starts_at`` to ``ends_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from tiffin.functions.times import epoch_micros, micros_between
from tiffin.operators.hot_keys import SALT_COUNT_COLUMN, HotKeys
from tiffin.operators.running import running_sum, with_running_aggregates
from tiffin.storage.workspace import materialize

# Time buckets are 2 ** width microseconds wide. The smallest is 18 minutes, and each level is 128 times wider.
_BUCKET_WIDTH_BITS = (30, 37, 44, 51, 58)


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Find pairs of overlapping intervals with the same key and different ids. End times are exclusive.

    Returns the key and both rows, as the structs ``earlier`` and ``later``. Two intervals overlap when one
    starts inside the other, so each start is joined to the intervals that cover its time bucket. This finds
    every pair once and compares only intervals that are close in time, even for a hot key. Long intervals
    use wider buckets, so that none covers more than about a hundred.
    """
    duration = micros_between("starts_at", "ends_at")
    width_cases = (
        when(duration < 1 << next_width, width)
        for width, next_width in zip(_BUCKET_WIDTH_BITS, _BUCKET_WIDTH_BITS[1:])
    )
    row_struct = struct(*intervals.columns)
    with_width = materialize(
        intervals.withColumn(
            "width", coalesce(*width_cases, lit(_BUCKET_WIDTH_BITS[-1]))
        )
    )
    widths_in_use = [
        width for (width,) in with_width.select("width").distinct().collect()
    ]

    covered_buckets = explode(
        sequence(_time_bucket("starts_at"), _time_bucket("ends_at"))
    )
    bucketed_intervals = with_width.select(
        key, "width", covered_buckets.alias("slot"), row_struct.alias("earlier")
    )
    bucketed_starts = with_width.withColumn(
        "width", explode(lit(widths_in_use).cast("array<int>"))
    ).select(
        key, "width", _time_bucket("starts_at").alias("slot"), row_struct.alias("later")
    )
    return (
        bucketed_intervals.join(bucketed_starts, [key, "width", "slot"])
        .filter(
            f"later.starts_at < earlier.ends_at AND earlier.{id_col} != later.{id_col}"
        )
        .filter(
            f"(earlier.starts_at, earlier.{id_col}) < (later.starts_at, later.{id_col})"
        )
        .select(key, "earlier", "later")
    )


def compute_concurrency(intervals: DataFrame, key: str) -> DataFrame:
    """Compute the interval count, peak concurrency, earliest peak time and total busy time per key.

    An interval that ends as another starts does not overlap it. The intervals are materialized eagerly.
    Busy time is the sum of the busy-to-idle timestamps minus the sum of the idle-to-busy timestamps.
    """
    # Durations repeat far more often than end times, so they compress better on disk and in a shuffle.
    spans = materialize(
        intervals.selectExpr(key, "starts_at", "ends_at - starts_at AS length")
    )
    spans = HotKeys(spans, key).with_shares(spans, key)
    hot_spans = spans.filter(f"{SALT_COUNT_COLUMN} > 1").drop(SALT_COUNT_COLUMN)
    regular_spans = spans.filter(f"{SALT_COUNT_COLUMN} = 1").drop(SALT_COUNT_COLUMN)
    events = _swept_in_ranges(hot_spans, key).unionByName(
        _sweep_by_key(regular_spans, key)
    )
    transition_sign = expr("CAST(open_before > 0 AS INT) - CAST(open > 0 AS INT)")
    return (
        events.withColumn("open", expr("open_before + step"))
        .groupBy(key, "open")
        .agg(
            F.sum("started").alias("started"),
            F.min("instant").alias("instant"),
            F.sum(
                (transition_sign * epoch_micros("instant")).cast("decimal(20,0)")
            ).alias("busy_micros"),
        )
        .groupBy(key)
        .agg(
            F.sum("started").alias("interval_count"),
            expr("min((-open AS negated_open, instant)) AS peak"),
            F.sum("busy_micros").alias("busy_micros"),
        )
        .selectExpr(
            key,
            "interval_count",
            "-peak.negated_open AS peak_open",
            "peak.instant AS peak_at",
            "CAST(busy_micros AS DOUBLE) / 1e6 AS busy_seconds",
        )
    )


def _sweep_by_key(spans: DataFrame, key: str) -> DataFrame:
    """Return start and end events with the concurrency before each, in one shuffle. End events sort first on ties."""
    # Without an explicit count, Spark would coalesce partitions by their size before each row expands into two.
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    preceding_rows = (
        Window.partitionBy(key)
        .orderBy("instant", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _events(spans.repartition(num_partitions, key), key).withColumns(
        {
            "started": expr("BIGINT(step > 0)"),
            "open_before": coalesce(F.sum("step").over(preceding_rows), lit(0)),
        }
    )


def _swept_in_ranges(spans: DataFrame, key: str) -> DataFrame:
    """Sweep hot keys using range partitioning. Events are pre-aggregated per timestamp, as ranges can't split ties."""
    agg_exprs = F.sum("step").alias("step"), expr("count_if(step > 0) AS started")
    net_changes = _events(spans, key).groupBy(key, "instant").agg(*agg_exprs)
    return with_running_aggregates(
        net_changes, [key], ["instant"], {"open_before": running_sum("step")}
    )


def _events(spans: DataFrame, key: str) -> DataFrame:
    return spans.select(
        key, expr("stack(2, starts_at, 1, starts_at + length, -1) AS (instant, step)")
    )


def _time_bucket(timestamp_col: str) -> Column:
    return call_function("shiftright", epoch_micros(timestamp_col), col("width"))
