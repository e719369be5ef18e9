"""Health reports for the stored order stream: throughput, latency and order status transitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lead,
    length,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from tiffin.functions.orders import has_status, known_status
from tiffin.functions.payloads import with_order_fields
from tiffin.functions.times import (
    MICROSECOND,
    day_of,
    micros_between,
    seconds_between,
    time_bucket,
)
from tiffin.operators.groups import first_per_key
from tiffin.operators.running import running_max, with_running_aggregates
from tiffin.schema import ARRIVAL_ORDER, RECORDS, STATUSES
from tiffin.sources.tables import read_records, read_table
from tiffin.storage.workspace import materialize

# From one minute to thirty days.
ALLOWED_LATENESS_MINUTES = (1, 10, 60, 360, 1440, 10080, 43200)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def cost_of_allowances(
    records: DataFrame, threshold_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count late records, and orders with no on-time record, for each lateness threshold.

    A record is late if its order_date is at least the threshold behind the maximum order_date that arrived
    before it on any shard. This lateness is computed once and compared with all thresholds in a single pass.
    """
    orders = with_order_fields(records, ["order_id", "order_date"]).select(
        *ARRIVAL_ORDER, "order_id", "order_date"
    )
    running_max_df = with_running_aggregates(
        materialize(orders.dropna()),
        [],
        ARRIVAL_ORDER,
        {"mark": running_max("order_date")},
    )
    late_counts = [
        count_if(col("behind") >= timedelta(minutes=minutes) // MICROSECOND).alias(
            f"late_{minutes}"
        )
        for minutes in threshold_minutes
    ]
    threshold_metrics = [
        expr(
            f"({minutes} AS allowance_minutes, nvl(sum(records), 0) AS record_count, count(*) AS order_count, "
            f"nvl(sum(late_{minutes}), 0) AS late_records, count_if(late_{minutes} = records) AS lost_orders)"
        )
        for minutes in threshold_minutes
    ]
    return (
        running_max_df.withColumn("behind", micros_between("order_date", "mark"))
        .groupBy("order_id")
        .agg(count("*").alias("records"), *late_counts)
        .agg(array(*threshold_metrics).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("lost_share", try_divide("lost_orders", "order_count"))
    )


def traffic_by_shard(records: DataFrame) -> DataFrame:
    """Compute each shard's daily share of records, peak per-second throughput and most frequent partition key."""
    group_cols = ("arrival_day", "shard_no")
    records = records.withColumn("arrival_day", day_of("arrived_at"))
    throughput = (
        records.groupBy(*group_cols, time_bucket("arrived_at", timedelta(seconds=1)))
        .agg(count("*").alias("records"), F.sum(length("payload")).alias("bytes"))
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("record_count"),
            F.max("records").alias("peak_records"),
            F.max("bytes").alias("peak_bytes"),
        )
        .withColumn(
            "day_share",
            col("record_count")
            / F.sum("record_count").over(Window.partitionBy("arrival_day")),
        )
    )
    key_counts = (
        records.groupBy(*group_cols, "partition_key")
        .count()
        .toDF(*group_cols, "top_key", "top_key_records")
    )
    top_keys = first_per_key(
        key_counts, group_cols, [desc("top_key_records"), "top_key"]
    )
    return throughput.join(top_keys, list(group_cols)).select(
        *group_cols,
        "record_count",
        "day_share",
        "peak_records",
        "peak_bytes",
        "top_key",
        "top_key_records",
    )


def status_moves(records: DataFrame) -> DataFrame:
    """Compute the frequency and duration of status transitions. An order's last status has a null to_status.

    Only the first record per order and status is used, so partial aggregation reduces an order to at most
    four rows before the shuffle, regardless of duplicates.
    """
    arrival_window = Window.partitionBy("order_id").orderBy("first")
    next_arrival = lead("first.arrived_at").over(arrival_window)
    return (
        with_order_fields(records, ["order_id", "order_status"])
        .filter(isnotnull("order_id") & has_status(*STATUSES))
        .groupBy("order_id", known_status().alias("from_status"))
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("first"))
        .select(
            "from_status",
            lead("from_status").over(arrival_window).alias("to_status"),
            seconds_between("first.arrived_at", next_arrival).alias("seconds"),
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("move_count"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .withColumn(
            "move_share",
            col("move_count")
            / F.sum("move_count").over(Window.partitionBy("from_status")),
        )
        .select(
            "from_status",
            "to_status",
            "move_count",
            "move_share",
            "mean_seconds",
            "max_seconds",
        )
    )


def arrival_lag_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of the lag from order_date to arrived_at, in seconds, per arrival day."""
    lag = seconds_between("order_date", "arrived_at")
    lag_percentiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        with_order_fields(records, ["order_date"])
        .groupBy(day_of("arrived_at").alias("arrival_day"))
        .agg(
            count("order_date").alias("record_count"),
            lag_percentiles.alias("lag_seconds"),
        )
        .withColumn("percent_no", lit(list(percentiles)))
        .select(
            "arrival_day",
            "record_count",
            inline(arrays_zip("percent_no", "lag_seconds")),
        )
        .select("arrival_day", "percent_no", "record_count", "lag_seconds")
    )


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records and orders each lateness threshold would drop from the stored stream."""
    return cost_of_allowances(read_records(spark, data_dir))


def shard_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily throughput and hottest partition key of each shard."""
    return traffic_by_shard(read_table(spark, data_dir, RECORDS))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of order status transitions in the stored stream."""
    return status_moves(read_records(spark, data_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate arrival lag percentiles per day."""
    return arrival_lag_percentiles(read_records(spark, data_dir))
