"""Generate any number of synthetic orders that reference real dimension members, for load tests."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, lit

from tiffin.functions.times import interval_lit, timestamp_lit
from tiffin.operators.joins import lookup, prepare_lookup_table
from tiffin.operators.running import with_row_index
from tiffin.schema import (
    CUSTOMERS,
    DIMENSIONS,
    ORDERS,
    STATUSES,
    VALID_RANGES,
    Dimension,
)
from tiffin.sources.tables import read_dimensions
from tiffin.storage.workspace import no_rows
from tiffin.warehouse.members import all_members

DEFAULT_FIRST_ID = 1000
DEFAULT_END_TIME = datetime(2025, 12, 1)
ORDERS_PER_CUSTOMER = 5

_SECOND = timedelta(seconds=1)
_ROWS_PER_TASK = 2_000_000


def random_orders(
    dimensions: Mapping[Dimension, DataFrame],
    row_count: int | None = None,
    first_id: int = DEFAULT_FIRST_ID,
    end_time: datetime = DEFAULT_END_TIME,
    lookback: timedelta = timedelta(days=30),
    seed: int = 0,
) -> DataFrame:
    """Generate orders with consecutive ids, sampling the other columns uniformly from their valid values.

    ``row_count`` defaults to five per customer; the result is empty if a dimension has no members. Each value
    comes from a hash of the seed, column name and order id, so the rows do not depend on partitioning or task
    retries. Members are sampled by row index and fetched with a join, so the dimensions may be of any size.
    """
    spark = dimensions[CUSTOMERS].sparkSession
    members = prepare_lookup_table(
        with_row_index(
            all_members(dimensions), ["member_kind"], ["member_id"], "position"
        )
    )
    member_counts = dict(members.groupBy("member_kind").count().collect())
    if len(member_counts) < len(DIMENSIONS):
        return no_rows(spark, ORDERS.schema)
    if row_count is None:
        row_count = ORDERS_PER_CUSTOMER * member_counts[CUSTOMERS.kind]

    def sample_int(column: str, min_value: int, max_value: int) -> Column:
        return expr(
            f"{min_value} + pmod(xxhash64({seed}L, '{column}', order_id), {max_value - min_value + 1})"
        )

    def sample_amount(column: str) -> Column:
        min_value, max_value = VALID_RANGES[column]
        return (
            sample_int(column, min_value * 100, max_value * 100).cast("int")
            * expr("0.01")
        ).cast("decimal(8,2)")

    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )
    orders = spark.range(
        first_id, first_id + row_count, numPartitions=num_partitions
    ).toDF("order_id")
    for dimension in DIMENSIONS:
        ids = members.filter(col("member_kind") == dimension.kind)
        ids = ids.select("position", col("member_id").alias(dimension.key))
        position = sample_int(dimension.key, 0, member_counts[dimension.kind] - 1)
        orders = lookup(orders.withColumn("position", position), ids, "position").drop(
            "position"
        )
    status_index = sample_int("order_status", 1, len(STATUSES)).cast("int")
    return orders.withColumns(
        {
            "order_date": timestamp_lit(end_time)
            - interval_lit(_SECOND) * sample_int("order_date", 0, lookback // _SECOND),
            "delivery_time": sample_int(
                "delivery_time", *VALID_RANGES["delivery_time"]
            ).cast("int"),
            "order_value": sample_amount("order_value"),
            "delivery_fee": sample_amount("delivery_fee"),
            "tip_amount": sample_amount("tip_amount"),
            "order_status": element_at(lit(list(STATUSES)), status_index),
        }
    ).select(*ORDERS.columns)


def synthesize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random orders from the stored dimensions, averaging five per customer."""
    return random_orders(read_dimensions(spark, data_dir))
