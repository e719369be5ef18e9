"""Revenue reports by period, cuisine and vehicle type. Revenue is the value of delivered orders."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tiffin.functions.orders import cents, from_cents, has_status, sum_amount
from tiffin.functions.times import day_of, month_start
from tiffin.operators.id_sets import bitmap_word_and_mask
from tiffin.reports.orders import delivered_orders, distinct_orders
from tiffin.schema import CANCELLED, DELIVERED, DRIVERS, ORDERS, RESTAURANTS
from tiffin.sources.tables import read_table
from tiffin.warehouse.members import with_attributes


def revenue_by_day(fact: DataFrame) -> DataFrame:
    """Compute daily orders and revenue, with a rolling seven-day total, running total and week-over-week ratio.

    The windows run over one row per calendar day and use range frames, so offsets are in days, not rows.
    """
    daily_totals = (
        distinct_orders(fact, "order_date")
        .groupBy(day_of("order_date").alias("order_day"))
        .agg(
            count("*").alias("order_count"),
            count_if(has_status(DELIVERED)).alias("delivered_count"),
            count_if(has_status(CANCELLED)).alias("cancelled_count"),
            sum_amount(when(has_status(DELIVERED), col("order_value"))).alias(
                "revenue"
            ),
        )
    )
    window = Window.orderBy(unix_date("order_day"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("revenue")
            .over(window.rangeBetween(start_offset, end_offset))
            .cast("decimal(18,2)")
        )

    return daily_totals.withColumns(
        {
            "revenue_7d": sum_revenue_between(-6, 0),
            "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
            "week_ratio": try_divide(
                col("revenue").cast("double"), sum_revenue_between(-7, -7)
            ),
        }
    )


def revenue_by_month_cuisine_vehicle(
    fact: DataFrame, restaurants: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Aggregate delivered orders into a cube over month, cuisine and vehicle type.

    ``rollup_level`` is a bitmask of the rolled-up columns (4, 2 and 1 respectively) that distinguishes subtotals
    from real nulls. Distinct customers are counted exactly with 64-bit bitmap words, which roll up like the
    sums, so the cube expands a much smaller set of pre-aggregated rows rather than individual orders.
    """
    cube_cols = ("month_start", "cuisine_type", "driver_vehicle_type")
    amount_cols = {
        "revenue": "order_value",
        "fees": "delivery_fee",
        "tips": "tip_amount",
    }
    word_no, mask = bitmap_word_and_mask("customer_id")
    orders = with_attributes(
        delivered_orders(fact), restaurants, RESTAURANTS, "cuisine_type"
    )
    orders = with_attributes(
        orders, drivers, DRIVERS, "driver_vehicle_type"
    ).withColumns(
        {
            "month_start": month_start("order_date"),
            "word_no": word_no,
            "customers": mask,
            "order_count": lit(1),
        }
        | {name: cents(column) for name, column in amount_cols.items()}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("order_count", *amount_cols)]
    agg_exprs = [bit_or("customers").alias("customers"), *sum_exprs]
    grouping_sets = [
        [*subset, "word_no"]
        for size in range(len(cube_cols) + 1)
        for subset in combinations(cube_cols, size)
    ]
    return (
        orders.groupBy("word_no", *cube_cols)
        .agg(*agg_exprs)
        .groupingSets(grouping_sets, "word_no", *cube_cols)
        .agg(grouping_id().cast("int").alias("rollup_level"), *agg_exprs)
        .groupBy("rollup_level", *cube_cols)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum(zeroifnull(bit_count("customers"))).alias("customer_count"),
            *(from_cents(F.sum(name)).alias(name) for name in amount_cols),
        )
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily revenue trend for the stored orders."""
    return revenue_by_day(read_table(spark, data_dir, ORDERS))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue from the stored orders for every combination of month, cuisine and vehicle type."""
    tables = (
        read_table(spark, data_dir, table) for table in (ORDERS, RESTAURANTS, DRIVERS)
    )
    return revenue_by_month_cuisine_vehicle(*tables)
