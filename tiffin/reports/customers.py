"""Reports on customer value, retention and activity, and on inactive dimension members."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
)

from tiffin.functions.orders import amount_paid, cents, sum_amount
from tiffin.functions.times import (
    day_of,
    epoch_micros,
    timestamp_lit,
    month_start,
    week_start,
)
from tiffin.operators.running import with_quantile_scores
from tiffin.reports.orders import DEFAULT_REPORT_DAY, delivered_orders
from tiffin.schema import CUSTOMERS, ORDERS, RESTAURANTS, Dimension
from tiffin.sources.tables import read_dimensions, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.workspace import create_workspace
from tiffin.warehouse.members import (
    MEMBER_KEY_COLUMNS,
    all_members,
    member_attributes,
    mentions,
    with_attributes,
)

CUSTOMER_SKETCH_SCHEMA = "order_day date, cuisine_type string, customers binary"

# 2 ** 14 registers give a sketch of at most 16 kB with a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def score_customers(
    fact: DataFrame, report_day: date = DEFAULT_REPORT_DAY
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 from each customer's delivered orders."""
    customer_totals = (
        delivered_orders(
            fact.filter(col("order_date") < timestamp_lit(report_day)), "customer_id"
        )
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("order_count"),
            sum_amount(amount_paid()).alias("total_spent"),
        )
    )
    measures = {
        "recency_score": epoch_micros("last_order_date"),
        "frequency_score": col("order_count"),
        "spending_score": cents("total_spent"),
    }
    return with_quantile_scores(customer_totals, measures, groups=5)


def retention_by_cohort(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that orders in that week and each later week."""
    cohorts = (
        member_attributes(customers, CUSTOMERS, "registration_date")
        .filter("registration_date IS NOT NULL")
        .select("customer_id", week_start("registration_date").alias("cohort_week"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    active_weeks = fact.select(
        "customer_id", week_start("order_date").alias("week")
    ).distinct()
    return (
        active_weeks.join(cohorts, "customer_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS week_no"),
        )
        .agg(count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_customers")
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def idle_members(
    fact: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    report_day: date = DEFAULT_REPORT_DAY,
    lookback: timedelta = timedelta(weeks=4),
) -> DataFrame:
    """Return dimension members with no order of any status in the ``lookback`` period before the report day."""
    last_orders = (
        mentions(
            fact.filter(col("order_date") < timestamp_lit(report_day)), "order_date"
        )
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(F.max("order_date").alias("last_order_date"))
    )
    return (
        all_members(dimensions)
        .join(last_orders, list(MEMBER_KEY_COLUMNS), "left")
        .filter(
            isnull("last_order_date")
            | (col("last_order_date") < timestamp_lit(report_day - lookback))
        )
        .withColumn("idle_days", datediff(lit(report_day), day_of("last_order_date")))
    )


def daily_customer_sketches(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per day and cuisine. Sketches from later loads can be appended."""
    orders = fact.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    return (
        with_attributes(orders, restaurants, RESTAURANTS, "cuisine_type")
        .groupBy(day_of("order_date").alias("order_day"), "cuisine_type")
        .agg(hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("customers"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct customers per cuisine by merging the daily sketches."""
    day = col("order_day")
    period_starts = [
        day.alias("day"),
        week_start(day).alias("week"),
        month_start(day).alias("month"),
    ]
    return (
        sketches.unpivot(
            ["cuisine_type", "customers"], period_starts, "period_kind", "period_start"
        )
        .groupBy("period_kind", "period_start", "cuisine_type")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"))
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, report_day: date = DEFAULT_REPORT_DAY
) -> DataFrame:
    """Report recency, frequency and spending scores for all customers with a delivered order."""
    return score_customers(read_table(spark, data_dir, ORDERS), report_day)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly customer retention by registration cohort."""
    return retention_by_cohort(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, CUSTOMERS)
    )


def dormant_members(
    spark: SparkSession, data_dir: str, report_day: date = DEFAULT_REPORT_DAY
) -> DataFrame:
    """Report customers, restaurants and drivers with no orders in the last four weeks."""
    return idle_members(
        read_table(spark, data_dir, ORDERS),
        read_dimensions(spark, data_dir),
        report_day,
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches per cuisine and use them to estimate active customers per period."""
    sketch_table = AppendTable(
        create_workspace(spark, "customer-sketches"), CUSTOMER_SKETCH_SCHEMA
    )
    fact = read_table(spark, data_dir, ORDERS)
    restaurants = read_table(spark, data_dir, RESTAURANTS)
    sketch_table.append(daily_customer_sketches(fact, restaurants))
    return active_customers(sketch_table.read())
