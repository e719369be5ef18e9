"""Reports on restaurants. Orders can be heavily skewed by restaurant, so they are aggregated before joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, shiftright, when

from tiffin.functions.orders import cents, delivered_at, has_status, sum_amount
from tiffin.functions.times import week_start
from tiffin.operators.groups import top_n_per_key
from tiffin.operators.intervals import compute_concurrency
from tiffin.operators.joins import lookup, prepare_lookup_table
from tiffin.operators.set_similarity import most_similar_sets
from tiffin.reports.orders import delivered_orders, distinct_orders
from tiffin.schema import CANCELLED, DELIVERED, ORDERS, RESTAURANTS
from tiffin.sources.tables import read_table
from tiffin.warehouse.members import member_attributes, with_attributes


def score_restaurants(fact: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Compute order, revenue, delivery and customer metrics for all known restaurants, even those with no orders."""
    delivery_minutes = when(has_status(DELIVERED), col("delivery_time"))
    measures = {
        "orders": count("*"),
        "cancelled": count_if(has_status(CANCELLED)),
        "revenue": F.sum(when(has_status(DELIVERED), col("order_value"))),
        "minutes": F.sum(delivery_minutes),
        "timed_orders": count(delivery_minutes),
    }
    totals = (
        distinct_orders(fact, "restaurant_id")
        .groupBy("restaurant_id", "customer_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupBy("restaurant_id")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            count("customer_id").alias("customers"),
            expr("count_if(customer_id IS NOT NULL AND orders > 1) AS returning"),
        )
    )
    return (
        member_attributes(restaurants, RESTAURANTS, "restaurant_rating")
        .join(totals, "restaurant_id", "left")
        .selectExpr(
            "restaurant_id",
            "restaurant_rating",
            "nvl(orders, 0) AS order_count",
            "cancelled / orders AS cancel_rate",
            "CAST(nvl(revenue, 0) AS DECIMAL(18,2)) AS revenue",
            "try_divide(minutes, timed_orders) AS mean_delivery_time",
            "nvl(customers, 0) AS customer_count",
            "nvl(returning, 0) AS repeat_customers",
        )
    )


def top_earners(fact: DataFrame, restaurants: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top restaurants by revenue per week and cuisine, with their share of the group's revenue."""
    group_cols = ("week_start", "cuisine_type")
    weekly_revenue = (
        delivered_orders(fact, "restaurant_id", "order_date")
        .groupBy(week_start("order_date").alias("week_start"), "restaurant_id")
        .agg(sum_amount("order_value").alias("revenue"))
    )
    weekly_revenue = with_attributes(
        weekly_revenue, restaurants, RESTAURANTS, "cuisine_type"
    )
    totals = weekly_revenue.groupBy(*group_cols).agg(
        F.sum("revenue").cast("double").alias("group_revenue")
    )
    top_restaurants = top_n_per_key(
        weekly_revenue, group_cols, [desc("revenue"), "restaurant_id"], top_n
    )
    return lookup(top_restaurants, totals, *group_cols).selectExpr(
        *group_cols,
        "rank_no",
        "restaurant_id",
        "revenue",
        "try_divide(revenue, group_revenue) AS revenue_share",
    )


def rank_restaurants_by_volume(fact: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top restaurants by fact row count per week, which are the table's hot keys.

    Counts are partially aggregated before the shuffle and only the top N are ranked. A frequent-items sketch
    precise enough to rank twenty restaurants would be no smaller than these partial counts, so exact counts are used.
    """
    counts = (
        fact.filter("restaurant_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(week_start("order_date").alias("week_start"), "restaurant_id")
        .agg(count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("week_start").agg(
        F.sum("estimated_rows").alias("week_rows")
    )
    top_restaurants = top_n_per_key(
        counts, ["week_start"], [desc("estimated_rows"), "restaurant_id"], top_n
    )
    return lookup(top_restaurants, totals, "week_start").select(
        "week_start", "rank_no", "restaurant_id", "estimated_rows", "week_rows"
    )


def compute_peak_load(fact: DataFrame) -> DataFrame:
    """Compute peak concurrent open orders and total busy time per restaurant, excluding cancelled orders."""
    eligible_orders = fact.filter("delivery_time > 0").filter(~has_status(CANCELLED))
    orders = distinct_orders(eligible_orders, "restaurant_id", "order_date")
    intervals = orders.select(
        "restaurant_id",
        col("order_date").alias("starts_at"),
        delivered_at().alias("ends_at"),
    )
    return compute_concurrency(intervals, "restaurant_id").withColumnRenamed(
        "interval_count", "order_count"
    )


def similar_restaurants(
    fact: DataFrame, top_n: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each restaurant's ``top_n`` matches by Jaccard similarity of their customer sets."""
    memberships = fact.selectExpr("restaurant_id AS set_id", "customer_id AS element")
    return most_similar_sets(
        memberships.filter("set_id IS NOT NULL AND element IS NOT NULL"),
        top_n,
        min_shared,
    ).selectExpr(
        "set_id AS restaurant_id",
        "rank_no",
        "other_id AS other_restaurant_id",
        "shared AS shared_customers",
        "similarity",
    )


def unusual_order_values(
    fact: DataFrame, max_deviations: int = 6, min_orders: int = 10
) -> DataFrame:
    """Return orders over ``max_deviations`` median absolute deviations (MAD) from their restaurant's median value.

    Both medians are exact and computed from a histogram, so each window partition is bounded by the number of
    distinct prices rather than orders. Each median may average two values, so quarter cents keep them integral.
    """
    orders = fact.filter("restaurant_id IS NOT NULL AND order_value IS NOT NULL")
    quarter_cents = cents("order_value") * 4
    histogram = (
        orders.distinct().groupBy("restaurant_id", quarter_cents.alias("value")).count()
    )
    histogram = histogram.withColumn(
        "total", F.sum("count").over(Window.partitionBy("restaurant_id"))
    )
    medians = _with_median(
        histogram.filter(f"total >= {min_orders}"), "value", "median"
    )
    deviations = _with_median(
        medians.withColumn("distance", expr("abs(value - median)")),
        "distance",
        "deviation",
    )
    restaurant_stats = (
        deviations.filter("deviation > 0")
        .select("restaurant_id", "median", "deviation")
        .distinct()
    )
    return (
        lookup(
            orders, prepare_lookup_table(restaurant_stats), "restaurant_id", how="inner"
        )
        .filter(
            F.abs(quarter_cents - col("median")) > max_deviations * col("deviation")
        )
        .distinct()
        .selectExpr(
            *("order_id", "restaurant_id", "order_date", "order_value"),
            "median / 400 AS median_value",
            "deviation / 400 AS median_deviation",
        )
    )


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, revenue, cancellations, delivery time and repeat customers for every stored restaurant."""
    return score_restaurants(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, RESTAURANTS)
    )


def top_restaurants_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five restaurants by revenue per cuisine and week."""
    return top_earners(
        read_table(spark, data_dir, ORDERS), read_table(spark, data_dir, RESTAURANTS)
    )


def approx_busiest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top twenty restaurants by fact row count per week."""
    return rank_restaurants_by_volume(read_table(spark, data_dir, ORDERS))


def restaurant_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each restaurant's peak concurrent open orders and total busy time."""
    return compute_peak_load(read_table(spark, data_dir, ORDERS))


def restaurant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each restaurant's five closest matches by customer overlap."""
    return similar_restaurants(read_table(spark, data_dir, ORDERS))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored orders whose value is an outlier for their restaurant."""
    return unusual_order_values(read_table(spark, data_dir, ORDERS))


def _with_median(histogram: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the per-restaurant median of ``value_col``, where each row represents ``count`` of ``total`` orders."""
    window = Window.partitionBy("restaurant_id")
    lower_median = F.min(when(expr("2 * so_far >= total"), col(value_col))).over(window)
    upper_median = F.min(when(expr("2 * so_far > total"), col(value_col))).over(window)
    cumulative_counts = histogram.withColumn(
        "so_far", F.sum("count").over(window.orderBy(value_col))
    )
    return cumulative_counts.withColumn(
        output_col, shiftright(lower_median + upper_median, 1)
    ).drop("so_far")
