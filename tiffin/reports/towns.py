"""Sales by town, with the town and state parsed from addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    regexp_extract,
    struct,
    trim,
)

from tiffin.functions.orders import sum_amount
from tiffin.operators.joins import lookup
from tiffin.reports.orders import delivered_orders
from tiffin.schema import CUSTOMERS, ORDERS, RESTAURANTS, Dimension
from tiffin.sources.tables import read_table
from tiffin.warehouse.members import member_attributes

# Matches the town, state and postal code at the end of an address, e.g. ", Town, QB 01234".
_TOWN_STATE_PATTERN = r", ([^,]+), ([A-Z]{2}) [0-9]{5}\z"


def member_places(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Parse each dimension member's address into a ``<kind>_place`` struct (state, town).

    Uses the minimum address per member and drops members whose address cannot be parsed.
    """
    address_col = f"{dimension.kind}_address"
    address = trim(address_col)
    town, state = (
        regexp_extract(address, _TOWN_STATE_PATTERN, group) for group in (1, 2)
    )
    place = struct(state.alias("state"), town.alias("town"))
    parseable_df = member_attributes(df, dimension, address_col).filter(
        address.rlike(_TOWN_STATE_PATTERN)
    )
    return parseable_df.select(dimension.key, place.alias(f"{dimension.kind}_place"))


def town_sales(
    fact_orders: DataFrame, restaurants: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate delivered orders by restaurant state and town, including a count of out-of-town orders.

    Orders with an unknown restaurant location are grouped into one row with a null state and town.
    """
    orders = lookup(
        delivered_orders(fact_orders),
        member_places(restaurants, RESTAURANTS),
        "restaurant_id",
    )
    return (
        lookup(orders, member_places(customers, CUSTOMERS), "customer_id")
        .groupBy(
            col("restaurant_place.state").alias("state"),
            col("restaurant_place.town").alias("town"),
        )
        .agg(
            count("*").alias("order_count"),
            sum_amount("order_value").alias("revenue"),
            count_distinct("restaurant_id").alias("restaurant_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_if(col("customer_place") != col("restaurant_place")).alias(
                "outside_orders"
            ),
        )
    )


def sales_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each town's revenue and counts of delivered orders, restaurants, customers and out-of-town orders."""
    return town_sales(
        *(
            read_table(spark, data_dir, table)
            for table in (ORDERS, RESTAURANTS, CUSTOMERS)
        )
    )
