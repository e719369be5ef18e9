"""Denormalize the star schema into one reporting table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tiffin.functions.orders import amount_paid
from tiffin.functions.times import day_of
from tiffin.operators.parts import PARTITION_COLUMN, Parts, choose_partition_count
from tiffin.schema import CUSTOMERS, DRIVERS, ORDERS, RESTAURANTS, Dimension
from tiffin.sources.tables import read_dimensions, read_table
from tiffin.storage.workspace import create_workspace
from tiffin.warehouse.catalog import Warehouse
from tiffin.warehouse.members import member_attributes

REPORTED_ATTRIBUTES = {
    CUSTOMERS: ("customer_name", "registration_date"),
    RESTAURANTS: ("restaurant_name", "cuisine_type", "restaurant_rating"),
    DRIVERS: ("driver_name", "driver_vehicle_type", "driver_rating"),
}


def wide_orders(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Deduplicate the fact rows and add the total amount and attributes from the three dimensions.

    Orders are shuffled once, before the joins widen the rows, and the output is clustered by day.
    """
    partitioner = Parts(
        fact, choose_partition_count(fact), unix_date(day_of("order_date"))
    )
    orders = (
        partitioner.deal(partitioner.thinned(fact))
        .distinct()
        .withColumn("total_amount", amount_paid())
    )
    for dimension, attributes in REPORTED_ATTRIBUTES.items():
        orders = partitioner.lookup(
            orders,
            member_attributes(dimensions[dimension], dimension, *attributes),
            dimension.key,
        )
    return orders.drop(PARTITION_COLUMN)


def store_wide_orders(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Publish the catalog table wide_orders, partitioned by order_day. It replaces an earlier run once complete."""
    orders = wide_orders(fact, dimensions).withColumn("order_day", day_of("order_date"))
    return warehouse.publish(
        "wide_orders", orders, partition_by="order_day", rebalance=False
    )


def build_wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the reporting table of orders joined to their customer, restaurant and driver."""
    warehouse = Warehouse.in_workspace(create_workspace(spark, "wide-orders"))
    fact = read_table(spark, data_dir, ORDERS)
    return store_wide_orders(fact, read_dimensions(spark, data_dir), warehouse).drop(
        "order_day"
    )
