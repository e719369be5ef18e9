"""Slowly changing dimension (SCD Type 2) history and point-in-time joins to orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tiffin.operators.groups import first_per_key
from tiffin.operators.hot_keys import HotKeys, lookup_distinct
from tiffin.operators.joins import lookup
from tiffin.schema import ORDERS, RESTAURANT_SNAPSHOTS, RESTAURANTS, Dimension
from tiffin.sources.tables import read_table

LAST_LOAD_DAY = date(2025, 11, 27)


def versions_from_snapshots(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD Type 2 versions from a series of full snapshots, each identified by its snapshot_date.

    valid_from is inclusive; valid_to is exclusive and marks the next snapshot that changes or omits the member.
    Duplicate ids within a snapshot resolve to the row that sorts first. Rows with a null id are ignored.
    """
    key = dimension.key
    attributes = dimension.columns[1:]
    valid_rows = snapshots.filter(f"{key} IS NOT NULL")
    # All steps reuse one shuffle by id, unless a hot key needs to be deduplicated before the shuffle.
    by_id = (
        valid_rows
        if HotKeys(valid_rows, key).any_in(key)
        else valid_rows.repartition(key)
    )
    members = first_per_key(
        by_id, [key, "snapshot_date"], list(map(asc_nulls_last, attributes))
    )
    # The windows stay small: one row per snapshot here, and at most one per snapshot for each member below.
    next_snapshot_date = lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    snapshot_dates = (
        valid_rows.select("snapshot_date")
        .distinct()
        .withColumn("held_until", next_snapshot_date)
    )

    attribute_struct = struct(*attributes)
    member_window = Window.partitionBy(key).orderBy("snapshot_date")
    is_consecutive = (
        lag("held_until").over(member_window).eqNullSafe(col("snapshot_date"))
    )
    is_same_version = is_consecutive & lag(attribute_struct).over(
        member_window
    ).eqNullSafe(attribute_struct)
    return (
        lookup(members, broadcast(snapshot_dates), "snapshot_date")
        .withColumn("begins", ~is_same_version)
        .withColumn(
            "valid_from",
            F.max(when(col("begins"), col("snapshot_date"))).over(member_window),
        )
        .groupBy(*dimension.columns, "valid_from")
        .agg(max_by("held_until", "snapshot_date").alias("valid_to"))
    )


def with_version(
    orders: DataFrame, versions: DataFrame, dimension: Dimension, distinct: bool = False
) -> DataFrame:
    """Add the attributes and validity dates of the version in effect on each order date, or nulls if none is.

    A member has at most one version per snapshot, so versions are joined as one small array per key.
    With ``distinct``, orders are deduplicated as part of the join, which is cheaper than doing so beforehand.
    """
    version = struct(*dimension.columns[1:], "valid_from", "valid_to")
    versions_by_member = versions.groupBy(dimension.key).agg(
        collect_list(version).alias("versions")
    )
    validity_predicate = (
        "v.valid_from <= DATE(order_date) AND nvl(DATE(order_date) < v.valid_to, true)"
    )
    if distinct:
        joined = lookup_distinct(
            orders,
            versions_by_member,
            dimension.key,
            identity=[ORDERS.key, "order_date"],
        )
    else:
        joined = lookup(orders, versions_by_member, dimension.key)
    effective_version = expr(f"get(filter(versions, v -> {validity_predicate}), 0)")
    return joined.withColumn("version", effective_version).select(
        *orders.columns, "version.*"
    )


def orders_with_restaurant_version(
    spark: SparkSession, data_dir: str, load_date: date = LAST_LOAD_DAY
) -> DataFrame:
    """Join each order to its restaurant as of the order date, using past snapshots and the current dimension."""
    current_snapshot = read_table(spark, data_dir, RESTAURANTS).withColumn(
        "snapshot_date", lit(load_date)
    )
    versions = versions_from_snapshots(
        read_table(spark, data_dir, RESTAURANT_SNAPSHOTS).unionByName(current_snapshot),
        RESTAURANTS,
    )
    return with_version(
        read_table(spark, data_dir, ORDERS), versions, RESTAURANTS, distinct=True
    )
