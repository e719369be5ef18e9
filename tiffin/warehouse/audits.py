"""Audit primary and foreign key constraints, which the warehouse declares but does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tiffin.operators.groups import union_all
from tiffin.operators.id_sets import build_id_bitmap, with_membership_flag, without_ids
from tiffin.operators.joins import prepare_lookup_table
from tiffin.schema import ORDERS, STAR_TABLES, Dimension, Table
from tiffin.session import run_concurrently
from tiffin.sources.tables import read_dimensions, read_table
from tiffin.warehouse.members import MEMBER_KEY_COLUMNS, as_members


def broken_primary_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return null or duplicate primary key values with their total and distinct row counts."""
    return (
        df.groupBy(*table.columns)
        .count()
        .groupBy(col(table.key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter("key_value IS NULL OR row_count > 1")
        .select(lit(table.name).alias("table_name"), "*")
    )


def member_id_sets(
    dimensions: Mapping[Dimension, DataFrame],
) -> dict[Dimension, DataFrame]:
    """Build a bitmap of each dimension's keys, which can often be broadcast when the raw keys are too large."""
    spark = next(iter(dimensions.values())).sparkSession
    bitmaps = run_concurrently(
        spark,
        lambda dim: prepare_lookup_table(build_id_bitmap(dimensions[dim], dim.key)),
        dimensions,
    )
    return dict(zip(dimensions, bitmaps))


def broken_references(
    orders: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each order's foreign keys that are missing from their dimension, with the affected row count.

    Each dimension is joined separately, against only two columns of the orders.
    """
    orphaned_dfs = (
        as_members(without_ids(orders, dimension.key, bitmap), dimension, "order_id")
        for dimension, bitmap in member_id_sets(dimensions).items()
    )
    return (
        union_all(orphaned_dfs)
        .groupBy(*MEMBER_KEY_COLUMNS, "order_id")
        .agg(count("*").alias("row_count"))
        .withColumnRenamed("member_id", "missing_id")
    )


def with_unknown_member_flags(
    orders: DataFrame, id_bitmaps: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add an ``unknown_<kind>`` flag per dimension, true if a non-null foreign key is missing from its bitmap.

    ``id_bitmaps`` is the output of ``member_id_sets``.
    """
    for dimension, bitmap in id_bitmaps.items():
        flag = f"unknown_{dimension.kind}"
        orders = with_membership_flag(orders, dimension.key, bitmap, "_known")
        orders = orders.withColumn(
            flag, expr(f"{dimension.key} IS NOT NULL AND NOT _known")
        ).drop("_known")
    return orders


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys in all four star schema tables."""
    return union_all(
        broken_primary_keys(read_table(spark, data_dir, table), table)
        for table in STAR_TABLES
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that reference a nonexistent customer, restaurant or driver."""
    return broken_references(
        read_table(spark, data_dir, ORDERS), read_dimensions(spark, data_dir)
    )
