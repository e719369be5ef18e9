"""Cleaned views of tables with unenforced key constraints, shared by maintenance jobs, reports and models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tiffin.operators.groups import union_all
from tiffin.operators.joins import lookup
from tiffin.schema import DIMENSIONS, Dimension

MEMBER_KEY_COLUMNS = ("member_kind", "member_id")


def member_attributes(
    dimension_df: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Return one row per non-null dimension key, resolving conflicts with each attribute's minimum non-null value."""
    members = dimension_df.filter(f"{dimension.key} IS NOT NULL")
    if not attributes:
        return members.select(dimension.key).distinct()
    return members.groupBy(dimension.key).agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def with_attributes(
    orders: DataFrame, dimension_df: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Left-join dimension attributes without dropping or duplicating orders. Unmatched orders get nulls."""
    return lookup(
        orders, member_attributes(dimension_df, dimension, *attributes), dimension.key
    )


def as_members(df: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
    """Select the dimension's kind as member_kind and its key as member_id, followed by the given columns."""
    return df.selectExpr(
        f"'{dimension.kind}' AS member_kind", f"{dimension.key} AS member_id", *columns
    )


def all_members(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return the distinct non-null member keys across the given dimensions."""
    members = union_all(
        as_members(df, dimension) for dimension, df in dimensions.items()
    )
    return members.filter("member_id IS NOT NULL").distinct()


def mentions(orders: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each order into one row per referenced customer, restaurant and driver, keeping the given columns."""
    foreign_keys = [
        col(dimension.key).alias(dimension.kind) for dimension in DIMENSIONS
    ]
    return orders.unpivot(list(columns), foreign_keys, *MEMBER_KEY_COLUMNS).filter(
        "member_id IS NOT NULL"
    )
