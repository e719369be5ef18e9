"""Placeholder rows for late-arriving dimension members that orders already reference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tiffin.functions.payloads import with_order_fields
from tiffin.schema import DIMENSIONS, ORDERS, Dimension
from tiffin.session import run_concurrently
from tiffin.sources.tables import read_records, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.workspace import materialize, create_workspace, no_rows
from tiffin.warehouse.members import MEMBER_KEY_COLUMNS, all_members, mentions

PLACEHOLDER_NAME = "Unknown"


def add_placeholders(
    tables: Mapping[Dimension, AppendTable], orders: DataFrame
) -> DataFrame:
    """Append a row with only an id and a placeholder name for each member missing from the three dimensions.

    Returns the added members with the count and earliest date of the orders that reference them. Referential
    integrity is verified afterwards, and the operation is idempotent.
    """
    spark = orders.sparkSession
    referenced_members = materialize(
        mentions(orders, "order_date")
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(
            count("*").alias("mention_count"),
            F.min("order_date").alias("first_order_date"),
        )
    )

    def find_missing_members() -> DataFrame:
        existing_members = all_members(
            {dimension: table.read() for dimension, table in tables.items()}
        )
        return referenced_members.join(
            existing_members, list(MEMBER_KEY_COLUMNS), "left_anti"
        )

    placeholders = materialize(
        find_missing_members().withColumn("member_name", lit(PLACEHOLDER_NAME))
    )

    def append_placeholders(dimension: Dimension) -> None:
        rows = placeholders.filter(col("member_kind") == dimension.kind)
        rows = rows.selectExpr(
            f"member_id AS {dimension.key}", f"member_name AS {dimension.name_column}"
        )
        tables[dimension].append(
            no_rows(spark, dimension.schema).unionByName(rows, allowMissingColumns=True)
        )

    run_concurrently(spark, append_placeholders, tables)
    if not find_missing_members().isEmpty():
        raise RuntimeError("some references are still broken after adding placeholders")
    return placeholders.select(
        *MEMBER_KEY_COLUMNS, "member_name", "mention_count", "first_order_date"
    )


def add_placeholder_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholders added to copies of the dimensions to cover all stored and streamed orders."""
    workspace = create_workspace(spark, "placeholders")
    tables = {
        dimension: AppendTable(workspace / dimension.name, dimension.schema)
        for dimension in DIMENSIONS
    }
    run_concurrently(
        spark,
        lambda dimension: tables[dimension].append(
            read_table(spark, data_dir, dimension)
        ),
        tables,
    )
    columns = [*(dimension.key for dimension in DIMENSIONS), "order_date"]
    streamed = with_order_fields(read_records(spark, data_dir), columns).select(
        *columns
    )
    return add_placeholders(
        tables,
        read_table(spark, data_dir, ORDERS).select(*columns).unionByName(streamed),
    )
