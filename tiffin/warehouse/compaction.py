"""Deduplicate a fact table that has multiple rows per order after repeated appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit

from tiffin.functions.orders import stage
from tiffin.operators.groups import first_per_key, repeat_rows
from tiffin.operators.joins import lookup, prepare_lookup_table
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.loads import LoadId
from tiffin.storage.location import Location
from tiffin.storage.versioned_table import BY_ORDER_DAY, VersionedTable
from tiffin.storage.workspace import materialize, create_workspace


def split_surplus(fact_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by order id and return the retained rows, with a source_rows count, and the removed rows.

    The row with the earliest order_date is retained, with ties broken by highest stage, then by the other columns
    ascending. All rows with a null id are removed. Only the few ids with duplicates are sorted.
    """
    key_counts = fact_df.groupBy("order_id").agg(count("*").alias("source_rows"))
    key_violations = prepare_lookup_table(
        key_counts.filter("order_id IS NULL OR source_rows > 1")
    )
    unique_rows = lookup(
        fact_df, key_violations.select("order_id"), "order_id", how="left_anti"
    )
    versions = materialize(
        lookup(fact_df, key_violations, "order_id", how="inner")
        .groupBy(*ORDERS.columns, "source_rows")
        .agg(count("*").alias("copies"))
    )
    canonical_rows = first_per_key(
        versions.filter("order_id IS NOT NULL"), ["order_id"], _dedup_sort_order()
    )
    removed_counts = (
        versions.unionByName(canonical_rows.withColumn("copies", lit(-1)))
        .groupBy(*ORDERS.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    deduplicated = canonical_rows.drop("copies").unionByName(
        unique_rows.withColumn("source_rows", lit(1))
    )
    return deduplicated, repeat_rows(removed_counts, "copies")


def compact(fact_df: DataFrame, target: Location, archive: Location) -> VersionedTable:
    """Write one row per order to ``target``, partitioned by order day, and the removed rows to ``archive``.

    Removed rows are archived before the new version is committed, so every row is always in at least one place,
    and the old version stays readable throughout. Retrying an interrupted run does not archive rows twice.
    ``fact_df`` may be read from the target itself.
    """
    table = VersionedTable(target, f"{ORDERS.schema}, source_rows bigint", BY_ORDER_DAY)
    deduplicated, removed = split_surplus(fact_df.select(*ORDERS.columns))
    AppendTable(archive, ORDERS.schema).append(
        removed, LoadId(f"compaction-of-{fact_df.count()}", table.version() + 1)
    )
    table.replace(deduplicated)
    return table


def compact_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the fact table, partitioned by day, with exactly one row per order id."""
    workspace = create_workspace(spark, "compaction")
    return compact(
        read_table(spark, data_dir, ORDERS),
        workspace / ORDERS.name,
        workspace / "surplus",
    ).read()


def _dedup_sort_order() -> list[Column]:
    tiebreakers = [
        name for name in ORDERS.columns if name not in ("order_id", "order_date")
    ]
    return [
        asc_nulls_last("order_date"),
        stage().desc(),
        *map(asc_nulls_last, tiebreakers),
    ]
