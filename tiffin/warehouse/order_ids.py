"""Checks on the sequential order ids that producers assign: reused ids, gaps, and already stored ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
)

from tiffin.functions.payloads import with_order_fields
from tiffin.operators.id_sets import (
    ID_BITMAP_SCHEMA,
    build_id_bitmap,
    with_membership_flag,
)
from tiffin.operators.running import running_max, with_running_aggregates
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_records, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.workspace import create_workspace

# Rows that match on these columns are the same order, regardless of status and amounts.
ORDER_IDENTITY = ("order_id", "customer_id", "restaurant_id", "order_date")


def find_reused_ids(fact: DataFrame, records: DataFrame) -> DataFrame:
    """Return ids shared by different orders, all but one of which ingestion would drop as duplicates."""
    stored = fact.select(*ORDER_IDENTITY, lit(True).alias("stored"))
    streamed = with_order_fields(records, ORDER_IDENTITY).select(
        *ORDER_IDENTITY, lit(False).alias("stored")
    )
    return (
        stored.unionByName(streamed)
        .dropna()
        .groupBy(*ORDER_IDENTITY)
        .agg(
            bool_or("stored").alias("in_fact"),
            bool_or(~col("stored")).alias("in_stream"),
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("order_count"),
            count_if("in_fact").alias("stored_orders"),
            count_if("in_stream").alias("streamed_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .filter("order_count > 1")
    )


def find_id_gaps(fact: DataFrame, records: DataFrame) -> DataFrame:
    """Return the gaps between stored ids, with the number of ids in each that are recoverable from the stream.

    Every id is assigned to the greatest stored id below it. That groups each gap's streamed ids with the
    stored id that ends the gap, so no range join is needed and the cost is independent of gap width.
    """
    boundary_ids = _landmark_ids(fact, with_order_fields(records, ["order_id"]))
    return (
        with_running_aggregates(
            boundary_ids, [], ["order_id"], {"stored_before": running_max("stored_id")}
        )
        .filter(
            "stored_id IS NULL OR (NOT continues_run AND stored_before + 1 < order_id)"
        )
        .groupBy("stored_before")
        .agg(
            F.max("stored_id").alias("stored_after"),
            count_if(isnull("stored_id")).alias("recoverable_ids"),
        )
        .dropna()
        .selectExpr(
            "stored_before + 1 AS gap_start",
            "stored_after - 1 AS gap_end",
            "try_subtract(stored_after - 1, stored_before) AS missing_ids",
            "recoverable_ids",
        )
    )


def screen_order_ids(records: DataFrame, stored_id_bitmap: DataFrame) -> DataFrame:
    """Return each streamed id with its record count and a flag for membership in ``stored_id_bitmap``."""
    ids = with_order_fields(records, ["order_id"]).filter("order_id IS NOT NULL")
    counts = ids.groupBy("order_id").agg(count("*").alias("record_count"))
    return with_membership_flag(counts, "order_id", stored_id_bitmap, "maybe_stored")


def reused_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids used by more than one order across the fact table and the stored stream."""
    return find_reused_ids(
        read_table(spark, data_dir, ORDERS), read_records(spark, data_dir)
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the fact table's ids and how many ids in each a backfill could recover."""
    return find_id_gaps(
        read_table(spark, data_dir, ORDERS), read_records(spark, data_dir)
    )


def approx_known_order_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a bitmap of the fact table's ids and check the stored stream against that bitmap alone.

    Ids are sequential, so an exact bitmap is far smaller than a Bloom filter and has no false positives.
    """
    bitmap_table = AppendTable(create_workspace(spark, "stored-ids"), ID_BITMAP_SCHEMA)
    bitmap_table.append(
        build_id_bitmap(read_table(spark, data_dir, ORDERS), "order_id")
    )
    return screen_order_ids(read_records(spark, data_dir), bitmap_table.read())


def _landmark_ids(fact: DataFrame, streamed: DataFrame) -> DataFrame:
    """Return the distinct ids that may be in or adjacent to a gap; stored_id is the id if stored, else null.

    Ids are first packed into 64-bit words, which shrinks the shuffle and lets bitwise operations find stored
    ids whose neighbours are both stored. Those are the vast majority and are filtered out before the sort.
    """
    stored_bitmap = build_id_bitmap(fact, "order_id").withColumnRenamed(
        "bits", "stored"
    )
    streamed_bitmap = build_id_bitmap(streamed, "order_id").withColumnRenamed(
        "bits", "streamed"
    )
    return (
        stored_bitmap.join(streamed_bitmap, "word_no", "full")
        .fillna(0)
        .withColumn(
            "enclosed",
            expr("stored & shiftleft(stored, 1) & shiftrightunsigned(stored, 1)"),
        )
        .withColumn("place", explode(expr("sequence(0, 63)")))
        .filter("getbit((stored | streamed) & ~enclosed, place) = 1")
        .withColumn("order_id", expr("shiftleft(word_no, 6) + place"))
        .selectExpr(
            "order_id",
            "IF(getbit(stored, place) = 1, order_id, NULL) AS stored_id",
            "getbit(shiftleft(stored, 1), place) = 1 AS continues_run",
        )
    )
