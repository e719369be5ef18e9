"""Reconcile the fact table with its source stream and backfill missing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, struct, when, zeroifnull

from tiffin.functions.payloads import with_order_fields
from tiffin.operators.groups import first_per_key
from tiffin.operators.id_sets import build_id_bitmap, with_ids, without_ids
from tiffin.operators.joins import lookup, prepare_lookup_table
from tiffin.schema import ARRIVAL_ORDER, ORDERS
from tiffin.sources.tables import read_records, read_table
from tiffin.storage.append_table import AppendTable
from tiffin.storage.workspace import materialize, create_workspace


def reconcile(fact: DataFrame, records: DataFrame) -> DataFrame:
    """Return a finding for each order id that was streamed, or stored with a date since the stream began.

    The finding is fact_only, stream_only, equal (a stored row matches the order's first record on all ten
    fields) or different. The rest of the fact table is filtered out before aggregation.
    """
    first_record = F.min(
        struct(*ARRIVAL_ORDER, struct(*ORDERS.columns).alias("fields"))
    )
    streamed = materialize(
        with_order_fields(records)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(count("*").alias("stream_records"), first_record.alias("first"))
    )
    recent = fact.filter(col("order_date") >= records.agg(F.min("arrived_at")).scalar())
    in_scope_ids = prepare_lookup_table(
        build_id_bitmap(
            recent.select("order_id").union(streamed.select("order_id")), "order_id"
        )
    )
    stored = (
        lookup(
            with_ids(fact, "order_id", in_scope_ids),
            streamed.select("order_id", "first.fields"),
            "order_id",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("fact_rows"),
            bool_or(struct(*ORDERS.columns).eqNullSafe(col("fields"))).alias("matched"),
        )
    )
    finding = (
        when(isnull("stream_records"), "fact_only")
        .when(isnull("fact_rows"), "stream_only")
        .when(col("matched"), "equal")
        .otherwise("different")
    )
    return streamed.join(stored, "order_id", "full").select(
        "order_id",
        finding.alias("finding"),
        zeroifnull("stream_records").alias("stream_records"),
        zeroifnull("fact_rows").alias("fact_rows"),
        col("first.sequence_number").alias("first_sequence"),
    )


def backfill(fact_table: AppendTable, records: DataFrame) -> DataFrame:
    """Append the first record of every order missing from ``fact_table``, however late it arrived.

    Returns the appended rows with their sequence_number. The load is atomic and idempotent, so an
    interrupted run can safely be retried and a second run adds nothing.
    """
    orders = with_order_fields(records).select(*ORDERS.columns, *ARRIVAL_ORDER)
    missing = without_ids(
        orders,
        "order_id",
        prepare_lookup_table(build_id_bitmap(fact_table.read(), "order_id")),
    )
    appended = materialize(
        first_per_key(missing, ["order_id"], ARRIVAL_ORDER).drop("arrived_at")
    )
    fact_table.append(appended)
    return appended


def reconcile_stream_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored stream with the fact table by order id."""
    return reconcile(read_table(spark, data_dir, ORDERS), read_records(spark, data_dir))


def backfill_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the fact table from the stored stream and return the added orders."""
    fact_table = AppendTable(
        create_workspace(spark, "backfill") / ORDERS.name, ORDERS.schema
    )
    fact_table.append(read_table(spark, data_dir, ORDERS))
    return backfill(fact_table, read_records(spark, data_dir))
