"""Publish orders to a sharded log and inspect individual shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tiffin.functions.payloads import encode_order, payload_text, with_order_fields
from tiffin.functions.records import sequence_sort_keys
from tiffin.operators.running import with_row_index
from tiffin.schema import ORDERS, RECORDS
from tiffin.sources.record_log import RecordLog
from tiffin.sources.tables import read_table
from tiffin.storage.workspace import create_workspace

DEFAULT_FETCH_SIZE = 10


def order_messages(orders: DataFrame) -> DataFrame:
    """Serialize each order to JSON, using its id as the partition key so all records of an order share a shard."""
    partition_key = coalesce(col("order_id").cast("string"), lit("null"))
    return orders.select(
        partition_key.alias("partition_key"), encode_order().alias("payload")
    )


def number_fetches(
    records: DataFrame, fetch_size: int = DEFAULT_FETCH_SIZE
) -> DataFrame:
    """Decode one shard's records, number them oldest first and assign each to the fetch that would return it."""
    order_columns = ("order_id", "order_date", "order_status")
    sequence_columns = [
        name for name in ("sequence_number", "sequence_text") if name in records.columns
    ]
    indexed = with_row_index(
        records.select(*sequence_columns, "payload"),
        [],
        sequence_sort_keys(records),
        "position",
    )
    return with_order_fields(indexed, order_columns).select(
        *sequence_columns,
        expr("position + 1 AS record_no"),
        expr(f"position DIV {fetch_size} + 1 AS fetch_no"),
        payload_text().alias("payload_text"),
        *order_columns,
    )


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every fact row to a new log, then read back and decode the records."""
    log = RecordLog.create(create_workspace(spark, "publish"))
    log.publish(order_messages(read_table(spark, data_dir, ORDERS)))
    envelope_columns = (
        "sequence_number",
        "shard_no",
        "partition_key",
        payload_text().alias("payload_text"),
    )
    return with_order_fields(log.read()).select(*envelope_columns, *ORDERS.columns)


def scan_shard(spark: SparkSession, data_dir: str, shard_no: int = 1) -> DataFrame:
    """Return one shard's stored records, decoded, numbered in sequence order and grouped into fetches of ten."""
    return number_fetches(
        read_table(spark, data_dir, RECORDS).filter(col("shard_no") == shard_no)
    )
