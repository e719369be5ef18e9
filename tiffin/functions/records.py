"""Sort keys for stream records.

Some brokers use sequence numbers wider than 64 bits, and their records have a null sequence_number. Records from
every broker carry the full number in an additional ``sequence_text`` column, as an unpadded decimal string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, length

ARRIVAL_TYPE = "struct<arrived_at: timestamp_ntz, sequence_number: bigint, digits: int, sequence_text: string>"


def sequence_sort_keys(records: DataFrame) -> list[Column]:
    """Return columns that sort records numerically by sequence number, regardless of its length."""
    if "sequence_text" not in records.columns:
        return [col("sequence_number")]
    return [col("sequence_number"), length("sequence_text"), col("sequence_text")]


def arrival(records: DataFrame) -> Column:
    """Build the ``arrival`` struct, which sorts records in stream arrival order."""
    text_sql = (
        "sequence_text"
        if "sequence_text" in records.columns
        else "CAST(NULL AS STRING)"
    )
    return expr(
        f"struct(arrived_at, sequence_number, length({text_sql}) AS digits, {text_sql} AS sequence_text) AS arrival"
    )


def with_arrival_columns(orders: DataFrame) -> DataFrame:
    """Unpack arrived_at and sequence_number from ``arrival``, for tables that store them."""
    return orders.select("*", "arrival.arrived_at", "arrival.sequence_number")
