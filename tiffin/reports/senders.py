"""Producer data quality reports: schema drift, payload recovery and shard routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    regexp_replace,
    struct,
    when,
)

from tiffin.functions.payloads import (
    STRICT_JSON_OPTIONS,
    payload_text,
    try_parse_field,
    with_order_fields,
)
from tiffin.functions.structs import flatten_struct
from tiffin.schema import ORDERS, Field
from tiffin.sources.tables import read_records


def unknown_names(records: DataFrame) -> DataFrame:
    """Return the top-level JSON keys that ingestion ignores, with record counts and first and last seen times.

    ``meant_name`` is the expected key that differs only in case, if any. Such a match indicates data loss.
    """
    expected_keys = [field.sender_name for field in ORDERS.fields]
    json_keys = array_distinct(
        map_keys(from_json(payload_text(), "map<string,string>", STRICT_JSON_OPTIONS))
    )
    matched_key = coalesce(
        *(when(lower("json_name") == key.lower(), key) for key in expected_keys)
    )
    return (
        records.select("arrived_at", explode_outer(json_keys).alias("json_name"))
        .filter(~col("json_name").isin(expected_keys))
        .groupBy("json_name", matched_key.alias("meant_name"))
        .agg(
            count("*").alias("record_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def salvage_orders(records: DataFrame) -> DataFrame:
    """Return the records, such as quarantined ones, for which lenient parsing recovers additional fields.

    Lenient parsing accepts an order wrapped in an array, keys in any case and quoted numbers. Strictly parsed
    values take precedence, and ``recovered_fields`` lists the JSON keys of the fields that were filled in.
    """
    unwrapped_json = regexp_replace(
        payload_text(), r"(?s)^\s*\[\s*(\{.*\})\s*\]\s*\z", "$1"
    )
    documents = from_json(
        concat(lit("["), unwrapped_json, lit("]")),
        "array<map<string,string>>",
        STRICT_JSON_OPTIONS,
    )
    fallback_cols = [
        when(isnull(field.name), _parse_field_leniently(field)).alias(field.sender_name)
        for field in ORDERS.fields
    ]
    recovered_fields = concat_ws(
        ",", *(when(isnotnull(f.sender_name), f.sender_name) for f in ORDERS.fields)
    )
    return (
        with_order_fields(records)
        .filter(" OR ".join(f"{name} IS NULL" for name in ORDERS.columns))
        .select("*", flatten_struct(struct(documents.alias("documents"))))
        .filter("size(documents) = 1")
        .select("*", flatten_struct(struct(*fallback_cols)))
        .select(
            "sequence_number",
            *(
                coalesce(field.name, field.sender_name).alias(field.name)
                for field in ORDERS.fields
            ),
            recovered_fields.alias("recovered_fields"),
        )
        .filter("recovered_fields != ''")
    )


def split_orders(records: DataFrame) -> DataFrame:
    """Return orders whose records span multiple shards and therefore have no ordering guarantee."""
    has_key_mismatch = col("partition_key") != col("order_id").cast("string")
    return (
        with_order_fields(records, ["order_id"])
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", "shard_no")
        .agg(count("*").alias("records"), count_if(has_key_mismatch).alias("miskeyed"))
        .groupBy("order_id")
        .agg(
            count("*").alias("shard_count"),
            F.sum("records").alias("record_count"),
            F.sum("miskeyed").alias("miskeyed_records"),
        )
        .filter("shard_count > 1")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys in the stored stream that are not part of the order schema."""
    return unknown_names(read_records(spark, data_dir))


def salvage_order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored records with fixable producer formatting errors, with the affected fields recovered."""
    return salvage_orders(read_records(spark, data_dir))


def orders_split_across_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders in the stored stream that were routed to more than one shard."""
    return split_orders(read_records(spark, data_dir))


def _parse_field_leniently(field: Field) -> Column:
    """Parse the first non-null value whose key matches the field, ignoring case; return null if parsing fails."""
    match_condition = (
        f"lower(entry.key) = '{field.sender_name.lower()}' AND entry.value IS NOT NULL"
    )
    raw_value = expr(
        f"get(filter(map_entries(documents[0]), entry -> {match_condition}), 0).value"
    )
    return try_parse_field(raw_value, field)
