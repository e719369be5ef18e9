"""Encode and decode the order wire format: one UTF-8 JSON object per stream record.

Decoding never fails. A *bad field*, whose value does not fit its column type, becomes null while the other
fields are kept. A *bad document*, which is anything but one complete JSON object, decodes to all nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    to_json,
    when,
)

from tiffin.functions.iso_times import parse_iso_time
from tiffin.functions.structs import flatten_struct
from tiffin.schema import ORDERS, Field

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Matches numbers that would lose precision as doubles. They are quoted so the parser preserves every digit.
_LONG_NUMBER_PATTERN = r'"(?<=\w")(\s*+:\s*+)(-?(?=[\d.]{17})(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d{1,4}+)?+)(?![\deE.])'
# Spark expands decimals digit by digit, which takes minutes for 1e10000000. Only matching strings are cast.
_AMOUNT_PATTERN = (
    r"^[+-]?(?:\d{1,999}(?:\.\d{0,999})?|\.\d{1,999})(?:[eE][+-]?\d{1,4})?\z"
)
_CLOSING_BRACE_PATTERN = r"\}[ \t\r\n]*+\z"
_EMPTY_OBJECT_PATTERN = r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"


def encode_order() -> Column:
    """Serialize the ten order columns to a JSON payload that round-trips losslessly."""
    fields = [col(field.name).alias(field.sender_name) for field in ORDERS.fields]
    return to_json(struct(*fields), _LOSSLESS_JSON_OPTIONS).cast("binary")


def payload_text() -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return expr("try_validate_utf8(CAST(payload AS STRING))")


def try_parse_field(text: Column, field: Field) -> Column:
    """Parse a string as the field's type, or return null if it is invalid."""
    if field.spark_type == "timestamp_ntz":
        return parse_iso_time(text)
    if field.spark_type.startswith("decimal"):
        return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(field.spark_type))
    return text.try_cast(field.spark_type)


def with_order_fields(
    records: DataFrame, columns: Sequence[str] = tuple(ORDERS.columns)
) -> DataFrame:
    """Decode the requested order columns from ``payload`` and add them to the records.

    Valid records are parsed once. Spark's parser does not distinguish bad fields from bad documents, so records
    it flags as corrupt are parsed again with no order fields. Document validity is thus independent of ``columns``.
    """
    fields = [ORDERS.field(name) for name in columns]
    raw_fields = _parse_payload(
        {field.sender_name: _wire_type(field) for field in fields}
    )
    is_json_object = when(isnull("_sent._objection"), col("_sent._closed")).otherwise(
        _parse_payload({})["_closed"]
    )
    values = [
        try_parse_field(col(f"_sent.{field.sender_name}"), field).alias(field.name)
        for field in fields
    ]
    parsed = records.select("*", flatten_struct(struct(raw_fields.alias("_sent"))))
    return parsed.select(
        *records.columns, flatten_struct(when(is_json_object, struct(*values)))
    )


def with_payload_faults(orders: DataFrame) -> DataFrame:
    """Add validation error columns to decoded records. Requires ``payload`` and all ten order columns.

    Adds ``reason``, which is null for a valid record and otherwise the first match among empty,
    bad_document, bad_field and no_order_id, and ``bad_fields``, the JSON names of the bad fields. A field
    is bad when it has a value in the payload but decodes to null, so only records containing a null are
    parsed a second time, with every field read as a string.
    """
    has_nulls = expr(" OR ".join(f"{name} IS NULL" for name in ORDERS.columns))
    raw_fields = when(
        has_nulls,
        _parse_payload({field.sender_name: "string" for field in ORDERS.fields}),
    )
    is_json_object = expr(
        "_sent._closed AND _sent._objection IS NULL"
    ) | payload_text().rlike(_EMPTY_OBJECT_PATTERN)
    bad_field_names = [
        expr(
            f"IF(_sent.{field.sender_name} IS NOT NULL AND {field.name} IS NULL, '{field.sender_name}', NULL)"
        )
        for field in ORDERS.fields
    ]
    reason = (
        when(~has_nulls, None)
        .when(length("payload") == 0, "empty")
        .when(~is_json_object.eqNullSafe(True), "bad_document")
        .when(col("bad_fields").isNotNull(), "bad_field")
        .when(col("order_id").isNull(), "no_order_id")
    )
    return (
        orders.select("*", flatten_struct(struct(raw_fields.alias("_sent"))))
        .withColumn(
            "bad_fields",
            when(is_json_object, nullif(concat_ws(",", *bad_field_names), lit(""))),
        )
        .withColumn("reason", reason)
        .drop("_sent")
    )


def _parse_payload(field_types: Mapping[str, str]) -> Column:
    """Parse the payload into the given fields, a ``_closed`` sentinel and the corrupt-record field ``_objection``.

    The parser stops at the end of the first object and ignores trailing content. To detect this, the sentinel
    is inserted before the final brace, where it is only parsed if that brace closes the first object.
    """
    text = regexp_replace(payload_text(), _CLOSING_BRACE_PATTERN, ',"_closed":true}')
    if any(
        field.sender_name in field_types
        for field in ORDERS.fields
        if field.spark_type.startswith("decimal")
    ):
        text = regexp_replace(text, _LONG_NUMBER_PATTERN, '"$1"$2"')
    schema = (
        "".join(f"{name} {dtype}, " for name, dtype in field_types.items())
        + "_closed boolean, _objection string"
    )
    return from_json(
        text, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_objection"}
    )


def _wire_type(field: Field) -> str:
    """Return the JSON read type. Timestamps and decimals use strings because Spark's reader is too lenient."""
    return field.spark_type if field.spark_type in ("bigint", "int") else "string"
