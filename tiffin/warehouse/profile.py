"""Weekly data quality profile of the fact table's columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from tiffin.functions.orders import cents, has_status
from tiffin.functions.times import epoch_micros, week_start
from tiffin.schema import ORDERS, STATUSES, VALID_RANGES, Field
from tiffin.sources.tables import read_table


def profile_orders(fact: DataFrame) -> DataFrame:
    """Compute row, null, distinct, most-frequent-value and invalid counts per week and column.

    All five metrics are derived from value counts. The nine non-status columns are converted to integers
    and unpivoted, so they share a single scan and shuffle.
    """
    integer_cols = [
        _as_integer(field).alias(field.name)
        for field in ORDERS.fields
        if field.name != "order_status"
    ]
    integer_counts = _value_counts(fact, integer_cols, "number").withColumns(
        {"is_null": isnull("number"), "is_invalid": _is_out_of_range(col("number"))}
    )
    status_counts = _value_counts(
        fact, [col("order_status")], "order_status"
    ).withColumns(
        {"is_null": isnull("order_status"), "is_invalid": ~has_status(*STATUSES)}
    )
    return (
        integer_counts.drop("number")
        .unionByName(status_counts.drop("order_status"))
        .groupBy("week_start", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(is_null, count, 0)) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
            expr("max(IF(is_null, 0, count)) AS top_count"),
            expr("sum(IF(is_invalid AND NOT is_null, count, 0)) AS invalid_count"),
        )
    )


def profile_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly data quality profile of every fact table column, including duplicate rows."""
    return profile_orders(read_table(spark, data_dir, ORDERS))


def _value_counts(
    fact: DataFrame, columns: Sequence[Column], value_column: str
) -> DataFrame:
    weekly = fact.select(week_start("order_date").alias("week_start"), *columns)
    return (
        weekly.unpivot("week_start", None, "column_name", value_column)
        .groupBy("week_start", "column_name", value_column)
        .count()
    )


def _is_money(field: Field) -> bool:
    return field.spark_type.startswith("decimal")


def _as_integer(field: Field) -> Column:
    if field.spark_type == "timestamp_ntz":
        return epoch_micros(field.name)
    return cents(field.name) if _is_money(field) else col(field.name).cast("bigint")


def _is_out_of_range(value: Column) -> Column:
    out_of_range = lit(False)
    for name, (min_value, max_value) in VALID_RANGES.items():
        scale = 100 if _is_money(ORDERS.field(name)) else 1
        out_of_range |= (col("column_name") == name) & ~value.between(
            min_value * scale, max_value * scale
        )
    return out_of_range
