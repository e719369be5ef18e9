"""Exact sets of 64-bit ids, stored as tables of bitmap words.

A bitmap is built with an aggregation and probed with a join, so it never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright

from tiffin.operators.joins import lookup

ID_BITMAP_SCHEMA = "word_no bigint, bits bigint"


def bitmap_word_and_mask(id_col: str) -> tuple[Column, Column]:
    """Return an id's word index in the bitmap and its single-bit mask within that word."""
    return shiftright(id_col, 6), expr(f"shiftleft(1L, CAST({id_col} & 63 AS INT))")


def build_id_bitmap(df: DataFrame, id_col: str) -> DataFrame:
    """Build an exact bitmap of a column's ids, 64 consecutive ids per row. It is very compact for sequential ids."""
    return united(
        df.filter(f"{id_col} IS NOT NULL")
        .select(*bitmap_word_and_mask(id_col))
        .toDF("word_no", "bits")
    )


def united(words: DataFrame) -> DataFrame:
    """Merge the words of several bitmaps into one bitmap with a bitwise OR."""
    return words.groupBy("word_no").agg(bit_or("bits").alias("bits"))


def with_membership_flag(
    df: DataFrame, id_col: str, bitmap: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's id is in ``bitmap``. It is false for a null id."""
    word_no, mask = bitmap_word_and_mask(id_col)
    is_member = col("bits").bitwiseAND(mask).eqNullSafe(mask) & mask.isNotNull()
    return (
        lookup(df.withColumn("word_no", word_no), bitmap, "word_no")
        .withColumn(output_col, is_member)
        .drop("word_no", "bits")
    )


def with_ids(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose id is in ``bitmap``."""
    return (
        with_membership_flag(df, id_col, bitmap, "_found")
        .filter("_found")
        .drop("_found")
    )


def without_ids(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose id is non-null and not in ``bitmap``."""
    return (
        with_membership_flag(df, id_col, bitmap, "_found")
        .filter(f"{id_col} IS NOT NULL AND NOT _found")
        .drop("_found")
    )
