"""Helpers for keying documents and adding columns without clashing with existing ones.

A documents table has a BIGINT ``doc_id`` and a STRING ``text``. Additional columns are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Return a non-null composite key (doc_id, text_hash) that sorts by id, with null ids last.

    Rows with the same id but different text get different keys, so a result for one is not applied to both.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    # Match the type of stored keys exactly, or joining to them would add a cast and another shuffle.
    return struct(doc_id, xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup_column(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a two-column (key, value) lookup table on ``join_key``, adding the value as ``output_col``.

    Both sides get a dedicated shuffle, which lets adaptive query execution split skewed keys. The key is
    computed before the join, so columns needed only for the key are not shuffled.
    """
    left_key = unique_column_name(df, f"{output_col}_key")
    right_key = unique_column_name(df, f"{output_col}_other_key")
    keyed_df = df.withColumn(left_key, join_key).drop(output_col)
    return keyed_df.join(
        lookup_df.toDF(right_key, output_col),
        col(left_key).eqNullSafe(col(right_key)),
        "left",
    ).drop(left_key, right_key)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def on_all_cores(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cluster cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
