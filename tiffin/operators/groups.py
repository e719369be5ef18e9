"""Top-N, union and row replication operators that never process a whole group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode, expr, row_number

_COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 as ``rank_no``.

    Spark applies the limit in every input partition before the shuffle, so a hot key contributes only a few
    rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank_no")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks."""
    chunk_starts = expr(f"sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK})")
    chunks = df.filter(f"{count_col} > 0").withColumn("_done", explode(chunk_starts))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(
            "_copy",
            explode(
                expr(f"sequence(1L, least({count_col} - _done, {_COPIES_PER_CHUNK}))")
            ),
        )
        .drop(count_col, "_done", "_copy")
    )
