"""Run several large joins while shuffling the main table only once.

A chain of joins shuffles increasingly wide rows once for every table that is too large to broadcast. Here the
main table is partitioned once, and each partition receives only the lookup rows that match its join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tiffin.operators.joins import lookup
from tiffin.storage.workspace import materialize

PARTITION_COLUMN = "_part"
NUM_BUCKETS = 4096
ROWS_PER_PARTITION = 500_000

# A partition below this size is never a straggler, however small the others are.
_MIN_ROWS_PER_PARTITION = 20_000


def choose_partition_count(df: DataFrame) -> int:
    """Return a partition count high enough to use all cores and fit each partition in task memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        df.count() // ROWS_PER_PARTITION + 1,
    )


class Parts:
    """Splits a table into ``num_partitions`` partitions of roughly equal size.

    Rows are ordered by bucket (the integer ``bucket_key`` modulo ``NUM_BUCKETS``) and split into equal ranges, so a
    small bucket stays together and a large one spans several partitions. Within a bucket, rows are placed by a hash
    of all columns, so duplicates are co-located. The table is rescanned for every lookup and should be materialized.
    """

    def __init__(self, df: DataFrame, num_partitions: int, bucket_key: Column) -> None:
        self._table = df
        self._count = num_partitions
        self._group = pmod(bucket_key, lit(NUM_BUCKETS))
        self._hash = xxhash64(*df.columns)
        bucket_sizes = df.groupBy(self._group.alias("_group")).agg(
            count("*").alias("_size")
        )
        window = Window.orderBy("_group")
        start_offset = F.sum("_size").over(window) - col("_size")
        total_rows = F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        self._groups = broadcast(
            materialize(
                bucket_sizes.withColumns({"_first": start_offset, "_total": total_rows})
            )
        )

    def thinned(self, df: DataFrame) -> DataFrame:
        """Drop duplicates before partitioning if they would skew a partition. For rows that are deduplicated later."""
        partition_sizes = self._with_part(self._table).groupBy(PARTITION_COLUMN).count()
        is_skewed = partition_sizes.selectExpr(
            f"max(count) > greatest(2 * sum(count) / {self._count}, {_MIN_ROWS_PER_PARTITION})"
        ).first()[0]
        return df.distinct() if is_skewed else df

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN`` and repartition by it. ``df`` holds rows of the table, with any extra columns."""
        return self._with_part(df).repartitionById(self._count, PARTITION_COLUMN)

    def lookup(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        *extra_keys: str,
    ) -> DataFrame:
        """Left-join partitioned rows, without reshuffling them, to a table with at most one row per key.

        Null keys never match. Each lookup row is replicated once to every partition that contains its ``key``,
        however many rows have that key, so hot keys cause no skew.
        """
        key_partitions = (
            self._with_part(self._table)
            .groupBy(key)
            .agg(collect_set(PARTITION_COLUMN).alias(PARTITION_COLUMN))
        )
        replicated = (
            key_partitions.join(lookup_df, key)
            .withColumn(PARTITION_COLUMN, explode(PARTITION_COLUMN))
            .repartitionById(self._count, PARTITION_COLUMN)
        )
        joined = partitioned_df.join(
            replicated.hint("shuffle_hash"),
            [PARTITION_COLUMN, key, *extra_keys],
            "left",
        )
        return joined.select(
            *partitioned_df.columns, *lookup_df.drop(key, *extra_keys).columns
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        with_offsets = lookup(
            df.withColumns({"_group": self._group, "_hash": self._hash}),
            self._groups,
            "_group",
        )
        partition_id = expr(
            f"INT((_first + pmod(_hash, _size)) * {self._count} DIV _total)"
        )
        return with_offsets.select(*df.columns, partition_id.alias(PARTITION_COLUMN))
