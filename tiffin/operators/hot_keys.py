"""Hot key detection and salting. Non-skewed keys can each be processed in one task after a single shuffle by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tiffin.operators.joins import lookup
from tiffin.storage.workspace import materialize

SALT_COUNT_COLUMN = "_shares"

# Several salted keys may hash to the same task, so each must cover few rows to keep tasks balanced.
_SALTS_PER_TASK = 10
_BUCKETS_PER_SALT = 10


class HotKeys:
    """Detect hot keys in each of the given columns of a materialized table in a single pass.

    Each salt covers up to a tenth of an average shuffle partition, and a key is hot if it needs more than one salt.
    Keys are counted by hash bucket, so collisions cause a few false positives. The broadcast data has fewer rows
    per column than the total number of salts, regardless of table size.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        total_salts = _SALTS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._bucket_count = _BUCKETS_PER_SALT * total_salts
        self._types = dict(df.dtypes)
        buckets = df.unpivot(
            [], [self._bucket(key).alias(key) for key in keys], "_key", "_bucket"
        )
        counts = buckets.groupBy("_key", "_bucket").count()
        totals = counts.groupBy("_key").agg(F.sum("count").alias("total"))
        salt_count = ceil(col("count") * total_salts / col("total"))
        bucket_salt_counts = lookup(counts, broadcast(totals), "_key").select(
            "_key", "_bucket", salt_count.alias(SALT_COUNT_COLUMN)
        )
        self._hot = materialize(bucket_salt_counts.filter(f"{SALT_COUNT_COLUMN} > 1"))

    def any_in(self, key: str) -> bool:
        """Return whether the column contains any hot keys."""
        return not self._hot_buckets(key).isEmpty()

    def with_shares(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN``, the number of salts for each row's key (1 unless the key is hot)."""
        joined = lookup(
            df.withColumn("_bucket", self._bucket(key)),
            broadcast(self._hot_buckets(key)),
            "_bucket",
        )
        return joined.select(
            *df.columns, coalesce(SALT_COUNT_COLUMN, lit(1)).alias(SALT_COUNT_COLUMN)
        )

    def _hot_buckets(self, key: str) -> DataFrame:
        return self._hot.filter(col("_key") == key).drop("_key")

    def _bucket(self, key: str) -> Column:
        """Return the key's hash bucket, casting to the profiled table's type first because hashes are type-dependent."""
        return pmod(
            xxhash64(col(key).try_cast(self._types[key])), lit(self._bucket_count)
        )


def lookup_distinct(
    df: DataFrame, lookup_df: DataFrame, key: str, identity: Sequence[str]
) -> DataFrame:
    """Deduplicate a materialized table and apply ``lookup`` on an integer key, using one shuffle instead of two.

    Deduplication reuses the join's shuffle and sort. Hot keys are salted with a hash of the whole row. Identical rows
    get the same salt, so deduplication falls back to a separate shuffle if many rows have the same ``identity`` values.
    ``identity`` lists a few columns that distinguish most rows; the choice of columns does not affect the result.
    """
    hot_keys = HotKeys(
        df.select(key, xxhash64(*identity).alias("_identity")), key, "_identity"
    )
    if hot_keys.any_in("_identity"):
        return lookup(df.distinct(), lookup_df, key)

    row_salt = pmod(xxhash64(*df.columns), col(SALT_COUNT_COLUMN))
    all_salts = explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
    salted_df = (
        hot_keys.with_shares(df, key)
        .withColumn("_share", row_salt)
        .drop(SALT_COUNT_COLUMN)
    )
    salted_lookup_df = (
        hot_keys.with_shares(lookup_df, key)
        .withColumn("_share", all_salts)
        .drop(SALT_COUNT_COLUMN)
    )

    # Match the expressions a null-safe join partitions and sorts by, so the join needs no extra shuffle or sort.
    join_keys = [
        expr
        for name in (key, "_share")
        for expr in (coalesce(name, lit(0)), isnull(name))
    ]
    # Hot keys get no dedicated tasks here, so double the partition count to leave room for their salted rows.
    num_partitions = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = salted_df.repartition(num_partitions, *join_keys).sortWithinPartitions(
        *join_keys, *df.columns
    )
    row = struct(*df.columns)
    is_duplicate = (
        lag(row)
        .over(Window.partitionBy(*join_keys).orderBy(*df.columns))
        .eqNullSafe(row)
    )
    deduplicated_df = sorted_df.withColumn("_is_copy", is_duplicate).filter(
        "NOT _is_copy"
    )
    return lookup(deduplicated_df, salted_lookup_df, key, "_share").drop(
        "_share", "_is_copy"
    )
