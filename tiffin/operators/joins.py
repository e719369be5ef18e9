"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tiffin.session import get_setting_bytes
from tiffin.storage.workspace import materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    Spark broadcasts ``lookup_df`` only if it considers it small enough. Otherwise adaptive query execution
    splits skewed partitions across tasks. That requires the join to have its own shuffle on both sides, and
    a plain join would reuse the shuffle that aggregated ``lookup_df``. Null-safe equality hashes differently,
    so this join always gets its own shuffle.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame of primitive columns fits within the session's broadcast threshold."""
    variable_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([str(8 * (len(df.columns) + 1)), *variable_sizes])
    threshold = get_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return df.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0] <= threshold


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits the threshold.

    Spark overestimates the size of aggregates and checkpoints, and would shuffle the other side before
    learning the actual size.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df
