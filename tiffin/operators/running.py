"""Running aggregates over ordered data of any size.

A window sorts each key in one task, and an unpartitioned window sorts the whole table in one task. These
operators instead split the rows into range partitions of roughly equal size, scan the ranges in parallel and
propagate one total per range to the later ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tiffin.operators.joins import lookup
from tiffin.storage.workspace import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A column aggregate and the function that merges two of its partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    """Define a running sum over the preceding values, which is 0 if there are none."""
    return RunningAggregate(
        column, F.sum, lambda left, right: coalesce(left + right, left, right, lit(0))
    )


def running_max(column: str) -> RunningAggregate:
    """Define a running maximum over the preceding values, which is null if there are none."""
    return RunningAggregate(column, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over all strictly preceding rows with the same key, sorted by ``order_by``.

    ``order_by`` should be unique within a key; ties are ordered arbitrarily. Spark resamples the range
    boundaries on every execution, so the rows are eagerly materialized once with their range id.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = [
        spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items()
    ]
    prefix_cols = {
        f"_carried_{name}": spec.aggregate(name).over(preceding_ranges)
        for name, spec in aggregates.items()
    }
    # Only keys that cross a range boundary have a prefix total, so at most one row per range remains.
    prefix_totals = (
        partitioned.groupBy("_range", *keys)
        .agg(*range_totals)
        .withColumns(prefix_cols)
        .drop(*aggregates)
        .dropna("all", subset=list(prefix_cols))
    )

    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_cols = {
        name: spec.combine(
            col(f"_carried_{name}"), spec.aggregate(spec.column).over(preceding_rows)
        )
        for name, spec in aggregates.items()
    }
    max_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one_range_per_task = partitioned.repartitionById(max_ranges, "_range")
    with_prefix_totals = lookup(
        one_range_per_task, broadcast(prefix_totals), "_range", *keys
    )
    return with_prefix_totals.withColumns(result_cols).drop("_range", *prefix_cols)


def with_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive zero-based row index per key, sorted by ``order_by``. The rows are materialized eagerly."""
    if not keys:
        return _with_global_row_index(df, order_by, output_col)
    return with_running_aggregates(
        df.withColumn("_one", lit(1)), keys, order_by, {output_col: running_sum("_one")}
    ).drop("_one")


def _with_global_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row index by numbering each range as it is sorted, avoiding the shuffle a window would need."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    range_stats = indexed.groupBy("_range").agg(
        count("*").alias("size"), F.min(output_col).alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("size") - col("first")
    with_offsets = lookup(
        indexed,
        broadcast(range_stats.select("_range", offset.alias("_shift"))),
        "_range",
    )
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], groups: int
) -> DataFrame:
    """Add a quantile score from 1 to ``groups`` for each measure. Measures must be non-null BIGINTs.

    The score is exactly 1 + floor(groups * rows with a smaller value / all rows), so equal values get the same
    score. Only distinct values are ranked, to find the minimum value for each score; the rows are then
    compared against those few thresholds.
    """
    df = materialize(df)
    counts = df.unpivot(
        [],
        [measure.alias(name) for name, measure in measures.items()],
        "measure",
        "value",
    )
    counts = counts.groupBy("measure", "value").count()
    ranked = with_running_aggregates(
        counts, ["measure"], ["value"], {"smaller": running_sum("count")}
    )
    score = expr(f"CAST(1 + {groups} * smaller DIV {max(df.count(), 1)} AS INT)")
    thresholds = ranked.groupBy("measure", score).agg(F.min("value")).collect()

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            when(measures[name] >= min_value, quantile)
            for measure, quantile, min_value in thresholds
            if measure == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return df.withColumns({name: build_score_column(name) for name in measures})
