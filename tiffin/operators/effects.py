"""Decompose a measure into a global mean and the additive effects of two factors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from tiffin.operators.joins import fits_broadcast, lookup
from tiffin.storage.workspace import materialize


@dataclass(frozen=True)
class AdditiveEffects:
    """The global mean and, for each factor, a DataFrame of its levels with row_count, mean and effect."""

    mean: float
    effects: dict[str, DataFrame]


def fit_additive_effects(
    df: DataFrame,
    measure_col: str,
    factors: tuple[str, str],
    sweeps: int,
    shrinkage: float,
) -> AdditiveEffects:
    """Fit the effects of two factors by backfitting, starting from 0. Rows with a null factor are ignored.

    Each sweep sets the effect of every level of the first factor to sum(residuals) / (row count + ``shrinkage``),
    then does the same for the second. The input is pre-aggregated once to a count and a sum per pair of
    levels, and all sweeps run on that table.
    """
    first_factor, second_factor = factors
    df = df.filter(f"{first_factor} IS NOT NULL AND {second_factor} IS NOT NULL")
    cell_stats = materialize(
        df.groupBy(first_factor, second_factor).agg(
            count("*").alias("row_count"), F.sum(measure_col).alias("total")
        )
    )
    mean = cell_stats.selectExpr("nvl(sum(total) / sum(row_count), 0D)").first()[0]

    def fit_factor(factor: str, cells_with_effects: DataFrame) -> DataFrame:
        return cells_with_effects.groupBy(factor).agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(total) / sum(row_count) AS mean"),
            expr(
                f"sum(total - row_count * ({mean!r}D + effect)) / (sum(row_count) + {shrinkage}D) AS effect"
            ),
        )

    # A factor has the same levels in every sweep, so check its size against the broadcast threshold only once.
    can_broadcast: dict[str, bool] = {}

    def join_effects(factor: str, effects: DataFrame) -> DataFrame:
        effects = effects.select(factor, "effect")
        if factor not in can_broadcast:
            can_broadcast[factor] = fits_broadcast(effects)
        return (
            cell_stats.join(broadcast(effects), factor)
            if can_broadcast[factor]
            else lookup(cell_stats, effects, factor)
        )

    first_effects = materialize(
        fit_factor(first_factor, cell_stats.withColumn("effect", lit(0.0)))
    )
    second_effects = materialize(
        fit_factor(second_factor, join_effects(first_factor, first_effects))
    )
    for _ in range(sweeps - 1):
        first_effects = fit_factor(
            first_factor, join_effects(second_factor, second_effects)
        )
        second_effects = materialize(
            fit_factor(second_factor, join_effects(first_factor, first_effects))
        )
    return AdditiveEffects(
        mean, {first_factor: first_effects, second_factor: second_effects}
    )
