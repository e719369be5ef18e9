"""Recommend restaurants that a customer has not ordered from.

People order from nearby restaurants, so customers and restaurants form communities. The model detects these
with label propagation and recommends the most popular restaurants in the customer's community. Every step
is linear in the number of (customer, restaurant) pairs; no restaurant-to-restaurant pairs are generated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    struct,
)

from tiffin.functions.times import timestamp_lit
from tiffin.models.evaluation import DEFAULT_HOLDOUT_START, report_metrics
from tiffin.operators.groups import top_n_per_key
from tiffin.operators.joins import lookup
from tiffin.operators.running import with_row_index
from tiffin.schema import ORDERS
from tiffin.sources.tables import read_table
from tiffin.storage.location import Location
from tiffin.storage.versioned_table import VersionedTable
from tiffin.storage.workspace import materialize, create_workspace

RECOMMENDATION_SCHEMA = (
    "customer_id bigint, rank_no int, restaurant_id bigint, score double"
)

_INTERACTION_KEYS = ["customer_id", "restaurant_id"]


class Recommender:
    """Restaurant recommender built from an order history with customer_id, restaurant_id and order_date."""

    def __init__(self, history: DataFrame) -> None:
        self._visits = materialize(
            history.groupBy(*_INTERACTION_KEYS).agg(
                count_distinct("order_date").alias("orders")
            )
        )
        self._customers = materialize(
            self._visits.groupBy("customer_id").agg(count("*").alias("tried"))
        )
        popularity = count("*") / (self._customers.count() + 1)
        self._popular = _rank_restaurants(
            self._visits.groupBy("restaurant_id").agg(popularity.alias("score")), []
        )

    def most_popular(self, top_n: int) -> DataFrame:
        """Return the popularity baseline: each customer's untried restaurants with the most customers."""
        return self._best_untried(
            _select_top_candidates(self._customers, self._popular, [], top_n), top_n
        )

    def suggest(self, top_n: int, num_iterations: int = 4) -> DataFrame:
        """Return each customer's top untried restaurants, ranked by the share of their community that tried them.

        Global popularity breaks ties and is the fallback when a community has too few restaurants.
        """
        communities = self._communities(num_iterations)
        community_sizes = communities.groupBy("community").agg(
            count("*").alias("members")
        )
        customer_counts = (
            lookup(self._visits, communities, "customer_id")
            .groupBy("community", "restaurant_id")
            .count()
        )
        community_scores = lookup(
            customer_counts, self._popular, "restaurant_id"
        ).withColumn("score", expr("count + score"))
        community_scores = _rank_restaurants(
            community_scores.select("community", "restaurant_id", "score"),
            ["community"],
        )
        restaurant_counts = community_scores.groupBy("community").agg(
            count("*").alias("choices")
        )
        customers = self._customers.join(communities, "customer_id")
        customers = materialize(
            lookup(
                customers,
                community_sizes.join(restaurant_counts, "community"),
                "community",
            )
        )
        candidates = _select_top_candidates(
            customers, community_scores, ["community"], top_n
        ).unionByName(
            _select_top_candidates(
                customers.filter(f"choices < tried + {top_n}"), self._popular, [], top_n
            )
        )
        scored = candidates.groupBy(*_INTERACTION_KEYS).agg(
            expr("max(score / (members + 1)) AS score")
        )
        return self._best_untried(scored, top_n)

    def _communities(self, num_iterations: int) -> DataFrame:
        """Assign each customer a community. Popular restaurants carry little signal, so they are down-weighted."""
        weight_expr = "CAST(1000 * ln(1 + orders) * -ln(score) AS BIGINT) AS weight"
        edges = materialize(
            lookup(self._visits, self._popular, "restaurant_id").selectExpr(
                *_INTERACTION_KEYS, weight_expr
            )
        )
        customer_labels = _assign_communities(
            edges.withColumn("community", col("restaurant_id")), "customer_id"
        )
        for _ in range(num_iterations - 1):
            restaurant_labels = _assign_communities(
                lookup(edges, customer_labels, "customer_id"), "restaurant_id"
            )
            customer_labels = materialize(
                _assign_communities(
                    lookup(edges, restaurant_labels, "restaurant_id"), "customer_id"
                )
            )
        return customer_labels

    def _best_untried(self, candidates: DataFrame, top_n: int) -> DataFrame:
        untried = candidates.join(self._visits, _INTERACTION_KEYS, "left_anti")
        return top_n_per_key(
            untried, ["customer_id"], [desc("score"), "restaurant_id"], top_n
        )


def backtest_suggestions(
    fact_df: DataFrame,
    output_dir: Location,
    holdout_start: datetime = DEFAULT_HOLDOUT_START,
    top_n: int = 5,
) -> DataFrame:
    """Train on orders before ``holdout_start``, write the recommendations to ``output_dir`` and return them.

    The reported metrics count customers who later ordered from a recommendation, for the model and the baseline.
    """
    orders = fact_df.select(*_INTERACTION_KEYS, "order_date").dropna()
    is_held_out = col("order_date") >= timestamp_lit(holdout_start)
    recommender = Recommender(orders.filter(~is_held_out))
    output_table = VersionedTable(output_dir / "suggestions", RECOMMENDATION_SCHEMA)
    output_table.replace(recommender.suggest(top_n))

    def count_hits(recommendations: DataFrame) -> int:
        holdout_interactions = (
            orders.filter(is_held_out).select(*_INTERACTION_KEYS).distinct()
        )
        return (
            recommendations.join(holdout_interactions, _INTERACTION_KEYS, "left_semi")
            .select("customer_id")
            .distinct()
            .count()
        )

    report_metrics(
        output_dir,
        {
            "model_hits": count_hits(output_table.read()),
            "baseline_hits": count_hits(recommender.most_popular(top_n)),
        },
    )
    return output_table.read()


def recommend_restaurants(
    spark: SparkSession, data_dir: str, holdout_start: datetime = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Recommend five untried restaurants per customer, based on orders before the holdout period."""
    fact_df = read_table(spark, data_dir, ORDERS)
    return backtest_suggestions(
        fact_df, create_workspace(spark, "recommendations"), holdout_start
    )


def _assign_communities(edges: DataFrame, node_col: str) -> DataFrame:
    """Assign each customer or restaurant to the community with the highest total edge weight."""
    totals = edges.groupBy(node_col, "community").agg(F.sum("weight").alias("weight"))
    return totals.groupBy(node_col).agg(
        F.max(struct("weight", "community")).getField("community").alias("community")
    )


def _rank_restaurants(restaurants: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add each restaurant's zero-based position within its group, by descending score."""
    return materialize(
        with_row_index(
            restaurants, group_cols, [desc("score"), "restaurant_id"], "position"
        )
    )


def _select_top_candidates(
    customers: DataFrame, ranked: DataFrame, group_cols: list[str], top_n: int
) -> DataFrame:
    """Select enough top-ranked candidates per customer to include their best ``top_n`` untried restaurants."""
    positions = customers.withColumn(
        "position", explode(expr(f"sequence(0L, tried + {top_n - 1})"))
    )
    return lookup(positions, ranked, *group_cols, "position", how="inner")
