"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least

from tiffin.operators.joins import lookup
from tiffin.storage.workspace import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list; the root is the component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. The edge count never grows, and in practice each
    iteration halves a chain. Neighbours are only aggregated and joined, so nodes may have any degree.
    """
    node_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    ).filter("low < high")
    oriented_edges = materialize_as_table(oriented_edges.distinct())
    while True:
        oriented_edges = materialize_as_table(_small_star(_large_star(oriented_edges)))
        if oriented_edges.filter("moved").isEmpty():
            return oriented_edges.selectExpr("high AS node", "low AS root")


def _least_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return lookup(edges, _least_neighbours(edges, "low"), "low").selectExpr(
        "high", "nvl(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    return (
        lookup(edges, _least_neighbours(edges, "high"), "high")
        .selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
