"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the edge count never increases. A node's neighbours are only ever aggregated, so high-degree
nodes need no special skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.functions.sql import aliased_columns
from starhouse.operators.joins import join_lookups
from starhouse.runtime import stage, stage_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two columns of the same type. Self-loops and edges with a null endpoint are
    ignored.
    """
    valid_edges = edges.toDF("a", "b").filter("a != b")
    oriented_edges = valid_edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        oriented_edges = stage(oriented_edges.distinct())
        min_neighbours, metrics = stage_with_metrics(
            _find_min_neighbours(oriented_edges), unsettled="count_if(unsettled)"
        )
        min_neighbours = min_neighbours.drop("unsettled")
        if not metrics["unsettled"]:
            return min_neighbours.toDF("node", "component")
        oriented_edges = _small_star(_large_star(oriented_edges, min_neighbours))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and flag nodes that have not converged.

    The graph has converged when it is a forest of stars, in which a node with a smaller neighbour
    has no other neighbours.
    """
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        *aliased_columns(
            lowest="min(low)", unsettled="min(low) < node AND count(*) > 1"
        )
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookups(
        edges, ("low", min_neighbours.withColumnRenamed("node", "low"))
    )
    return joined_df.selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))
    joined_df = join_lookups(edges, ("high", min_neighbours))
    return joined_df.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
