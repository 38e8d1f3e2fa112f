"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is roughly logarithmic in the length of the longest chain. The edge count
never grows, and the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from rangefold.operators.joins import salted_join, with_group_aggregates
from rangefold.scratch import cache_in_scope, materialize, settled


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in a two-column edge list.

    `root` is the smallest id in the node's component.
    """
    endpoints = edge_list.toDF("one", "other").filter("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    # Salting cannot distribute copies of the same edge, so deduplicate before every step.
    edges = materialize(edges.distinct())
    while count := _count_edges_unless_converged(edges):
        edges = _run_star_iteration(edges, count)
    return edges.toDF("node", "root")


@settled
def _run_star_iteration(edges: DataFrame, count: int) -> DataFrame:
    return _large_star(
        cache_in_scope(_small_star(edges, count).distinct()), count
    ).distinct()


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = with_group_aggregates(edges, "high", "low", count, parent=F.min("low"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("parent").alias("low"))


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    joined = salted_join(
        edges, parents, ["low"], spread_by=["high"], how="left", row_count=count
    )
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _count_edges_unless_converged(edges: DataFrame) -> int:
    """Return the edge count, or 0 once every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.selectExpr(
        "IF(any(is_high = 1 AND edges > 1), sum(edges) div 2, 0)"
    ).first()[0]
