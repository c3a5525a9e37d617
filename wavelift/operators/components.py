"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
needs a logarithmic number of iterations even on long chains, and never increases the edge count.
Each node's minimum neighbour is aggregated and joined back, so no adjacency list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from wavelift.operators.joins import skew_join
from wavelift.session import delete_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component.

    Args:
        edges: Undirected edges, as two columns of the same type.

    Returns:
        ``node``, ``component`` for every node except the minimum node of each component.
    """
    valid_edges = edges.dropna().toDF("a", "b").filter("a <> b")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        delete_materialized(previous_edges)
    return edges.toDF("node", "component")


def build_star_edges(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Build one edge from each member to the minimum member of its group.

    Singleton groups, the common case, are filtered out before the join.
    """
    min_member = when(F.min(member_col) < F.max(member_col), F.min(member_col))
    centres = members.groupBy(group_col).agg(min_member.alias("_least")).dropna()
    return skew_join(members, centres, group_col).select(member_col, "_least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = skew_join(edges, min_neighbours, "low", "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        skew_join(edges, min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("links")
    )
    return degrees.filter("down > 0 AND links > 1").isEmpty()
