"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratewright.operators.joins import find_skewed_keys, lookup
from ratewright.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in `pairs` (first, second). A component's root is its smallest node.

    Each step is materialized to truncate lineage, so losing an executor costs at most one step. The edge count never
    grows, and neighbours are only aggregated with `min`, so a high-degree node's edges are not collected in one task.
    """
    oriented_edges = pairs.selectExpr(
        "greatest(first, second) AS node", "least(first, second) AS lower"
    )
    edges = materialize(oriented_edges.filter("node > lower").distinct())
    while (
        not edges.groupBy("node")
        .agg(expr("min(lower) < max(lower) AS forks"))
        .filter("forks")
        .isEmpty()
    ):
        edges = _large_star(_small_star(edges))
    # The graph is now a forest, so each further step halves the path lengths (pointer jumping).
    while True:
        edges = _large_star(edges)
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "lower AS root").distinct()


def _with_lowest_neighbour(
    edges: DataFrame, join_col: str, other_col: str
) -> DataFrame:
    """Add `lowest`: the smallest lower neighbour of each edge's `join_col` endpoint, or null if it has none."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("lower").alias("lowest"))
        .withColumnRenamed("node", join_col)
    )
    return lookup(
        edges.select(other_col, join_col),
        min_neighbours,
        join_col,
        hot=find_skewed_keys(edges, min_neighbours, join_col),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = _with_lowest_neighbour(edges, "node", "lower")
    return materialize(
        joined.selectExpr(
            "if(lower = lowest, node, lower) AS node", "lowest AS lower"
        ).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its smallest neighbour. `moved` flags the edges that changed."""
    joined = _with_lowest_neighbour(edges, "lower", "node")
    return materialize(
        joined.selectExpr(
            "node", "coalesce(lowest, lower) AS lower", "lowest IS NOT NULL AS moved"
        )
    )
