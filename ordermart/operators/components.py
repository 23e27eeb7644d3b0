"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.sources.scratch import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by its smallest node.

    `df` is an edge list with two columns of the same orderable type. Alternating large-star and
    small-star steps (Kiveris et al., 2014) turn each component into a star around its smallest
    node. The iteration count is logarithmic in component size, regardless of diameter, and the edge
    count never grows. Neighbours are only aggregated, never collected into adjacency lists.
    """
    src, dst = df.columns
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct(), "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    roots = edges.selectExpr("low AS high", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        lookup_join(edges, min_neighbours, "high")
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
