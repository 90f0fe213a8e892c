"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is one aggregation and one join. Adjacency lists are never collected, so high-degree nodes can
hold any fraction of the edges. A chain of n nodes converges in roughly log(n) steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from connsift.operators.joins import join_lookup
from connsift.sources.storage import release, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list, with its component's minimum node as ``component``.

    Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    ordered_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    links = snapshot(ordered_edges.distinct())
    steps = cycle((_large_star, _small_star))
    while True:
        nodes = snapshot(_min_neighbours(links))
        if nodes.filter("unsettled").isEmpty():
            release(links)
            return nodes.drop("unsettled")
        previous_links = links
        links = snapshot(next(steps)(links, nodes).distinct())
        release(previous_links, nodes)


def _min_neighbours(links: DataFrame) -> DataFrame:
    """Find each node's minimum neighbour, including itself. A node has converged if it is a star's centre or leaf."""
    directed_edges = links.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    return directed_edges.groupBy("node").agg(
        expr("min(least(node, other)) AS component"),
        expr("count(*) > 1 AND bool_or(other < node) AS unsettled"),
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_lookup(links, nodes.selectExpr("node AS low", "component"), ["low"])
    return joined.selectExpr("high", "component AS low")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(links, nodes.selectExpr("node AS high", "component"), ["high"])
    return joined.selectExpr(
        "IF(low = component, high, low) AS high", "component AS low"
    )
