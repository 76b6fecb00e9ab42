"""Connected components by alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscout.operators.joins import look_up
from shelfscout.sources.scratch import measure, write_scratch


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in a two-column edge list.

    A component's root is its smallest node. The number of iterations grows with the logarithm of
    the component's size, not with its diameter. Neighbours are aggregated rather than collected,
    so there is no limit on node degree.
    """
    edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        edges = write_scratch(edges.filter("node != other").distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats = measure(
            symmetric_edges.groupBy("node").agg(
                F.expr("min(other) AS low"), F.expr("count(*) AS degree")
            ),
            unsettled=F.expr("count_if(low < node AND degree > 1)"),
        )
        if not node_stats.totals["unsettled"]:
            return edges.toDF("node", "root")
        # Connect each node's larger, then smaller, neighbours to the minimum of its neighbourhood.
        large_star = symmetric_edges.filter("other > node").join(
            node_stats.frame, "node"
        )
        edges = large_star.selectExpr("other", "least(low, node)").toDF("node", "other")
        small_star = look_up(
            edges, edges.groupBy("node").agg(F.expr("min(other) AS low")), ["node"]
        )
        edges = small_star.selectExpr("if(other = low, node, other)", "low").toDF(
            "node", "other"
        )
