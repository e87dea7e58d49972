"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.corpus import settle, materialize_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node ID in its `component`, omitting that smallest node itself.

    `edges` has integer columns `a` and `b`. Large-star and small-star steps alternate until every component is a star
    (Kiveris et al., 2014). This converges in few iterations even on long chains and never increases the edge count.
    A node's neighbours are aggregated, never collected into a list.
    """
    while True:
        oriented = edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).filter("high != low")
        unique_edges = settle(oriented.distinct(), "links")
        endpoints = unique_edges.selectExpr(
            "stack(2, high, low, low, low) AS (node, low)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("low").alias("least"), F.count("*").alias("uses")
        )
        nodes = materialize_lookup(node_stats, ["node"], "neighbours")
        if nodes.table.filter("least < node AND uses > 1").isEmpty():
            return unique_edges.selectExpr("high AS node", "low AS component")

        large_star = nodes.attach(
            unique_edges, {"least": "least"}, on=[F.col("low")]
        ).selectExpr("high", "least AS low")
        centre_stats = large_star.groupBy("high").agg(
            F.min("low").alias("least"), F.count("*").alias("uses")
        )
        centres = materialize_lookup(centre_stats, ["high"], "centres")
        small_star = centres.attach(large_star, {"least": "least"}).selectExpr(
            "low AS a", "least AS b"
        )
        edges = small_star.unionByName(
            centres.table.selectExpr("high AS a", "least AS b")
        )
