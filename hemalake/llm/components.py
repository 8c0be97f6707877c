"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemalake.llm.staging import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked, non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` is an edge list with two columns of the same orderable type. Each step aggregates minima and joins
    them back, so no task collects a node's adjacency list. A chain of n nodes takes about log n checkpointed steps.
    """
    pairs = links.toDF("one", "other").filter("one <> other")
    edges = settle(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = settle(_small_star(settle(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = settle(
        edges.groupBy(F.col("node").alias("via")).agg(F.min("root").alias("least"))
    )
    return edges.join(min_neighbors, F.col("root") == F.col("via"), "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = settle(edges.groupBy("node").agg(F.min("root").alias("least")))
    return (
        edges.join(min_neighbors, "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter("points AND degree > 1").count() == 0
