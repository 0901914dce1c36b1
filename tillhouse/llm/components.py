"""Connected components, computed in memory within one task or distributed over an edge table of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.plans.scratch import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. ``roots[node]`` is the minimum node in that node's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return lookup_join(edges, min_neighbours, "node", "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "least AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")
    )
    return new_edges.filter("node != other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("node", "1 AS is_leaf").union(
        edges.selectExpr("other", "0")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return node_stats.filter("is_leaf = 1 AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map ``node`` to ``component``, its minimum reachable node, given edges ``(node, other)`` with node > other.

    The minimum node itself has no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    the graph is a star forest. This takes a logarithmic number of iterations even for a chain, and never increases the
    edge count. The neighbours of a high-degree node are reduced by partial aggregation and never collected.
    """
    edges = materialize(edges.select("node", "other").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.withColumnRenamed("other", "component")
