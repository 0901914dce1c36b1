"""Depth-limited graph traversals over an edge table (``src``, ``dst``).

Each hop is one join. The join is tiled to handle skew, because a high-degree node pairs every incoming path with each
of its outgoing edges.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import TILE_ROWS, join_in_tiles, lookup_join
from tillhouse.plans.scratch import materialize


def count_walks(
    edges: DataFrame, sources: DataFrame, max_hops: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Count walks of 1 to ``max_hops`` hops from ``sources`` (``node``) over a table of distinct ``edges``.

    Returns a ``walks`` count per ``start``, end ``node``, ``hops``, ``acyclic`` (no repeated node) and ``trail`` (no
    repeated edge). Walks are not enumerated: each hop aggregates those with the same history of nodes and edges they
    could still revisit. Before the last hop, the previous node is pruned from that history unless an edge leads back.
    """
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst", "true AS mutual")
    edges = materialize(edges.join(reversed_edges, ["src", "dst"], "left"), "edges")
    edge, dst = F.struct("src", "dst"), F.col("dst")
    frontier = sources.selectExpr(
        "node AS start", "node", "true AS acyclic", "true AS trail", "1L AS walks"
    )
    frontier = frontier.withColumns({"nodes": F.array(), "steps": F.array()})
    hop_results = []
    for hops in range(1, max_hops + 1):
        visited_nodes = F.concat("nodes", F.array("src"))
        visited_edges = F.concat("steps", F.array(edge))
        is_acyclic = F.col("acyclic") & ~F.array_contains(visited_nodes, dst)
        is_trail = F.col("trail") & (F.array_distinct(visited_edges) == visited_edges)
        if hops == max_hops - 1:
            visited_nodes = F.when(F.col("mutual"), visited_nodes).otherwise(
                F.col("nodes")
            )
            visited_edges = F.filter(
                visited_edges, lambda visited_edge: visited_edge["src"] == dst
            )
        state_cols = (
            [visited_nodes.alias("nodes"), visited_edges.alias("steps")]
            if hops < max_hops
            else []
        )
        frontier = (
            join_in_tiles(
                frontier.withColumnRenamed("node", "src"), edges, "src", tile_rows
            )
            .groupBy(
                "start",
                dst.alias("node"),
                is_acyclic.alias("acyclic"),
                is_trail.alias("trail"),
                *state_cols,
            )
            .agg(F.sum("walks").alias("walks"))
        )
        frontier = materialize(frontier, f"hop-{hops}") if state_cols else frontier
        counts = frontier.groupBy("start", "node", "acyclic", "trail").agg(
            F.sum("walks").alias("walks")
        )
        hop_results.append(
            counts.select(
                "start", "node", F.lit(hops).alias("hops"), "acyclic", "trail", "walks"
            )
        )
    return reduce(DataFrame.unionByName, hop_results)


def shortest_paths(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame,
    max_hops: int,
    nearest_only: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the shortest paths by hop count from ``sources`` to ``targets`` (both with a ``node`` column).

    Returns ``start``, ``node``, ``hops`` (0 if the source is a target), ``paths`` (the number of shortest paths) and
    ``weight`` (the minimum total edge ``weight`` among them). With ``nearest_only``, the search from a source stops
    once it reaches a target. The breadth-first search runs from all sources at once and aggregates converging paths at
    every hop, so paths are counted without being enumerated.
    """
    edges = materialize(edges, "edges")
    zero = F.lit(0).cast("long")
    frontier = sources.select(
        F.col("node").alias("start"),
        "node",
        zero.alias("so_far"),
        (zero + 1).alias("paths"),
    )
    visited = frontier.select("start", "node")
    hop_results = [lookup_join(frontier, targets, "node", "left_semi")]
    for hops in range(1, max_hops + 1):
        if nearest_only:
            frontier = lookup_join(
                frontier,
                hop_results[-1].select("start").distinct(),
                "start",
                "left_anti",
            )
        is_last_hop = hops == max_hops
        hop_edges = (
            lookup_join(
                edges, targets.withColumnRenamed("node", "dst"), "dst", "left_semi"
            )
            if is_last_hop
            else edges
        )
        frontier = (
            join_in_tiles(
                frontier.withColumnRenamed("node", "src"), hop_edges, "src", tile_rows
            )
            .groupBy("start", F.col("dst").alias("node"))
            .agg(
                F.min(F.col("so_far") + F.col("weight")).alias("so_far"),
                F.sum("paths").alias("paths"),
            )
            .join(visited, ["start", "node"], "left_anti")
        )
        frontier = materialize(frontier, f"hop-{hops}")
        visited = visited.unionByName(frontier.select("start", "node"))
        hop_results.append(lookup_join(frontier, targets, "node", "left_semi"))
    results_with_hops = (
        df.withColumn("hops", F.lit(hops)) for hops, df in enumerate(hop_results)
    )
    return reduce(DataFrame.unionByName, results_with_hops).withColumnRenamed(
        "so_far", "weight"
    )
