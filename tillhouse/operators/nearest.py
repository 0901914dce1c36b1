"""Exact k-nearest-neighbour search between two large tables, for any metric that provides distance lower bounds.

Similar items are grouped into cells, and a small summary of each cell is broadcast. The first pass searches only each
query's closest cell, giving an upper bound on the distance to its k-th neighbour. The second pass searches the cells
whose lower bound is within that radius. Candidate pairs are never materialized as rows: each task compares a bounded
tile of queries and items in memory and emits k rows per query.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.schemas import empty_table
from tillhouse.plans.partitions import spread
from tillhouse.plans.scratch import materialize

# Distances within this tolerance are treated as ties, which are broken by the lower item ID.
TIE_TOLERANCE = 1e-12
# Approximate maximum number of items and queries that one task compares at once.
TILE_ITEMS = 4096
TILE_QUERIES = 4096
_DISTANCE_BATCH_SIZE = 1 << 18

DistanceFunction = Callable[[pd.DataFrame], np.ndarray]
CellSelector = Callable[[pd.DataFrame, np.ndarray], list]


class Metric(ABC):
    """A distance metric over the ``features`` columns. The distance is infinite for rows that must not be paired."""

    features: tuple[str, ...]
    # Limits the size of the broadcast summary. Beyond this, cells grow and are searched as multiple tiles.
    max_cells = 1 << 17

    @abstractmethod
    def distances_to(self, items: pd.DataFrame) -> DistanceFunction:
        """Return a function that computes the distance matrix from queries to ``items``, with one row per query."""

    @abstractmethod
    def index(
        self, items: DataFrame, num_cells: int
    ) -> tuple[DataFrame, DistanceFunction]:
        """Group the items into at most ``num_cells`` cells. The grouping affects performance, not correctness.

        Returns the items with a 0-based ``cell`` column, and a function that computes a lower bound on each query's
        distance to each cell. That function is broadcast, so it must hold only a fixed amount of state per cell.
        """


def assign_range_cells(
    items: DataFrame, order_by: Sequence[str], num_cells: int
) -> DataFrame:
    """Add ``cell`` by range-partitioning the items into cells of roughly equal size."""
    return materialize(
        items.repartitionByRange(num_cells, *order_by).withColumn(
            "cell", F.spark_partition_id()
        ),
        "cells",
    )


def chunks(queries: pd.DataFrame, num_candidates: int) -> Iterator[pd.DataFrame]:
    """Split queries into chunks whose distance matrix against ``num_candidates`` candidates fits in memory."""
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // num_candidates)
    return (
        queries.iloc[start : start + chunk_size]
        for start in range(0, len(queries), chunk_size)
    )


def _search_tile(
    queries: pd.DataFrame, items: pd.DataFrame, metric: Metric, k: int
) -> pd.DataFrame:
    """Return each query's ``k`` nearest items in the tile, limited to its search radius (``reach``) if present."""
    if queries.empty or items.empty:
        return pd.DataFrame()
    items = items.sort_values("item")
    distance_func = metric.distances_to(items)
    indices = []
    distances = []
    for chunk in chunks(queries, len(items)):
        matrix = distance_func(chunk)
        row_idx = np.arange(len(chunk))
        indices.append(np.empty((len(chunk), k), dtype=int))
        distances.append(np.empty((len(chunk), k)))
        for rank in range(k):
            nearest_idx = (
                matrix <= matrix.min(axis=1, keepdims=True) + TIE_TOLERANCE
            ).argmax(axis=1)
            indices[-1][:, rank], distances[-1][:, rank] = (
                nearest_idx,
                matrix[row_idx, nearest_idx],
            )
            matrix[row_idx, nearest_idx] = np.inf
    hits = pd.DataFrame(
        {
            "query": queries["query"].to_numpy().repeat(k),
            "item": items["item"].to_numpy()[np.concatenate(indices).ravel()],
            "distance": np.concatenate(distances).ravel(),
        }
    )
    radius = queries["reach"].to_numpy().repeat(k) if "reach" in queries else np.inf
    return hits[
        np.isfinite(hits["distance"]) & (hits["distance"] <= radius + TIE_TOLERANCE)
    ]


def _hit_schema(queries: DataFrame, items: DataFrame) -> str:
    query_type = dict(queries.dtypes)["query"]
    item_type = dict(items.dtypes)["item"]
    return f"query {query_type}, item {item_type}, distance double"


def _route_queries(
    queries: DataFrame, bounds: DistanceFunction, num_cells: int, selector: CellSelector
) -> DataFrame:
    """Add ``cells``, the cells that ``selector`` picks for each query based on its lower bounds."""

    @F.pandas_udf("array<int>")
    def select_cells(batch: pd.DataFrame) -> pd.Series:
        selected_cells = [
            cell_ids
            for chunk in chunks(batch, num_cells)
            for cell_ids in selector(chunk, bounds(chunk))
        ]
        return pd.Series(selected_cells, dtype=object)

    return materialize(
        queries.withColumn("cells", select_cells(F.struct(*queries.columns))), "probes"
    )


def _select_nearest_cell(_: pd.DataFrame, bounds: np.ndarray) -> list:
    return bounds.argmin(axis=1, keepdims=True).tolist()


def _select_cells_within_radius(
    queries: pd.DataFrame, bounds: np.ndarray, effort: float
) -> list:
    candidate_mask = np.isfinite(bounds) & (
        bounds <= effort * queries[["reach"]].to_numpy() + TIE_TOLERANCE
    )
    candidate_mask[np.arange(len(queries)), queries["searched"]] = False
    return [np.flatnonzero(row).tolist() for row in candidate_mask]


def _search_cells(
    routed_queries: DataFrame, items: DataFrame, metric: Metric, k: int, tile_items: int
) -> DataFrame:
    """Search each query's ``cells``. A cell with many items or many queries is salted into as many tiles as needed."""
    probes = routed_queries.withColumn("cell", F.explode("cells")).drop("cells")

    def count_buckets(df: DataFrame, bucket_size: int, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_size).alias(count_col)
        )

    def compute_salt(key: str, count_col: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count_col))

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    # Safe to broadcast: there is one row per cell, and the metric caps the number of cells.
    bucket_counts = F.broadcast(
        count_buckets(items, tile_items, "shards").join(
            count_buckets(probes, TILE_QUERIES, "slices"), "cell"
        )
    )
    tile_keys = ["cell", "shard", "slice"]
    salted_queries = probes.join(bucket_counts, "cell").select(
        *probes.columns,
        explode_salts("shards").alias("shard"),
        compute_salt("query", "slices").alias("slice"),
    )
    salted_items = items.join(bucket_counts, "cell").select(
        *items.columns,
        compute_salt("item", "shards").alias("shard"),
        explode_salts("slices").alias("slice"),
    )
    tiles = (
        spread(salted_queries, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(spread(salted_items, *tile_keys).groupBy(*tile_keys))
    )
    return tiles.applyInPandas(
        lambda left, right: _search_tile(left, right, metric, k),
        _hit_schema(routed_queries, items),
    )


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` nearest hits per ``query``, breaking ``distance`` ties by lower ``item``, and add ``position``."""
    tie_expr = f"min(distance) OVER (PARTITION BY query ORDER BY distance RANGE BETWEEN {TIE_TOLERANCE}D PRECEDING AND CURRENT ROW)"
    return top_k_per_group(
        hits.withColumn("tied", F.expr(tie_expr)),
        ["query"],
        ["tied", "item"],
        k,
        "position",
    ).drop("tied")


def drop_excess_duplicates(
    items: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Reduce skew by keeping the ``k`` lowest IDs among identical items, since the rest can never be selected."""
    return top_k_per_group(items, features, ["item"], k, "_copy").drop("_copy")


def nearest(
    queries: DataFrame,
    items: DataFrame,
    metric: Metric,
    k: int,
    effort: float = 1.0,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return ``query``, ``item``, ``distance`` and 1-based ``position`` for each query's ``k`` nearest items.

    Both tables need a unique ID (``query``, ``item``) and the metric's feature columns. For non-negative metrics, an
    ``effort`` below 1 makes the search approximate: the second pass only searches cells within that fraction of the
    distance to the k-th neighbour found in the first pass.
    """
    items = materialize(drop_excess_duplicates(items, metric.features, k), "items")
    num_items = items.count()
    if not num_items:
        return empty_table(
            items.sparkSession, f"{_hit_schema(queries, items)}, position int"
        )

    # About sqrt(num_items) cells balances the per-query cost of selecting cells against that of searching them.
    num_cells = min(math.isqrt(num_items), metric.max_cells)
    items, bounds = metric.index(items, num_cells)
    routed_queries = _route_queries(
        spread(queries), bounds, num_cells, _select_nearest_cell
    )
    first_hits = materialize(
        top_k_hits(_search_cells(routed_queries, items, metric, k, tile_items), k),
        "first-hits",
    )
    radii = first_hits.where(F.col("position") == k).select(
        "query", F.col("distance").alias("reach")
    )
    queries_with_radius = routed_queries.join(radii, "query", "left").select(
        *queries.columns,
        F.coalesce("reach", F.lit(np.inf)).alias("reach"),
        F.col("cells")[0].alias("searched"),
    )
    rerouted_queries = _route_queries(
        queries_with_radius,
        bounds,
        num_cells,
        partial(_select_cells_within_radius, effort=effort),
    )
    return top_k_hits(
        first_hits.drop("position").unionByName(
            _search_cells(rerouted_queries, items, metric, k, tile_items)
        ),
        k,
    )
