"""Cosine distance between dense vectors, as a metric for :func:`tillhouse.operators.nearest.nearest`."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.nearest import DistanceFunction, Metric, chunks
from tillhouse.plans.scratch import materialize

# Subtracted from every lower bound so that rounding errors can't prune a true neighbour.
_TOLERANCE = 1e-5


def _unit_vectors(rows: pd.DataFrame) -> np.ndarray:
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points * points).sum(axis=1, keepdims=True) + (
        centroids * centroids
    ).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def _assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each item's unit vector (``direction``), nearest centroid (``cell``) and distance to it (``offset``)."""

    @F.pandas_udf("direction array<double>, cell int, offset double")
    def assign_batch(batch: pd.DataFrame) -> pd.DataFrame:
        results = []
        for points in map(_unit_vectors, chunks(batch, len(centroids))):
            dists = np.sqrt(_squared_distances(points, centroids))
            results.append(
                pd.DataFrame(
                    {
                        "direction": list(points),
                        "cell": dists.argmin(1),
                        "offset": dists.min(1),
                    }
                )
            )
        return pd.concat(results)

    return items.withColumn("place", assign_batch(F.struct("vector"))).select(
        *items.columns, "place.*"
    )


class Cosine(Metric):
    """Cosine distance between ``vector`` columns. Vectors must be finite, non-zero and of equal dimension.

    Cells are built with one k-means iteration over the normalized item vectors. Each item lies within its cell's
    radius of the centroid, and on that centroid's side of the bisecting hyperplane with any other centroid. Both
    properties give a lower bound on its distance to a query.
    """

    features = ("vector",)

    def distances_to(self, items: pd.DataFrame) -> DistanceFunction:
        item_matrix = _unit_vectors(items).T.copy()
        return lambda queries: 1 - _unit_vectors(queries) @ item_matrix

    def index(
        self, items: DataFrame, num_cells: int
    ) -> tuple[DataFrame, DistanceFunction]:
        # At most ``max_cells`` centroids, and as many radii below, are collected to the driver.
        centroids = _unit_vectors(
            items.orderBy(F.xxhash64("item")).limit(num_cells).toArrow().to_pandas()
        )
        coordinates = _assign_cells(items, centroids).select(
            "cell", F.posexplode("direction").alias("axis", "value")
        )
        means = (
            coordinates.groupBy("cell", "axis")
            .agg(F.round(F.avg("value"), 6))
            .toArrow()
        )
        cell, axis, mean = (column.to_numpy() for column in means.columns)
        centroids[cell, axis] = mean

        assignments = materialize(
            _assign_cells(items, centroids).drop("direction"), "cells"
        )
        radii = np.full(num_cells, -np.inf)
        for cell, radius in assignments.groupBy("cell").agg(F.max("offset")).collect():
            radii[cell] = radius

        def compute_lower_bounds(queries: pd.DataFrame) -> np.ndarray:
            sq_dists = _squared_distances(_unit_vectors(queries), centroids)
            centroid_dists = (
                np.sqrt(
                    _squared_distances(centroids[sq_dists.argmin(axis=1)], centroids)
                )
                + _TOLERANCE
            )
            hyperplane_bound = (
                sq_dists - sq_dists.min(axis=1, keepdims=True) - _TOLERANCE
            ) / (2 * centroid_dists)
            euclidean_bound = np.maximum(
                np.maximum(np.sqrt(sq_dists) - radii, hyperplane_bound) - _TOLERANCE, 0
            )
            return euclidean_bound * euclidean_bound / 2

        return assignments.drop("offset"), compute_lower_bounds
