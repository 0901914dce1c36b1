"""Spatial joins of homes to store delivery areas and flyer drop zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_long
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.spatial import join_points_in_boxes, join_within_distance
from tillhouse.plans.scratch import materialize


def compute_delivery_coverage(
    homes: DataFrame, stores: DataFrame, radius_m: int
) -> DataFrame:
    """Join each home to the stores within ``radius_m`` and flag the nearest; an unmatched home keeps one row."""
    pairs = join_within_distance(
        homes.select("home_id", "x_m", "y_m"),
        stores.select("store_id", "x_m", "y_m"),
        radius_m,
    )
    home_window = Window.partitionBy("home_id")
    is_covered = F.col("store_id").isNotNull()
    sort_key = F.when(is_covered, F.struct("dist_m", "store_id"))
    return (
        pairs.select(
            "home_id", "store_id", F.round("distance").cast("int").alias("dist_m")
        )
        .unionByName(homes.select("home_id"), allowMissingColumns=True)
        .withColumn("choices", F.count("store_id").over(home_window).cast("int"))
        .withColumn(
            "nearest", is_covered & (sort_key == F.min(sort_key).over(home_window))
        )
        .filter(is_covered | (F.col("choices") == 0))
    )


def summarise_store_catchments(coverage: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the homes each store covers, is the nearest store for, and is the only store for."""
    counts = coverage.groupBy("store_id").agg(
        F.count("*").alias("homes_in_radius"),
        F.count_if("nearest").alias("nearest_for"),
        F.count_if(F.col("choices") == 1).alias("only_store_for"),
    )
    return stores.select("store_id").join(counts, "store_id", "left").fillna(0)


def _build_drop_zones(flyers: DataFrame) -> DataFrame:
    width = F.abs(as_long("x1") - F.col("x2"))
    height = F.abs(as_long("y1") - F.col("y2"))
    zero_dims = (width == 0).cast("int") + (height == 0).cast("int")
    return flyers.select(
        "flyer_id",
        F.when(zero_dims == 0, 5)
        .when(zero_dims == 1, 2)
        .when(zero_dims == 2, 1)
        .alias("npoints"),
        F.try_multiply(width, height).alias("area_m2"),
        *(F.least(f"{axis}1", f"{axis}2").alias(f"{axis}_min") for axis in "xy"),
        *(F.greatest(f"{axis}1", f"{axis}2").alias(f"{axis}_max") for axis in "xy"),
    )


def zone_homes(flyers: DataFrame, homes: DataFrame) -> DataFrame:
    """Join each flyer to the homes strictly inside its drop zone; an unmatched flyer keeps one row.

    ``npoints`` identifies degenerate zones: 5 for a valid box, 2 for a line, 1 for a point, null for a missing corner.
    """
    zones = _build_drop_zones(flyers)
    homes_in_zones = join_points_in_boxes(homes.select("home_id", "x_m", "y_m"), zones)
    matched = materialize(
        homes_in_zones.select("flyer_id", "home_id", "npoints", "area_m2"), "zone-homes"
    )
    unmatched = zones.join(
        matched.select("flyer_id").distinct(), "flyer_id", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *matched.columns
    )


def filter_leafleted_homes(flyers: DataFrame, homes: DataFrame) -> DataFrame:
    """Return the homes strictly inside any drop zone, deduplicating coordinates and zones before the spatial join."""
    coord_cols = ["x_m", "y_m"]
    boxes = (
        _build_drop_zones(flyers).select("x_min", "x_max", "y_min", "y_max").distinct()
    )
    covered = (
        join_points_in_boxes(homes.select(*coord_cols).distinct(), boxes)
        .select(*coord_cols)
        .distinct()
    )
    return lookup_join(homes, covered, coord_cols, "left_semi")
