"""Spatial joins on planar integer coordinates (``x_m``, ``y_m``), implemented as equi-joins on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_long
from tillhouse.operators.joins import lookup_join

_MIN_CELL_SIZE_M = 512
_CELL_GROWTH = 8


def _cell_index(coordinate_col: str, cell_size: Column | int) -> Column:
    return F.floor(F.col(coordinate_col) / cell_size)


def join_within_distance(
    points: DataFrame, centres: DataFrame, radius: int
) -> DataFrame:
    """Join each point to the centres at most ``radius`` away, replacing the coordinates with their ``distance``.

    Cells are one radius wide, and each centre is replicated to its own cell and the eight neighbouring cells.
    """
    centre_cells = centres.withColumnsRenamed({"x_m": "_x", "y_m": "_y"})
    for axis in "xy":
        cell = _cell_index(f"_{axis}", radius)
        centre_cells = centre_cells.withColumn(
            f"_cell_{axis}", F.explode(F.sequence(cell - 1, cell + 1))
        )
    point_cells = points.withColumns(
        {f"_cell_{axis}": _cell_index(f"{axis}_m", radius) for axis in "xy"}
    )
    dx = as_long("x_m") - F.col("_x")
    dy = as_long("y_m") - F.col("_y")
    return (
        lookup_join(point_cells, centre_cells, ["_cell_x", "_cell_y"], "inner")
        .filter(dx * dx + dy * dy <= radius * radius)
        .withColumn("distance", F.sqrt(dx * dx + dy * dy))
        .drop("x_m", "y_m", "_x", "_y", "_cell_x", "_cell_y")
    )


def join_points_in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to the bounding boxes (``x_min``, ``x_max``, ``y_min``, ``y_max``) that strictly contain it.

    Each box's cell size is scaled to its extent on each axis, so even a very large or thin box covers at most 9 x 9
    cells. Points are looked up once per pair of cell sizes in use; 32-bit coordinates allow eight sizes per axis.
    """
    box_cells = boxes.filter("x_min < x_max AND y_min < y_max")
    for axis in "xy":
        extent = F.greatest(
            (as_long(f"{axis}_max") - F.col(f"{axis}_min")) / _MIN_CELL_SIZE_M,
            F.lit(1.0),
        )
        cell_size = _MIN_CELL_SIZE_M * F.pow(
            F.lit(_CELL_GROWTH), F.floor(F.log(float(_CELL_GROWTH), extent))
        )
        box_cells = box_cells.withColumn(f"_size_{axis}", cell_size.cast("long"))
    point_cells = points.select(
        "*",
        F.inline(box_cells.agg(F.collect_set(F.struct("_size_x", "_size_y"))).scalar()),
    )
    for axis in "xy":
        cell_size = F.col(f"_size_{axis}")
        cell_range = F.sequence(
            _cell_index(f"{axis}_min", cell_size), _cell_index(f"{axis}_max", cell_size)
        )
        box_cells = box_cells.withColumn(f"_cell_{axis}", F.explode(cell_range))
        point_cells = point_cells.withColumn(
            f"_cell_{axis}", _cell_index(f"{axis}_m", cell_size)
        )
    join_keys = ["_size_x", "_size_y", "_cell_x", "_cell_y"]
    is_inside = "x_min < x_m AND x_m < x_max AND y_min < y_m AND y_m < y_max"
    return (
        lookup_join(point_cells, box_cells, join_keys, "inner")
        .filter(is_inside)
        .drop(*join_keys)
    )
