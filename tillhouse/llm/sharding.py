"""Partition rows into size-balanced shards of similar rows, using a k-d tree over their metadata.

Each node is split along its widest dimension at the byte-weighted median, until the leaves reach the target size. All
nodes of a level are split at once. Medians are computed exactly from a running total over range-partitioned rows, so
no node has to fit in a single task. Only ids, sizes and coordinates are shuffled.

Rows with equal coordinates are ordered by group, so a group whose rows share coordinates stays in one shard. Balance
takes priority, so oversized groups are ordered by id instead and may be split across shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import number_rows, running_total
from tillhouse.plans.scratch import materialize

# Limits the size of the broadcast tables, which have one row per node.
MAX_SHARDS = 1 << 20
_HEAVY_SHARD_FRACTION = 0.01


def _width(axis: int) -> Column:
    return F.max(F.col("point")[axis]) - F.min(F.col("point")[axis])


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _split_nodes(points: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Split every node in two. A node is identified by its first ``shard`` and spans ``leaves`` shards."""
    widths = F.array(
        *(F.zeroifnull(_width(axis)) / scale for axis, scale in enumerate(scales))
    )
    left_leaves = F.shiftright("leaves", 1)
    nodes = points.groupBy("shard", "leaves").agg(
        (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("axis"),
        (F.sum("size") * (left_leaves / F.col("leaves"))).alias("left_bytes"),
    )
    projected_df = points.join(F.broadcast(nodes), ["shard", "leaves"]).withColumn(
        "value", F.get("point", "axis")
    )
    # Size is only a tiebreaker, which keeps the running totals deterministic within a small group.
    ranked_df = running_total(
        projected_df,
        ["shard"],
        ["value", "group", "member", "size"],
        F.col("size"),
        "bytes_through",
    )
    sort_key = F.struct("value", "group", "member")
    right_df = ranked_df.filter(
        (F.col("leaves") > 1)
        & (F.col("bytes_through") - F.col("size") / 2 > F.col("left_bytes"))
    )
    medians = right_df.groupBy("shard").agg(F.min(sort_key).alias("median"))
    goes_right = sort_key >= F.col("median")
    child_cols = {
        "shard": F.when(goes_right, F.col("shard") + left_leaves).otherwise(
            F.col("shard")
        ),
        "leaves": F.when(goes_right, F.col("leaves") - left_leaves).otherwise(
            F.greatest(left_leaves, F.lit(1))
        ),
    }
    return (
        ranked_df.join(F.broadcast(medians), "shard", "left")
        .withColumns(child_cols)
        .select(*points.columns)
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot`` (0-based, ordered by id) to metadata rows with ``doc_id`` and ``size`` in bytes.

    Pass exactly one of ``shards`` (the shard count) or ``target_bytes`` (the shard size). A node spanning an odd number
    of shards is split proportionally. Widths are normalized by each dimension's global range, and ties go to the first
    dimension. A split deviates from its target by at most half a row, or by a group smaller than 1% of a shard.

    Null and non-finite coordinates sort first, a null size counts as zero, and null group keys form one group. A row
    larger than a shard is not split, and small inputs may leave some shards empty. Duplicate rows each get their own
    slot in the same shard, as do rows with a null id. Other columns are preserved unless their names conflict with
    output columns. Empty input returns an empty DataFrame.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    points = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        "doc_id",
        F.zeroifnull("size").alias("size"),
        F.array(*map(_finite_or_null, dimensions)).alias("point"),
        F.xxhash64(group).alias("group"),
        F.lit(0).alias("shard"),
    )
    points = materialize(points, "shard-points")
    total_bytes, *ranges = points.agg(
        F.zeroifnull(F.sum("size")), *map(_width, range(len(dimensions)))
    ).first()
    shards = max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards, not {shards}")
    group_sizes = points.groupBy("group").agg(F.sum("size").alias("group_bytes"))
    heavy_groups = materialize(
        group_sizes.filter(
            F.col("group_bytes") > _HEAVY_SHARD_FRACTION * total_bytes / shards
        ),
        "heavy-groups",
    )
    member_id = F.when(F.col("group_bytes").isNotNull(), F.col("doc_id"))
    root_cols = {"member": member_id, "leaves": F.lit(shards)}
    points = (
        points.join(heavy_groups, "group", "left")
        .withColumns(root_cols)
        .drop("group_bytes")
    )
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, [extent or 1.0 for extent in ranges])
    numbered_df = number_rows(
        points.select("row", "shard", "doc_id"), ["shard"], ["doc_id"], "number"
    )
    return numbered_df.select("row.*", "shard", (F.col("number") - 1).alias("slot"))
