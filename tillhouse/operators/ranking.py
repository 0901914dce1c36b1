"""Top-k rows, row numbers, ranks and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, with_group_aggregates
from tillhouse.plans.partitions import BLOCK_ID_COL, assign_range_blocks
from tillhouse.plans.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
    ties: bool = False,
) -> DataFrame:
    """Keep the top ``k`` rows of each group, ranked in ``rank_col``. With ``ties``, equal rows share a rank.

    Spark applies the limit in every map task (for ``k`` up to 1,000), so skewed groups shrink before the shuffle.
    """
    rank = F.rank() if ties else F.row_number()
    return df.withColumn(
        rank_col, rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(F.col(rank_col) <= k)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group as ``output_col``.

    Each block of sorted rows is summed independently, then offset by the group's total from preceding blocks. At most
    one group per block continues from an earlier block, so the broadcast has at most one row per block.
    """
    block_window = (
        Window.partitionBy(BLOCK_ID_COL, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    blocks = assign_range_blocks(df, [*keys, *order_by]).withColumn(
        output_col, F.sum(amount).over(block_window)
    )
    blocks = materialize(blocks, "running-total")
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(BLOCK_ID_COL, *keys)
        .agg(F.sum(amount).alias("_gathered"))
        .select(
            BLOCK_ID_COL,
            *keys,
            F.sum("_gathered").over(offset_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        lookup_join(
            blocks, F.broadcast(offsets), [BLOCK_ID_COL, *keys], nulls_match=True
        )
        .withColumn(output_col, F.col(output_col) + F.zeroifnull("_carried"))
        .drop(BLOCK_ID_COL, "_carried")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, without moving a whole group into one task."""
    return running_total(df, keys, order_by, F.lit(1), output_col)


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with their positions in ascending order.

    ``copies`` is the number of rows with that value, ``last_position`` is the cumulative count through that value, and
    ``group_size`` is the number of non-null values in the group.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    positions = running_total(
        counts, keys, [value_col], F.col("copies"), "last_position"
    )
    return with_group_aggregates(positions, keys, F.sum("copies").alias("group_size"))


def average_rank() -> Column:
    """Return a rank expression over :func:`value_positions` output, where ties share the mean of their positions."""
    return F.col("last_position") - (F.col("copies") - 1) / 2


def _value_at(value_col: str, position: Column) -> Column:
    return F.min(F.when(F.col("last_position") >= position, F.col(value_col)))


def nearest_rank_quantiles(
    value_col: str, percentiles: Mapping[str, int]
) -> list[Column]:
    """Return named aggregates over :func:`value_positions` output for the values at ranks ceil(n * percent / 100)."""
    group_size = F.col("group_size")
    return [
        _value_at(value_col, F.ceil(group_size * percent / 100)).alias(name)
        for name, percent in percentiles.items()
    ]


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median, averaging the two middle values."""
    group_size = F.col("group_size")
    low = _value_at(value_col, F.ceil(group_size / 2))
    high = _value_at(value_col, F.floor(group_size / 2) + 1)
    return (
        value_positions(df, keys, value_col)
        .groupBy(*keys)
        .agg(((low.cast("double") + high) / 2).alias(output_col))
    )
