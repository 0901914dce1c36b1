"""Partitioning strategies that bound the number of rows per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ID_COL = "_block"
PARTITION_ID_COL = "_portion"
ROWS_PER_PARTITION = 200_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by ``keys`` or round-robin.

    Use before work that is expensive relative to its input size. The partition count is explicit so that adaptive
    query execution (AQE), which only considers size in bytes, doesn't coalesce the partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def compute_partition_count(df: DataFrame) -> int:
    """Return the number of partitions needed for ``ROWS_PER_PARTITION`` rows each.

    This triggers a count, so pass a materialized DataFrame. AQE sizes partitions by compressed bytes, which is a poor
    estimate of the memory used by sorts and hash tables.
    """
    return max(1, math.ceil(df.count() / ROWS_PER_PARTITION))


def repartition_by_keys(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` and add ``PARTITION_ID_COL``. Grouping by that column needs no further shuffle."""
    return df.withColumn(
        PARTITION_ID_COL, F.pmod(F.hash(*keys), num_partitions)
    ).repartitionById(num_partitions, F.col(PARTITION_ID_COL))


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition on ``order_by`` into blocks of roughly equal size, numbered in ``BLOCK_ID_COL``.

    With the grouping keys first in ``order_by``, a typical group fits in one block while a hot key spans as many as
    it needs. A window partitioned by block and keys therefore never holds more than one block.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BLOCK_ID_COL, F.spark_partition_id()
    )


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> set:
    """Collect the distinct values of a low-cardinality partition expression, such as a day or a bucket.

    Collecting them up front enables partition pruning on a large table.
    """
    return set(df.agg(F.collect_set(partition_col)).first()[0])
