"""As-of and nearest-value lookups without a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.plans.partitions import BLOCK_ID_COL, assign_range_blocks
from tillhouse.plans.scratch import materialize


def max_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: Column,
    visible_from: Mapping[str, Column],
) -> DataFrame:
    """Add to each probe row the maximum ``value`` among its key's facts that are visible as of its ``date_col``.

    ``visible_from`` maps each output column to the date on which a fact becomes effective for it. Pass ``value`` as a
    struct whose leading fields define precedence. Facts are aggregated to one row per key and date, unioned with the
    probes, and carried forward with a running maximum; probes should also be aggregated per key and date.
    """
    views = [
        F.struct(F.lit(name).alias("_view"), start_date.alias(date_col))
        for name, start_date in visible_from.items()
    ]
    daily_facts = (
        facts.select(*keys, value.alias("_value"), F.inline(F.array(*views)))
        .groupBy(*keys, date_col)
        .agg(
            *(
                F.max(F.when(F.col("_view") == name, F.col("_value"))).alias(name)
                for name in visible_from
            )
        )
    )
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    return (
        probes.withColumn("_probe", F.lit(True))
        .unionByName(daily_facts, allowMissingColumns=True)
        .withColumns({name: F.max(name).over(running_window) for name in visible_from})
        .filter("_probe")
        .drop("_probe")
    )


def _block_boundary_facts(
    blocks: DataFrame, keys: Sequence[str], fact: Column
) -> DataFrame:
    """Find the nearest fact ``_before`` and ``_after`` each block, for the keys (at most two) that cross its bounds."""
    asc_window, desc_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc(BLOCK_ID_COL), F.desc(BLOCK_ID_COL))
    )
    return (
        blocks.groupBy(BLOCK_ID_COL, *keys)
        .agg(F.min(fact).alias("_low"), F.max(fact).alias("_high"))
        .select(
            BLOCK_ID_COL,
            *keys,
            F.max("_high").over(asc_window).alias("_before"),
            F.min("_low").over(desc_window).alias("_after")
        )
        .filter("_before IS NOT NULL OR _after IS NOT NULL")
    )


def neighbours_by_value(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    item_col: str,
) -> DataFrame:
    """For each distinct probe key and value, find the key's nearest fact at or below the value and at or above it.

    Each match is a row with ``neighbour``, a struct of the fact's ``value_col`` and ``item_col``; ties go to the lowest
    item. Both sides are deduplicated by key and value and sorted together, which avoids a pairwise join. A key with
    many values spans several sorted blocks, each of which is joined to the nearest facts outside it.
    """
    distinct_facts = facts.groupBy(*keys, value_col).agg(
        F.min(item_col).alias(item_col)
    )
    values = distinct_facts.unionByName(
        probes.select(*keys, value_col).distinct(), allowMissingColumns=True
    )
    blocks = materialize(
        assign_range_blocks(values, [*keys, value_col]), "sorted-values"
    )
    fact = F.when(F.col(item_col).isNotNull(), F.struct(value_col, item_col))
    block_window = Window.partitionBy(BLOCK_ID_COL, *keys)
    nearest_below = F.greatest(
        F.max(fact).over(block_window.orderBy(value_col)), "_before"
    )
    nearest_above = F.least(
        F.min(fact).over(block_window.orderBy(F.desc(value_col))), "_after"
    )
    return (
        lookup_join(
            blocks,
            F.broadcast(_block_boundary_facts(blocks, keys, fact)),
            [BLOCK_ID_COL, *keys],
            nulls_match=True,
        )
        .withColumn("_around", F.array_compact(F.array(nearest_below, nearest_above)))
        .filter(F.col(item_col).isNull())
        .select(*keys, value_col, F.explode("_around").alias("neighbour"))
    )
