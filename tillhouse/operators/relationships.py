"""Validate declared but unenforced relationships between tables: referential integrity and cardinality."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse.functions.numbers import total
from tillhouse.plans.partitions import PARTITION_ID_COL, spread

_DAY = "_day"


class Cardinality(Enum):
    """Whether the join key must be unique in the source and in the target, respectively."""

    ONE_TO_ONE = (True, True)
    ONE_TO_MANY = (True, False)
    MANY_TO_ONE = (False, True)
    MANY_TO_MANY = (False, False)


@dataclass(frozen=True, eq=False)
class Dataset:
    """A table with an optional per-row ``value`` that measures the impact of a join dropping or duplicating rows.

    ``portions`` is the partition count suited to the table's size, if known. Rows already partitioned by
    ``repartition_by_keys`` are aggregated within their existing partitions.
    """

    rows: DataFrame
    value: Column | None = None
    portions: int | None = None


@dataclass(frozen=True)
class Relationship:
    """A constraint that every source row matches the target on ``keys`` with the declared cardinality."""

    name: str
    source: Dataset
    target: Dataset
    keys: Sequence[str]
    cardinality: Cardinality = Cardinality.MANY_TO_ONE


@dataclass(frozen=True)
class _Side:
    """One side of a join: a dataset and its key, split into ``series`` columns and an optional trailing ``day``."""

    dataset: Dataset
    series: tuple[str, ...]
    day: str | None = None

    def key_parts(self) -> dict[str, Column]:
        """Return the key columns under names common to all sides. If any column is null, all are set to null."""
        parts = {
            f"_series{i}": F.col(name).cast("string")
            for i, name in enumerate(self.series)
        }
        parts |= {_DAY: F.col(self.day)} if self.day else {}
        all_not_null = reduce(
            operator.and_, (part.isNotNull() for part in parts.values())
        )
        return {name: F.when(all_not_null, part) for name, part in parts.items()}

    def by_day(self, sides: Sequence["_Side"]) -> "_Side | None":
        """Find the side, if any, that extends this key with only a date, so its counts roll up to this side's."""
        return next(
            (side for side in sides if side.day and replace(side, day=None) == self),
            None,
        )


def _join_sides(relationship: Relationship) -> list[_Side]:
    """Return the source and target sides of a relationship."""
    datasets, (*series_keys, last_key) = (
        relationship.source,
        relationship.target,
    ), relationship.keys
    if series_keys and all(
        dataset.rows.select(last_key).schema[0].dataType == DateType()
        for dataset in datasets
    ):
        return [_Side(dataset, tuple(series_keys), last_key) for dataset in datasets]
    return [_Side(dataset, tuple(relationship.keys)) for dataset in datasets]


def _serialize_key(parts: Sequence[str]) -> Column:
    """Serialize a key to a string, using a JSON array for composite keys. Return null if any part is null."""
    strings = F.array(*(F.col(part).cast("string") for part in parts))
    all_not_null = reduce(operator.and_, (F.col(part).isNotNull() for part in parts))
    return strings[0] if len(parts) == 1 else F.when(all_not_null, F.to_json(strings))


def _aggregate_by_key(
    dataset: Dataset, sides: Sequence[_Side], parts: Sequence[str]
) -> DataFrame:
    """Count ``rows`` and sum ``value`` per ``side`` and key. A key may appear once per partition.

    Rows counted by series and day are not counted again at the series level.
    """

    def build_key_struct(side_index: int, side: _Side) -> Column:
        key_cols = side.key_parts()
        daily_side = side.by_day(sides)
        key = F.struct(
            F.lit(side_index).alias("side"),
            *(F.lit(key_cols.get(part)).alias(part) for part in parts),
        )
        return F.when(daily_side.key_parts()[_DAY].isNull(), key) if daily_side else key

    partition_cols = (
        [PARTITION_ID_COL] if PARTITION_ID_COL in dataset.rows.columns else []
    )
    key_structs = F.array(
        *(
            build_key_struct(i, side)
            for i, side in enumerate(sides)
            if side.dataset is dataset
        )
    )
    return (
        dataset.rows.select(
            *partition_cols,
            F.inline(key_structs),
            F.lit(dataset.value).cast("long").alias("value"),
        )
        .filter(F.col("side").isNotNull())
        .groupBy(*partition_cols, "side", *parts)
        .agg(F.count("*").alias("rows"), F.sum("value").alias("value"))
        .drop(PARTITION_ID_COL)
    )


def key_usage(relationships: Sequence[Relationship]) -> DataFrame:
    """Compute ``source_rows``, the total source ``value`` and ``target_rows`` per relationship and ``key``.

    Rows with a null in any key column are grouped under the null key, the only key for which ``keyed`` is false.

    Each dataset is scanned once for all its relationships, and aggregated once for those whose keys are identical or
    differ only by a trailing date. All days of a series go to one partition, where they are rolled up to the shorter
    key. Counts are combined by aggregation instead of a join, so hot keys and duplicates add no cost. The aggregation
    uses the sum of the datasets' partition counts, or the shuffle partition count if any is unknown.
    """
    roles: dict[_Side, list[Column]] = {}
    for r in relationships:
        for side, is_source in zip(_join_sides(r), (True, False)):
            role = F.struct(
                F.lit(r.name).alias("relationship"), F.lit(is_source).alias("is_source")
            )
            roles.setdefault(side, []).append(
                role.withField("adds_up_days", F.lit(False))
            )
    sides = list(roles)
    for side in sides:
        if daily_side := side.by_day(sides):
            roles[daily_side] += [
                role.withField("adds_up_days", F.lit(True)) for role in roles[side]
            ]
    series = [f"_series{i}" for i in range(max(len(side.series) for side in sides))]
    parts = [*series, _DAY] if any(side.day for side in sides) else series

    datasets = dict.fromkeys(side.dataset for side in sides)
    counts = reduce(
        DataFrame.unionByName,
        (_aggregate_by_key(dataset, sides, parts) for dataset in datasets),
    )
    partition_counts = [side.dataset.portions for side in sides]
    counts = (
        counts.repartition(sum(partition_counts), *series)
        if all(partition_counts)
        else spread(counts, *series)
    )
    roles_by_side = F.array(*(F.array(*side_roles) for side_roles in roles.values()))
    is_source = F.col("is_source")
    counts = counts.select(
        *parts, "rows", "value", F.inline(roles_by_side[F.col("side")])
    )
    if _DAY in parts:
        keeps_day = ~F.col("adds_up_days")
        day = F.col(_DAY)
        counts = counts.filter(keeps_day | day.isNotNull()).withColumn(
            _DAY, F.when(keeps_day, day)
        )
    keys_longest_first = sorted(
        {tuple(side.key_parts()) for side in sides}, key=len, reverse=True
    )
    key = F.coalesce(*map(_serialize_key, keys_longest_first))
    has_key = F.col(series[0]).isNotNull()
    return (
        counts.groupBy("relationship", *parts)
        .agg(
            total("rows", is_source).alias("source_rows"),
            total("value", is_source).alias("value"),
            total("rows", ~is_source).alias("target_rows"),
        )
        .select(
            "relationship",
            key.alias("key"),
            has_key.alias("keyed"),
            "source_rows",
            "value",
            "target_rows",
        )
    )


def _violation_flags(
    relationships: Sequence[Relationship],
) -> tuple[Column, Column, Column]:
    """Return flags for source uniqueness violations, target uniqueness violations and orphan keys."""
    has_key = F.col("keyed")

    def violates_uniqueness(side_index: int, count_col: str) -> Column:
        unique_key_relationships = [
            r.name for r in relationships if r.cardinality.value[side_index]
        ]
        return (
            has_key
            & F.col("relationship").isin(unique_key_relationships)
            & (F.col(count_col) > 1)
        )

    return (
        violates_uniqueness(0, "source_rows"),
        violates_uniqueness(1, "target_rows"),
        has_key & (F.col("target_rows") == 0),
    )


def find_key_violations(relationships: Sequence[Relationship]) -> DataFrame:
    """List the keys once per ``problem``: ``duplicate`` in the target, ``source duplicate``, or ``orphan``."""
    flags = _violation_flags(relationships)
    labels = map(F.when, flags, ("source duplicate", "duplicate", "orphan"))
    violations = key_usage(relationships).filter(reduce(operator.or_, flags))
    return violations.withColumn(
        "problem", F.explode(F.array_compact(F.array(*labels)))
    ).drop("keyed")


def audit_relationships(relationships: Sequence[Relationship]) -> DataFrame:
    """Report whether each relationship holds and how much ``value`` an inner join would drop or overcount."""
    names = F.explode(F.lit([r.name for r in relationships]))
    all_relationships = (
        relationships[0]
        .source.rows.sparkSession.range(1)
        .select(names.alias("relationship"))
    )
    is_source_duplicate, is_target_duplicate, is_orphan = _violation_flags(
        relationships
    )
    return (
        key_usage(relationships)
        .unionByName(all_relationships, allowMissingColumns=True)
        .groupBy("relationship")
        .agg(
            total("source_rows", ~F.col("keyed")).alias("null_key_rows"),
            F.count_if(is_source_duplicate).alias("source_duplicates"),
            F.count_if(is_target_duplicate).alias("target_duplicates"),
            F.count_if(is_orphan).alias("orphan_keys"),
            total("source_rows", is_orphan).alias("orphan_rows"),
            total("value", is_orphan).alias("dropped_value"),
            total(
                F.col("value") * (F.col("target_rows") - 1), is_target_duplicate
            ).alias("overcounted_value"),
            (
                F.count_if(is_source_duplicate | is_target_duplicate | is_orphan) == 0
            ).alias("holds"),
        )
    )
