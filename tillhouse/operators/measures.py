"""Measures that are defined once and evaluated at any grain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over the fact rows of a group and period."""

    name: str
    aggregate: str


@dataclass(frozen=True)
class WindowMeasure:
    """A SQL aggregate over base measures for the periods from ``start`` to ``end``, relative to the current period.

    Offsets are in calendar periods, so periods with no rows still count. ``restart`` is an expression that resets the
    window when its value changes, such as the month for a month-to-date sum.
    """

    name: str
    aggregate: str
    start: int = Window.unboundedPreceding
    end: int = 0
    restart: str | None = None

    def column(self, dimensions: Sequence[str], period_index: Column) -> Column:
        """Return the measure as a window expression over each group's periods, ordered by ``period_index``."""
        partition_cols = (
            [*dimensions, F.expr(self.restart)] if self.restart else dimensions
        )
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(period_index)
            .rangeBetween(self.start, self.end)
        )
        return F.expr(self.aggregate).over(window).alias(self.name)


def evaluate(
    facts: DataFrame,
    measures: Sequence[Measure | WindowMeasure],
    grains: Sequence[Sequence[str]],
    period_col: str,
    period_index: Column | None = None,
) -> DataFrame:
    """Evaluate measures per period at each grain, in one pass over the facts.

    A grain is a list of dimensions; omitted dimensions are null in its rows. ``period_index`` numbers the periods if
    ``period_col`` is not an integer column. Windows run over one row per period, regardless of a group's fact count.
    """
    dimensions = list(
        dict.fromkeys(dimension for grain in grains for dimension in grain)
    )
    agg_exprs = [
        F.expr(m.aggregate).alias(m.name) for m in measures if isinstance(m, Measure)
    ]
    order_by = F.col(period_col) if period_index is None else period_index
    window_exprs = [
        m.column(["_grain", *dimensions], order_by)
        for m in measures
        if isinstance(m, WindowMeasure)
    ]
    return (
        facts.groupingSets(
            [[*grain, period_col] for grain in grains], *dimensions, period_col
        )
        .agg(F.grouping_id().alias("_grain"), *agg_exprs)
        .select("*", *window_exprs)
        .drop("_grain")
    )


def sum_once_per_key(
    df: DataFrame, group_cols: Sequence[str], value_cols: Mapping[str, str]
) -> DataFrame:
    """Sum values once per source row in a single pass, correcting for join fan-out.

    ``value_cols`` maps each source table's key column, which must be non-null, to its value column. Returns per group
    ``joined_rows`` and, for each table, ``<key>_count``, the deduplicated sum under the value column's name, and
    ``naive_<value>``, the sum over all joined rows.
    """
    grains = [[*group_cols, key, value_col] for key, value_col in value_cols.items()]
    key_counts = df.groupingSets(
        grains, *group_cols, *value_cols, *value_cols.values()
    ).agg(F.count("*").alias("_repeats"))
    fan_out = F.col("_repeats")
    first_key = next(iter(value_cols))
    agg_exprs = [
        F.sum(F.when(F.col(first_key).isNotNull(), fan_out)).alias("joined_rows")
    ]
    for key, value_col in value_cols.items():
        agg_exprs += [
            F.count(key).alias(f"{key}_count"),
            F.sum(value_col).alias(value_col),
            F.sum(F.col(value_col) * fan_out).alias(f"naive_{value_col}"),
        ]
    return key_counts.groupBy(*group_cols).agg(*agg_exprs)
