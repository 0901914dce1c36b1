"""Contribution analysis: find the segments that explain a metric's change between two periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explain_change(
    facts: DataFrame, dimensions: Sequence[str], current_col: str, baseline_col: str
) -> DataFrame:
    """Compare the sums of two columns in every segment of the cube over ``dimensions``.

    ``dims`` lists a row's grouping dimensions, which distinguishes a null value from a rolled-up dimension.
    ``unexpected_difference`` is the segment's change beyond what the growth of its complement predicts, and
    ``apriori_support`` is the larger of its shares of the two totals.
    """
    sums = [
        F.sum(current_col).alias(current_col),
        F.sum(baseline_col).alias(baseline_col),
    ]
    preaggregated = facts.groupBy(*dimensions).agg(*sums)
    dimension_names = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    segments = (
        preaggregated.cube(*dimensions)
        .agg(dimension_names.alias("dims"), *sums)
        .withColumn("_all", preaggregated.agg(F.struct(*sums)).scalar())
    )
    current = F.col(current_col)
    baseline = F.col(baseline_col)
    total_current = F.col("_all")[current_col]
    total_baseline = F.col("_all")[baseline_col]
    rest_current = total_current - current
    rest_baseline = total_baseline - baseline
    unexpected_diff = F.when(
        rest_baseline != 0,
        current - baseline.cast("double") * rest_current / rest_baseline,
    )
    return segments.select(
        F.when(F.col("dims") == "", "all").otherwise(F.col("dims")).alias("dims"),
        *dimensions,
        current_col,
        baseline_col,
        (current - baseline).alias("difference"),
        F.abs(current - baseline).alias("contribution"),
        unexpected_diff.when(rest_current == 0, current - baseline).alias(
            "unexpected_difference"
        ),
        F.greatest(
            F.try_divide(current, total_current), F.try_divide(baseline, total_baseline)
        ).alias("apriori_support"),
    )
