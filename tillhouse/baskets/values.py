"""Basket value distributions, computed exactly or estimated from compact daily KLL sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import exact, line_cents, total
from tillhouse.operators.joins import with_group_aggregates
from tillhouse.operators.ranking import nearest_rank_quantiles, value_positions
from tillhouse.sources.tables import sold_scans
from tillhouse.sources.warehouse import Warehouse

DAILY_SKETCHES_TABLE = "daily_basket_sketches"
# A KLL sketch of this size has a rank error within about 0.004 and takes at most about 20 KB.
SKETCH_SIZE = 800


def compute_basket_values(scans: DataFrame) -> DataFrame:
    """Return the total value (``cents``) and first scan date (``day``) per store and basket."""
    return (
        sold_scans(scans, "store_id", "basket_id", "scanned_at", "qty", "unit_cents")
        .groupBy("store_id", "basket_id")
        .agg(
            F.sum(line_cents()).alias("cents"),
            F.min("scanned_at").cast("date").alias("day"),
        )
    )


def compute_value_bands(scans: DataFrame) -> DataFrame:
    """Compute basket value statistics per store and count the baskets in the coupon and bulk bands.

    The coupon band runs from the third quartile to Tukey's upper fence; the bulk band is above it. Exact nearest-rank
    quartiles are computed from value counts, which avoids collecting all of a store's baskets in one partition.
    """
    cents = F.col("cents")
    frequency = F.col("copies")
    q1 = F.col("q1")
    q3 = F.col("q3")
    quartiles = nearest_rank_quantiles("cents", {"q1": 25, "q2": 50, "q3": 75})
    value_counts = with_group_aggregates(
        value_positions(compute_basket_values(scans), ["store_id"], "cents"),
        ["store_id"],
        *quartiles,
    )
    upper_fence = q3 + 1.5 * (q3 - q1)
    # Center on the median to avoid catastrophic cancellation when subtracting the sums of squares.
    count = F.sum(frequency)
    deviation = (cents - F.col("q2")).cast("double")
    sum_of_squares = (
        F.sum(deviation * deviation * frequency)
        - F.sum(deviation * frequency) ** 2 / count
    )
    return value_counts.groupBy("store_id").agg(
        count.alias("baskets"),
        (F.sum(exact(cents) * frequency).cast("double") / count).alias("mean_cents"),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("std_cents"),
        F.min(cents).alias("min_cents"),
        *(F.first(name).alias(name) for name in ("q1", "q2", "q3")),
        F.max(cents).alias("max_cents"),
        F.first(upper_fence).alias("fence"),
        total(frequency, cents.between(q3, upper_fence)).alias("coupon_baskets"),
        total(frequency, cents > upper_fence).alias("bulk_baskets"),
    )


def write_daily_sketches(warehouse: Warehouse, scans: DataFrame) -> DataFrame:
    """Upsert one KLL sketch of basket values per store and day, and return the full table."""
    sketches = (
        compute_basket_values(scans)
        .groupBy("store_id", "day")
        .agg(F.kll_sketch_agg_bigint("cents", SKETCH_SIZE).alias("sketch"))
    )
    with warehouse.commit() as commit:
        commit.create(
            DAILY_SKETCHES_TABLE, sketches.schema, partition_by="trunc(day, 'week')"
        )
        commit.replace(DAILY_SKETCHES_TABLE, sketches, ["store_id", "day"])
    return warehouse.read(DAILY_SKETCHES_TABLE)


def _merge_sketches_by_week(daily_sketches: DataFrame) -> DataFrame:
    return (
        daily_sketches.withColumn("week_start", F.trunc("day", "week"))
        .groupingSets(
            [["week_start", "store_id"], ["week_start"]], "week_start", "store_id"
        )
        .agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        .withColumn("baskets", F.kll_sketch_get_n_bigint("sketch"))
    )


def estimate_weekly_percentiles(
    daily_sketches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate weekly basket value percentiles from daily sketches, per store and chain-wide (null ``store_id``)."""
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    ]
    return _merge_sketches_by_week(daily_sketches).select(
        "week_start", "store_id", "baskets", *estimates
    )


def estimate_weekly_shares_above(
    daily_sketches: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Estimate the weekly share of baskets worth more than each threshold, per store and chain-wide."""
    shares = [
        F.struct(
            F.lit(threshold).alias("threshold_cents"),
            "baskets",
            (
                1
                - F.kll_sketch_get_rank_bigint("sketch", F.lit(threshold).cast("long"))
            ).alias("share_above"),
        )
        for threshold in thresholds
    ]
    return _merge_sketches_by_week(daily_sketches).select(
        "week_start", "store_id", F.inline(F.array(*shares))
    )
