"""Time series analysis of sales: weekly seasonality, trends, change points and anomalies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.demand.series import (
    SERIES_KEYS,
    ordered_series_window,
    weekday_window,
    series_window,
    with_age,
    with_level,
)
from tillhouse.functions.numbers import EPSILON, exact, snap_to_zero
from tillhouse.functions.times import iso_weekday
from tillhouse.sources.tables import distinct_shelf_days_by_series


def compute_weekday_effects(shelf_days: DataFrame) -> DataFrame:
    """Return each series' additive weekday effects in units, centred on zero, with its peak and trough days.

    Series missing a weekday are excluded. Ties resolve to the earliest weekday.
    """
    effect, window = F.col("effect"), series_window()
    max_effect = F.col("highest")
    min_effect = F.col("lowest")
    return (
        with_level(distinct_shelf_days_by_series(shelf_days, "units"))
        .groupBy(*SERIES_KEYS, iso_weekday("sale_date").alias("weekday"))
        .agg(F.avg(F.col("units") - F.col("level")).alias("effect"))
        .withColumns(
            {
                "effect": effect - F.avg(effect).over(window),
                "weekdays": F.count("*").over(window),
            }
        )
        .filter("weekdays = 7")
        .withColumns(
            {
                "highest": F.max(effect).over(window),
                "lowest": F.min(effect).over(window),
            }
        )
        .select(
            *SERIES_KEYS,
            "weekday",
            snap_to_zero(effect).alias("effect"),
            F.min(F.when(max_effect - effect <= EPSILON, F.col("weekday")))
            .over(window)
            .alias("peak_day"),
            F.min(F.when(effect - min_effect <= EPSILON, F.col("weekday")))
            .over(window)
            .alias("trough_day"),
            snap_to_zero(max_effect - min_effect).alias("amplitude"),
        )
    )


def decompose(shelf_days: DataFrame) -> DataFrame:
    """Decompose daily units into a moving-average ``level``, a ``weekday_effect`` and a ``remainder``.

    A series' first and last three rows have no level and are dropped. For series with all seven weekdays, the
    effects match :func:`compute_weekday_effects`.
    """
    detrended = F.col("units") - F.col("level")
    weekday_mean = F.col("usual_excess")
    # Weight each row by the inverse of its weekday's row count so that all weekdays contribute equally.
    weight = 1 / F.col("weekday_rows")
    mean_effect = F.sum(weekday_mean * weight).over(series_window()) / F.sum(
        weight
    ).over(series_window())
    return (
        with_level(distinct_shelf_days_by_series(shelf_days, "units"))
        .withColumn("usual_excess", F.avg(detrended).over(weekday_window()))
        .withColumn("weekday_rows", F.count("*").over(weekday_window()))
        .withColumn("weekday_effect", weekday_mean - mean_effect)
        .withColumn("remainder", detrended - F.col("weekday_effect"))
        .drop("usual_excess", "weekday_rows")
    )


def classify_trends(shelf_days: DataFrame, min_weekly_slope: float = 1.5) -> DataFrame:
    """Classify a series as growing or declining if its level's absolute slope reaches ``min_weekly_slope``, else flat."""
    slope = F.col("slope_per_week")
    row_num = F.col("place")
    level = F.col("level")
    threshold = min_weekly_slope - EPSILON
    trend = (
        F.when(slope >= threshold, "growing")
        .when(slope <= -threshold, "declining")
        .otherwise("flat")
    )
    return (
        with_level(distinct_shelf_days_by_series(shelf_days, "units"))
        .withColumns(
            {
                "place": F.row_number().over(ordered_series_window()),
                "levels": F.count("*").over(series_window()),
            }
        )
        .filter("levels >= 2")
        .groupBy(*SERIES_KEYS)
        .agg(
            snap_to_zero(7 * F.regr_slope(level, F.unix_date("sale_date"))).alias(
                "slope_per_week"
            ),
            F.avg(F.when(row_num <= 7, level)).alias("first_week_avg"),
            F.avg(F.when(row_num > F.col("levels") - 7, level)).alias("last_week_avg"),
        )
        .select(
            *SERIES_KEYS, slope, trend.alias("trend"), "first_week_avg", "last_week_avg"
        )
    )


def detect_change_points(
    shelf_days: DataFrame, min_segment_rows: int = 7, sigmas: int = 3
) -> DataFrame:
    """Return each series' best two-segment split if the means differ by at least ``sigmas`` residual standard deviations.

    Running sums give every split's squared error in one pass: with k rows summing to a before the split and m rows
    summing to b after it, the error is minimized where (a m - b k)^2 / (k m) is maximized. The threshold is tested
    with integer arithmetic, so rounding can't affect the result.
    """
    units, window = F.col("units"), series_window()
    suffix_window = window.orderBy(F.desc("sale_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    k, m, a, b = map(F.col, ("days_before", "days_after", "sum_before", "sum_after"))
    contrast = exact(a) * m - exact(b) * k
    scaled_error = F.col("squares") * k * m - exact(a) * a * m - exact(b) * b * k
    gain = (contrast * contrast).cast("double") / (k * m)
    return (
        distinct_shelf_days_by_series(shelf_days, "units")
        .withColumns(
            {
                "days_after": F.count("*").over(suffix_window),
                "sum_after": F.sum(units).over(suffix_window),
                "min_after": F.min(units).over(suffix_window),
                "max_after": F.max(units).over(suffix_window),
                "stddev_after": F.stddev_samp(units).over(suffix_window),
            }
        )
        .withColumns(
            {
                "days_before": F.count("*").over(window) - m,
                "sum_before": F.sum(units).over(window) - b,
                "squares": F.sum(exact(units.cast("long") * units)).over(window),
            }
        )
        .filter((k >= min_segment_rows) & (m >= min_segment_rows))
        .withColumn(
            "best", F.row_number().over(window.orderBy(gain.desc(), "sale_date"))
        )
        .filter("best = 1")
        .filter(
            (contrast != 0)
            & (contrast * contrast * (k + m - 2) >= scaled_error * (sigmas**2 * k * m))
        )
        .select(
            *SERIES_KEYS,
            F.col("sale_date").alias("change_date"),
            (a / k).alias("avg_before"),
            (b / m).alias("avg_after"),
            (100 * F.try_divide(b / m - a / k, a / k)).alias("shift_pct"),
            "days_after",
            "min_after",
            "max_after",
            "stddev_after",
        )
    )


def detect_anomalies(
    shelf_days: DataFrame, since: date, tolerance_pct: int = 30, history_rows: int = 28
) -> DataFrame:
    """Flag days on or after ``since`` that deviate from the historical weekday median by more than ``tolerance_pct``."""
    units = F.col("units")
    expected = F.col("expected")
    weekday_median = F.median(F.when(F.col("age") <= history_rows, units)).over(
        weekday_window()
    )
    return (
        with_age(distinct_shelf_days_by_series(shelf_days, "units"), since)
        .filter(F.col("age").isNull() | (F.col("age") <= history_rows))
        .withColumn("expected", weekday_median)
        .filter(F.col("age").isNull())
        .select(
            *SERIES_KEYS,
            "sale_date",
            units,
            expected,
            (F.try_divide(units, expected) - 1).alias("deviation"),
            (100 * F.abs(units - expected) > tolerance_pct * expected).alias(
                "is_anomaly"
            ),
        )
    )
