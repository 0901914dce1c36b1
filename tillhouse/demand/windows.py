"""Summary statistics for sales series over arbitrary date windows, such as those around promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.demand.series import SERIES_KEYS, ordered_series_window
from tillhouse.operators.sequences import number_runs
from tillhouse.sources.tables import distinct_shelf_days_by_series


def compute_window_metrics(daily_sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Summarize ``units`` in ``daily_sales`` (one row per series and ``sale_date``) per distinct row of ``windows``.

    Each window has series keys and an inclusive ``begin_date`` and ``end_date``; other columns are preserved. Windows
    may overlap. An empty window has 0 ``days`` and null statistics; a single-row window has a standard deviation of 0.
    """
    aliased_sales = daily_sales.select(
        *(F.col(key).alias(f"_{key}") for key in SERIES_KEYS), "sale_date", "units"
    )
    join_condition = [
        *(F.col(key) == F.col(f"_{key}") for key in SERIES_KEYS),
        F.expr("sale_date BETWEEN begin_date AND end_date"),
    ]
    return (
        windows.distinct()
        .join(aliased_sales, join_condition, "left")
        .groupBy(*windows.columns)
        .agg(
            F.count("units").alias("days"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
            F.avg("units").alias("avg_units"),
            F.coalesce(F.stddev_samp("units"), F.stddev_pop("units")).alias(
                "sample_stddev"
            ),
            F.stddev_pop("units").alias("population_stddev"),
        )
    )


def compute_promotion_metrics(shelf_days: DataFrame, margin_days: int) -> DataFrame:
    """Summarize each series ``before``, ``during`` and ``after`` every promotion run; missing dates don't end a run."""
    daily_sales = distinct_shelf_days_by_series(shelf_days, "units", "on_promo")
    runs = number_runs(
        daily_sales,
        SERIES_KEYS,
        ["sale_date"],
        F.lag("on_promo").over(ordered_series_window()),
        "run",
    )
    start = F.col("promo_start")
    end = F.col("promo_end")
    bounds = {
        "before": (start - margin_days, start - 1),
        "during": (start, end),
        "after": (end + 1, end + margin_days),
    }
    phases = (
        F.struct(
            F.lit(phase).alias("phase"),
            begin_date.alias("begin_date"),
            end_date.alias("end_date"),
        )
        for phase, (begin_date, end_date) in bounds.items()
    )
    windows = (
        runs.filter("on_promo")
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("sale_date").alias("promo_start"),
            F.max("sale_date").alias("promo_end"),
        )
        .select(*SERIES_KEYS, start, F.inline(F.array(*phases)))
    )
    return compute_window_metrics(daily_sales, windows)
