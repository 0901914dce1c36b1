"""Backtest candidate forecast models on a holdout period and select the best model for each series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.demand.series import SERIES_KEYS, weekday_window, series_window, with_age
from tillhouse.functions.numbers import EPSILON, as_long
from tillhouse.operators.scoring import zero_safe_forecast_errors, alias_metrics
from tillhouse.sources.tables import distinct_shelf_days_by_series

# Listed in order of preference, which is used to break ties.
MODELS = ("last_week", "four_weeks")


def score_forecasts(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute error metrics per series and model for forecasts (series keys, ``model``, ``forecast``, ``actual``).

    ``history`` must have one ``units`` row per series and ``sale_date``. MASE scales the error by the mean absolute
    7-day difference, so a value below 1 beats the seasonal naive baseline regardless of sales volume.
    """
    lagged_units = F.max("units").over(
        series_window().orderBy(F.unix_date("sale_date")).rangeBetween(-7, -7)
    )
    seasonal_diffs = history.select(
        *SERIES_KEYS, F.abs(as_long("units") - lagged_units).alias("change")
    )
    scales = seasonal_diffs.groupBy(*SERIES_KEYS).agg(F.avg("change").alias("scale"))
    errors = zero_safe_forecast_errors(
        F.col("forecast"), F.col("actual"), F.col("scale")
    )
    return (
        forecasts.join(scales, list(SERIES_KEYS), "left")
        .groupBy(*SERIES_KEYS, "model")
        .agg(*alias_metrics(errors))
    )


def select_best_models(scores: DataFrame, model_priority: Sequence[str]) -> DataFrame:
    """Flag each series' lowest-MAE model as ``chosen``, breaking ties within ``EPSILON`` by ``model_priority``."""
    has_min_mae = F.col("mae") <= F.min("mae").over(series_window()) + EPSILON
    ranked = scores.withColumn(
        "rank",
        F.when(
            has_min_mae, F.array_position(F.lit(list(model_priority)), F.col("model"))
        ),
    )
    return ranked.withColumn(
        "chosen", F.col("rank").eqNullSafe(F.min("rank").over(series_window()))
    ).drop("rank")


def select_weekday_model(
    shelf_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Backtest a weekly seasonal naive forecast against a four-week weekday mean, on the same holdout days."""
    days = distinct_shelf_days_by_series(
        shelf_days.filter(F.col("sale_date") <= end_date), "units"
    )
    age = F.col("age")
    candidate_forecasts = with_age(days, start_date).withColumns(
        {
            "last_week": F.min_by("units", F.when(age <= 7, age))
            .over(weekday_window())
            .cast("double"),
            "four_weeks": F.avg(F.when(age <= 28, F.col("units"))).over(
                weekday_window()
            ),
        }
    )
    holdout = (
        candidate_forecasts.filter(age.isNull())
        .dropna(subset=MODELS)
        .withColumnRenamed("units", "actual")
    )
    forecasts = holdout.unpivot(
        [*SERIES_KEYS, "actual"], list(MODELS), "model", "forecast"
    )
    return select_best_models(
        score_forecasts(forecasts, days.filter(F.col("sale_date") < start_date)), MODELS
    )
