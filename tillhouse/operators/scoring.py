"""Evaluate predictions against ground truth. Most metrics are plain aggregates, so they work at any grain."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillhouse.functions.numbers import snap_to_zero
from tillhouse.operators.ranking import medians


def alias_metrics(metrics: dict[str, Column], *names: str) -> list[Column]:
    """Return the requested metrics as aliased columns, or all metrics if no names are given."""
    return [metrics[name].alias(name) for name in names or metrics]


def _class_scores(
    tp: Column, fp: Column, fn: Column, row_count: Column
) -> dict[str, Column]:
    ratios = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "accuracy": (row_count - fp - fn, row_count),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: F.when(row_count > 0, F.zeroifnull(F.try_divide(*ratio)))
        for name, ratio in ratios.items()
    }


def binary_scores(predicted: Column, actual: Column) -> dict[str, Column]:
    """Return precision, recall, accuracy and F1 for the positive class, ignoring rows where either value is null.

    A metric is 0 if its denominator is zero. All metrics are null if there are no rows to score.
    """
    outcomes = (predicted & actual, predicted & ~actual, ~predicted & actual)
    return _class_scores(*map(F.count_if, outcomes), F.count(predicted == actual))


def macro_scores(df: DataFrame, predicted: Column, actual: Column) -> DataFrame:
    """Macro-average the one-vs-rest :func:`binary_scores` over all predicted or actual classes."""
    confusion_matrix = (
        df.groupBy(predicted.alias("said"), actual.alias("truth")).count().dropna()
    )
    class_counts = (
        confusion_matrix.withColumn(
            "class", F.explode(F.array_distinct(F.array("said", "truth")))
        )
        .groupBy("class")
        .agg(
            F.expr("sum(IF(said = truth, count, 0))").alias("hits"),
            F.expr("sum(IF(class <> truth, count, 0))").alias("false_alarms"),
            F.expr("sum(IF(class <> said, count, 0))").alias("misses"),
        )
        .withColumn("rows", confusion_matrix.agg(F.sum("count")).scalar())
    )
    scores = _class_scores(*map(F.col, ("hits", "false_alarms", "misses", "rows")))
    return class_counts.agg(
        *(F.avg(score).alias(name) for name, score in scores.items())
    )


def regression_scores(df: DataFrame, predicted: Column, actual: Column) -> DataFrame:
    """Return regression metrics as one row. R2 and explained variance are null if ``actual`` is constant."""
    error = actual.cast("double") - predicted
    actual_variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    abs_errors = df.select(F.lit("all").alias("scope"), F.abs(error).alias("error"))
    return df.agg(
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error**2).alias("mean_squared_error"),
        F.avg((F.log1p(actual) - F.log1p(predicted)) ** 2).alias(
            "mean_squared_log_error"
        ),
        (1 - F.avg(error**2) / actual_variance).alias("r2_score"),
        (1 - F.var_pop(error) / actual_variance).alias("explained_variance"),
    ).withColumn(
        "median_absolute_error",
        medians(abs_errors, ["scope"], "error", "median").select("median").scalar(),
    )


def forecast_errors(forecast: Column, actual: Column) -> dict[str, Column]:
    """Return count, MAE, RMSE, MAPE (positive actuals only) and WAPE, ignoring rows where either value is null."""
    abs_error = F.abs(actual.cast("double") - forecast)
    scored_actual = F.when(abs_error.isNotNull(), actual)
    return {
        "days": F.count(abs_error),
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(F.avg(abs_error * abs_error)),
        "mape": 100 * F.avg(F.when(actual > 0, abs_error / actual)),
        "wape": 100 * F.try_divide(F.sum(abs_error), F.sum(scored_actual)),
        "mean_actual": F.avg(scored_actual),
    }


def zero_safe_forecast_errors(
    forecast: Column, actual: Column, scale: Column
) -> dict[str, Column]:
    """Return count, MAE, MSE, sMAPE and MASE, ignoring rows where either value is null.

    sMAPE and MASE remain defined on days with zero sales. sMAPE ranges from 0 to 200 and treats 0/0 as 0. MASE is the
    MAE divided by the group's ``scale``, or null if the scale is 0.
    """
    abs_error = F.abs(actual.cast("double") - forecast)
    rel_error = F.when(abs_error == 0, 0.0).otherwise(
        F.try_divide(abs_error, F.abs(actual.cast("double")) + F.abs(forecast))
    )
    return {
        "days": F.count(abs_error),
        "mae": F.avg(abs_error),
        "mse": F.avg(abs_error * abs_error),
        "smape": 200 * F.avg(rel_error),
        "mase": F.try_divide(F.avg(abs_error), F.max(scale)),
    }


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return a Pearson correlation aggregate that is null if either input is constant, where ``corr`` would fail."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return snap_to_zero(
        F.when(
            has_variance,
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
        )
    )


@F.pandas_udf(DoubleType())
def kendall_tau(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Compute Kendall's tau-b for equal-length arrays of up to a few thousand values; null if either is constant."""

    def compute_tau(*arrays: np.ndarray) -> float | None:
        x_signs, y_signs = (
            (arr[:, None] > arr).view(np.int8) - (arr[:, None] < arr) for arr in arrays
        )
        denominator = math.sqrt(np.count_nonzero(x_signs) * np.count_nonzero(y_signs))
        return (x_signs * y_signs).sum() / denominator if denominator else None

    return pd.Series(list(map(compute_tau, xs, ys)), dtype=float)


def find_label_errors(
    predictions: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Return the false negative (``missed``) and false positive (``extra``) labels for each labelled key.

    Expects one row per key and label, with boolean ``predicted`` and ``actual`` columns.
    """
    predicted = F.col("predicted")
    actual = F.col("actual")

    def collect_labels(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col(label_col))))

    return (
        predictions.where(actual.isNotNull())
        .groupBy(key_col)
        .agg(
            F.count("*").alias("flags"),
            F.count_if(predicted & actual).alias("hits"),
            collect_labels(actual & ~predicted).alias("missed"),
            collect_labels(predicted & ~actual).alias("extra"),
        )
    )


def multi_label_scores(label_errors: DataFrame) -> DataFrame:
    """Compute micro-averaged metrics and the exact-match count from the output of :func:`find_label_errors`."""
    fp = F.sum(F.size("extra"))
    fn = F.sum(F.size("missed"))
    flag_count = F.sum("flags")
    return label_errors.agg(
        F.count("*").alias("labelled"),
        F.count_if(F.size("extra") + F.size("missed") == 0).alias("fully_correct"),
        flag_count.alias("flags"),
        (flag_count - fp - fn).alias("correct_flags"),
        *alias_metrics(
            _class_scores(F.sum("hits"), fp, fn, flag_count),
            "precision",
            "recall",
            "f1_score",
        ),
    )


def forecast_errors_by(forecasts: DataFrame, *scopes: Column) -> DataFrame:
    """Score ``forecast`` against ``actual`` by ``scope`` in one pass. A row counts in each of its non-null scopes."""
    scoped_forecasts = forecasts.withColumn(
        "scope", F.explode(F.array_compact(F.array(*scopes)))
    )
    metrics = forecast_errors(F.col("forecast"), F.col("actual"))
    return scoped_forecasts.groupBy("scope").agg(
        *alias_metrics(metrics, "days", "mae", "wape")
    )
