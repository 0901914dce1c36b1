"""Global demand model for all series, with prediction intervals.

The calendar is split into periods the length of the forecast horizon. For each period, an exponentially weighted mean
of the series' earlier rows gives an initial estimate on the log scale. A linear model shared by all series is trained
on all past periods to correct that estimate, using short-term versus long-term levels, per-series versus chain-wide
weekday and promotion effects, and planned prices. Its training residuals determine the prediction intervals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.demand.series import SERIES_KEYS, weekday_window, series_window
from tillhouse.functions.numbers import divide_down
from tillhouse.functions.times import iso_weekday
from tillhouse.operators.learning import fit_least_squares
from tillhouse.operators.scoring import forecast_errors
from tillhouse.plans.scratch import materialize
from tillhouse.sources.tables import distinct_shelf_days_by_series

MIN_HISTORY_ROWS = 28
# Half-lives, in days, of the exponential weights for a series' short-term and long-term levels.
_SHORT_TERM_HALF_LIFE = 7
_LONG_TERM_HALF_LIFE = 42
_YEAR_DAYS = 364
# Last year's log-scale deviation must exceed this threshold to count as seasonality rather than noise.
_SEASON_NOISE = 0.35
# Caps the log-scale prediction so that extreme feature values can't cause an overflow.
_MAX_LOG_UNITS = 25.0


def _log_units() -> Column:
    return F.log1p(F.greatest("units", F.lit(0)))


def _with_seasonality(daily_sales: DataFrame) -> DataFrame:
    """Add ``season``: the log-scale deviation of the same weekday a year ago from its mean in the preceding weeks."""
    date_window = weekday_window().orderBy(F.unix_date("sale_date"))
    non_promo_mean = F.avg(F.when(~F.col("on_promo"), _log_units()))
    last_year_value = non_promo_mean.over(
        date_window.rangeBetween(-_YEAR_DAYS, -_YEAR_DAYS)
    )
    last_year_baseline = non_promo_mean.over(
        date_window.rangeBetween(-_YEAR_DAYS - 49, -_YEAR_DAYS - 14)
    )
    deviation = F.when(last_year_baseline > 2, last_year_value - last_year_baseline)
    return daily_sales.withColumn(
        "season", F.when(F.abs(deviation) > _SEASON_NOISE, deviation).otherwise(0.0)
    )


def _build_forecast_inputs(
    daily_sales: DataFrame, first_day: date, horizon: int
) -> DataFrame:
    """Add each row's ``period`` (0 starts at ``first_day``) and series statistics from earlier periods only."""
    offset = F.datediff("sale_date", F.lit(first_day))
    on_promo = F.col("on_promo")
    series_history, weekday_history = (
        window.orderBy("period").rangeBetween(Window.unboundedPreceding, -1)
        for window in (series_window(), weekday_window())
    )

    def ewma(
        value: Column,
        condition: Column,
        window: WindowSpec,
        half_life: int = _LONG_TERM_HALF_LIFE,
    ) -> Column:
        weight = F.when(condition & value.isNotNull(), F.pow(2.0, offset / half_life))
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    return daily_sales.withColumn("period", divide_down(offset, horizon)).withColumns(
        {
            "history": F.count("*").over(series_history),
            "usual": F.zeroifnull(
                F.coalesce(
                    *(
                        ewma(_log_units(), cond, series_history)
                        for cond in (~on_promo, on_promo)
                    )
                )
            ),
            "recent": ewma(
                _log_units(), ~on_promo, series_history, _SHORT_TERM_HALF_LIFE
            ),
            "promoted": ewma(_log_units(), on_promo, series_history),
            "usual_price": ewma(F.col("price_cents"), ~on_promo, series_history),
            "on_weekday": ewma(_log_units(), ~on_promo, weekday_history),
        }
    )


def _feature_columns() -> list[Column]:
    long_term_level = F.col("usual")
    promo = F.col("on_promo").cast("double")
    weekday_indicators = [
        iso_weekday("sale_date") == weekday for weekday in range(2, 8)
    ]
    price_ratio = F.when(
        F.col("usual_price") > 0, F.col("price_cents") / F.col("usual_price")
    )
    clipped_ratio = F.greatest(
        F.least(F.coalesce(price_ratio, F.lit(1.0)), F.lit(2.0)), F.lit(0.5)
    )
    return [
        F.zeroifnull(F.col("recent") - long_term_level),
        F.zeroifnull(F.col("on_weekday") - long_term_level),
        F.zeroifnull(F.col("on_weekday") - long_term_level) * long_term_level,
        promo * F.zeroifnull(F.col("promoted") - long_term_level),
        promo * F.col("promoted").isNull().cast("double"),
        promo,
        F.log(clipped_ratio),
        *weekday_indicators,
    ]


def forecast_demand(
    shelf_days: DataFrame, first_day: date, last_day: date, coverage: float = 0.9
) -> DataFrame:
    """Forecast the reported days from ``first_day`` to ``last_day`` for series with at least 28 rows of history.

    Only the planned promotion and price of those days are used. ``baseline`` repeats the weekday's last known units.
    """
    horizon = (last_day - first_day).days + 1
    if not 0 < horizon <= _YEAR_DAYS:
        raise ValueError("the forecast must cover between one day and 52 weeks")
    daily_sales = distinct_shelf_days_by_series(
        shelf_days.filter(F.col("sale_date") <= last_day),
        "units",
        "on_promo",
        "price_cents",
    )
    latest = F.max_by(
        "units", F.when(F.col("sale_date") < first_day, F.col("sale_date"))
    ).over(weekday_window())
    inputs = _build_forecast_inputs(
        _with_seasonality(daily_sales).withColumn("baseline", F.zeroifnull(latest)),
        first_day,
        horizon,
    )
    inputs = materialize(inputs.filter("history > 0"), "forecast-cases")

    train_df = inputs.filter("period < 0")
    initial_estimate = F.col("usual") + F.col("season")
    fitted = initial_estimate + fit_least_squares(
        train_df, _feature_columns(), _log_units() - initial_estimate
    )
    predicted = F.greatest(F.expm1(F.least(fitted, F.lit(_MAX_LOG_UNITS))), F.lit(0.0))

    # Errors grow with the forecast, faster than Poisson noise but sublinearly.
    forecast = F.col("forecast")
    error_scale = (forecast + 1) ** 0.75
    residuals = train_df.withColumn("forecast", predicted).select(
        ((F.col("units") - forecast) / error_scale).alias("error")
    )
    low, high = residuals.approxQuantile(
        "error", [(1 - coverage) / 2, (1 + coverage) / 2], 0.001
    ) or (-1.0, 1.0)
    return (
        inputs.filter((F.col("period") == 0) & (F.col("history") >= MIN_HISTORY_ROWS))
        .withColumn("forecast", predicted)
        .select(
            *SERIES_KEYS,
            "sale_date",
            forecast,
            F.greatest(forecast + min(low, 0.0) * error_scale, F.lit(0.0)).alias(
                "lower_bound"
            ),
            (forecast + max(high, 0.0) * error_scale).alias("upper_bound"),
            F.col("units").alias("actual"),
            "baseline",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute model and baseline errors and prediction interval coverage for the output of :func:`forecast_demand`."""
    actual = F.col("actual")
    model_metrics, baseline_metrics = (
        forecast_errors(F.col(name), actual) for name in ("forecast", "baseline")
    )
    return forecasts.agg(
        model_metrics["days"].alias("days"),
        *(model_metrics[name].alias(name) for name in ("mae", "wape")),
        *(baseline_metrics[name].alias(f"baseline_{name}") for name in ("mae", "wape")),
        F.avg(
            actual.between(F.col("lower_bound"), F.col("upper_bound")).cast("double")
        ).alias("coverage"),
    )
