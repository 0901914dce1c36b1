"""Demand analysis and forecasting jobs that read their input tables from a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.demand import (
    backtests,
    effects,
    forecasts,
    learned,
    new_items,
    patterns,
    stockouts,
    windows,
)
from tillhouse.operators.scoring import forecast_errors_by
from tillhouse.plans.scratch import create_scratch_dir
from tillhouse.sources.tables import read_table, read_tables

FIRST_DAY = date(2026, 11, 17)
LAST_DAY = date(2026, 11, 30)
HOLIDAY = date(2026, 11, 26)
LAST_HOLIDAY = date(2025, 11, 27)
HOLIDAY_FIRST_DAY = date(2026, 11, 15)
NEW_PRODUCT_CUTOFF = date(2026, 10, 1)


def weekly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive effect of each weekday on units sold, per store and product."""
    return patterns.compute_weekday_effects(read_table(spark, data_dir, "shelf_days"))


def sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily units into level, weekday effect and remainder, for charting a series."""
    return patterns.decompose(read_table(spark, data_dir, "shelf_days"))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sales as growing, declining or flat, per store and product."""
    return patterns.classify_trends(read_table(spark, data_dir, "shelf_days"))


def sales_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date of a level shift in sales, per store and product."""
    return patterns.detect_change_points(read_table(spark, data_dir, "shelf_days"))


def sales_anomalies(
    spark: SparkSession, data_dir: str, *, since: date = date(2026, 11, 3)
) -> DataFrame:
    """Flag days on which a product's sales were far above or below its weekday median."""
    return patterns.detect_anomalies(read_table(spark, data_dir, "shelf_days"), since)


def promotion_window_metrics(
    spark: SparkSession, data_dir: str, *, margin_days: int = 14
) -> DataFrame:
    """Summarize daily sales before, during and after each promotion, per store and product."""
    return windows.compute_promotion_metrics(
        read_table(spark, data_dir, "shelf_days"), margin_days
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price sensitivity per store and product, controlling for promotions where the effects are separable."""
    return effects.estimate_price_response(read_table(spark, data_dir, "shelf_days"))


def shelf_reset_effect(
    spark: SparkSession, data_dir: str, *, reset_day: date = date(2026, 11, 2)
) -> DataFrame:
    """Estimate the effect of a shelf reset on each product's sales."""
    return effects.estimate_intervention_effects(
        read_table(spark, data_dir, "shelf_days"), reset_day
    )


def sales_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily revenue with temperature, promotions and foot traffic."""
    return effects.compute_revenue_correlations(
        read_table(spark, data_dir, "shelf_days")
    )


def revenue_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau of daily revenue against temperature, foot traffic and promotions, per store."""
    return effects.revenue_concordance(read_table(spark, data_dir, "shelf_days"))


def baseline_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute error metrics for the seasonal naive forecast, per store and product."""
    return forecasts.score_seasonal_naive(
        read_table(spark, data_dir, "shelf_days"), first_day, last_day
    )


def forecast_model_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Score two weekday models per store and product, with metrics suited to slow sellers, and select the better."""
    return backtests.select_weekday_model(
        read_table(spark, data_dir, "shelf_days"), first_day, last_day
    )


def multi_target_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Forecast each store's daily units, revenue and foot traffic from its recent weekday means."""
    return forecasts.forecast_store_totals(
        read_table(spark, data_dir, "shelf_days"), first_day, last_day
    )


def multi_target_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute error metrics for the store forecasts, per target."""
    forecast = multi_target_forecast(
        spark, data_dir, first_day=first_day, last_day=last_day
    )
    return forecast_errors_by(forecast, F.col("target"))


def promo_aware_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Forecast daily units, applying historical lift to planned promotions."""
    return forecasts.forecast_with_promotions(
        read_table(spark, data_dir, "shelf_days"), first_day, last_day
    )


def promo_aware_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute error metrics for the promotion-aware forecast, overall and on promotion days."""
    forecast = promo_aware_forecast(
        spark, data_dir, first_day=first_day, last_day=last_day
    )
    return forecast_errors_by(
        forecast, F.lit("all"), F.when(F.col("on_promo"), "promotion")
    )


def holiday_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HOLIDAY_FIRST_DAY,
    last_day: date = LAST_DAY,
    holiday: date = HOLIDAY,
    last_holiday: date = LAST_HOLIDAY,
) -> DataFrame:
    """Forecast daily units around a moving holiday from last year's sales, scaled by year-over-year growth."""
    shelf_days = read_table(spark, data_dir, "shelf_days")
    return forecasts.forecast_holiday_demand(
        shelf_days, first_day, last_day, holiday, last_holiday
    )


def holiday_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HOLIDAY_FIRST_DAY,
    last_day: date = LAST_DAY,
    holiday: date = HOLIDAY,
    last_holiday: date = LAST_HOLIDAY,
) -> DataFrame:
    """Compute error metrics for the holiday forecast: overall, for the week up to the holiday, and per SKU."""
    shelf_days = read_table(spark, data_dir, "shelf_days")
    forecast = forecasts.forecast_holiday_demand(
        shelf_days, first_day, last_day, holiday, last_holiday
    )
    holiday_week = F.when(
        F.col("sale_date").between(holiday - timedelta(days=7), holiday), "holiday week"
    )
    return forecast_errors_by(
        forecast, F.lit("all"), holiday_week, F.concat(F.lit("sku:"), "sku")
    )


def learned_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Forecast daily units with 90% prediction intervals, using one model trained on all stores and products."""
    return learned.forecast_demand(
        read_table(spark, data_dir, "shelf_days"), first_day, last_day
    ).drop("baseline")


def learned_demand_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compare the trained model's errors with the seasonal naive baseline and report prediction interval coverage."""
    shelf_days = read_table(spark, data_dir, "shelf_days")
    return learned.evaluate_forecasts(
        learned.forecast_demand(shelf_days, first_day, last_day)
    )


def new_item_forecast(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """Predict weekly units for newly listed products, using a model fitted on established products."""
    return new_items.predict_new_items(
        read_table(spark, data_dir, "products"), new_from
    )


def new_item_forecast_errors(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """Compare the new-item model's error with a baseline that predicts the mean of established products."""
    return new_items.evaluate_predictions(
        new_item_forecast(spark, data_dir, new_from=new_from)
    )


def stockout_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the stockout probability of each shelf-day, using a saved model trained on earlier days.

    An existing model in ``model_dir`` is reused as is; to retrain, pass a new directory.
    """
    examples = stockouts.shelf_cases(
        *read_tables(spark, data_dir, "shelf_days", "products")
    )
    return stockouts.predict(
        examples,
        first_day,
        model_dir or f"{create_scratch_dir(spark, 'stockouts')}/model",
    )


def stockout_classifier_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Report accuracy and missed stockouts for the model and the rule-based baseline."""
    return stockouts.compare_with_rule(
        stockout_classifier(spark, data_dir, first_day=first_day, model_dir=model_dir)
    )
