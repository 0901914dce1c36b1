"""Rule-based forecasts. Each uses only history before its start date and is compared with the actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.demand.series import SERIES_KEYS, weekday_window, series_window, with_age
from tillhouse.functions.numbers import line_cents
from tillhouse.functions.times import iso_weekday
from tillhouse.operators.scoring import forecast_errors, alias_metrics
from tillhouse.sources.tables import distinct_shelf_days_by_series

HISTORY_ROWS = 28


def _daily_series_until(
    shelf_days: DataFrame, last_day: date, *columns: str
) -> DataFrame:
    return distinct_shelf_days_by_series(
        shelf_days.filter(F.col("sale_date") <= last_day), "units", *columns
    )


def score_seasonal_naive(
    shelf_days: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Score the seasonal naive baseline per series. It repeats each weekday's units from the last seven history rows."""
    naive_forecast = F.min_by("units", F.when(F.col("age") <= 7, F.col("age"))).over(
        weekday_window()
    )
    return (
        with_age(_daily_series_until(shelf_days, last_day), first_day)
        .filter("age IS NULL OR age <= 7")
        .withColumn("forecast", naive_forecast)
        .filter("age IS NULL AND forecast IS NOT NULL")
        .groupBy(*SERIES_KEYS)
        .agg(*alias_metrics(forecast_errors(F.col("forecast"), F.col("units"))))
    )


def forecast_store_totals(
    shelf_days: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast each store's units, revenue and foot traffic as the weekday means of its last 28 reported days."""
    targets = {
        "units": F.sum("units"),
        "revenue_cents": F.sum(line_cents("units", "price_cents")),
        "foot_traffic": F.max("foot_traffic").cast("long"),
    }
    store_days = (
        _daily_series_until(shelf_days, last_day, "price_cents", "foot_traffic")
        .groupBy("store_id", "sale_date")
        .agg(*alias_metrics(targets))
    )
    is_recent = F.col("age") <= HISTORY_ROWS
    value = F.col("value")
    means = [
        F.avg(F.when(is_recent & (iso_weekday("sale_date") == weekday), value))
        for weekday in range(1, 8)
    ]
    actuals = F.map_from_entries(
        F.collect_list(F.when(F.col("age").isNull(), F.struct("sale_date", value)))
    )
    return (
        with_age(store_days, first_day, ["store_id"])
        .unpivot(["store_id", "sale_date", "age"], list(targets), "target", "value")
        .groupBy("store_id", "target")
        .agg(
            F.array(*means).alias("means"),
            actuals.alias("actuals"),
            F.count("age").alias("history"),
        )
        .filter("history > 0")
        .withColumn(
            "sale_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .select(
            "store_id",
            "target",
            "sale_date",
            F.element_at("means", iso_weekday("sale_date")).alias("forecast"),
            F.col("actuals")[F.col("sale_date")].alias("actual"),
        )
    )


def forecast_with_promotions(
    shelf_days: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast units as the weekday's recent non-promotion mean, times the series' mean ``lift`` on promotion days.

    Lift compares each past promotion day with the non-promotion days exactly one week before and after it.
    """
    units = F.col("units")
    on_promo = F.col("on_promo")
    in_history = F.col("age").isNotNull()
    adjacent_weeks_window = (
        weekday_window().orderBy(F.unix_date("sale_date")).rangeBetween(-7, 7)
    )
    daily_lift = F.when(
        in_history & on_promo & (F.col("around") > 0), units / F.col("around")
    )
    return (
        with_age(_daily_series_until(shelf_days, last_day, "on_promo"), first_day)
        .withColumns(
            {
                "around": F.avg(F.when(in_history & ~on_promo, units)).over(
                    adjacent_weeks_window
                ),
                "base": F.avg(
                    F.when((F.col("age") <= HISTORY_ROWS) & ~on_promo, units)
                ).over(weekday_window()),
            }
        )
        .withColumn(
            "lift", F.coalesce(F.avg(daily_lift).over(series_window()), F.lit(1.0))
        )
        .filter(~in_history)
        .select(
            *SERIES_KEYS,
            "sale_date",
            on_promo,
            "lift",
            (F.col("base") * F.when(on_promo, F.col("lift")).otherwise(1.0)).alias(
                "forecast"
            ),
            units.alias("actual"),
        )
    )


def forecast_holiday_demand(
    shelf_days: DataFrame,
    first_day: date,
    last_day: date,
    holiday: date,
    last_holiday: date,
) -> DataFrame:
    """Forecast each day from the day at the same offset from last year's holiday, scaled by year-over-year growth.

    ``scale`` compares the four weeks before ``first_day`` with last year's aligned days, where both years have data.
    """
    shift = holiday - last_holiday
    comparison_start = first_day - timedelta(weeks=4)
    day = F.col("sale_date")
    in_this_year = day.between(comparison_start, last_day)
    in_last_year = day.between(comparison_start - shift, last_day - shift)
    units = F.col("units")
    null_int = F.lit(None).cast("int")
    aligned_rows = F.array(
        F.struct(
            F.when(in_this_year, day).alias("day"),
            units.alias("actual"),
            null_int.alias("earlier"),
        ),
        F.struct(
            F.when(in_last_year, day + shift.days).alias("day"),
            null_int.alias("actual"),
            units.alias("earlier"),
        ),
    )
    is_comparable = (day < first_day) & F.col("actual").isNotNull()
    current_sum, prior_sum = (
        F.sum(F.when(is_comparable, F.col(name))).over(series_window())
        for name in ("actual", "earlier")
    )
    growth = F.try_divide(current_sum, prior_sum)
    return (
        distinct_shelf_days_by_series(
            shelf_days.filter(in_this_year | in_last_year), "units"
        )
        .select(*SERIES_KEYS, F.inline(aligned_rows))
        .groupBy(*SERIES_KEYS, F.col("day").alias("sale_date"))
        .agg(F.max("actual").alias("actual"), F.max("earlier").alias("earlier"))
        .dropna(subset=["sale_date", "earlier"])
        .withColumn("scale", F.coalesce(growth, F.lit(1.0)))
        .filter(day >= first_day)
        .select(
            *SERIES_KEYS,
            day,
            "scale",
            (F.col("earlier") * F.col("scale")).alias("forecast"),
            "actual",
        )
    )
