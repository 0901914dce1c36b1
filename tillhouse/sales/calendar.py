"""Time-series unit sales metrics: trailing windows, fiscal weeks and prior-period comparisons."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import divide_down, as_long
from tillhouse.functions.times import iso_weekday
from tillhouse.operators.measures import Measure, WindowMeasure, evaluate
from tillhouse.sources.tables import distinct_shelf_days

STORE_AND_CHAIN_GROUPING_SETS = (["store_id"], [])
UNITS_SOLD = Measure("units_sold", "sum(units)")
DAILY_MEASURES = (
    UNITS_SOLD,
    WindowMeasure("units_prior_7d", "sum(units_sold)", -7, -1),
    WindowMeasure("open_days_prior_7d", "count(units_sold)", -7, -1),
    WindowMeasure("units_mtd", "sum(units_sold)", restart="trunc(sale_date, 'month')"),
    WindowMeasure("first_date", "min(sale_date)"),
)
WEEKLY_MEASURES = (
    UNITS_SOLD,
    WindowMeasure("units_prev_week", "sum(units_sold)", -1, -1),
    WindowMeasure("units_prior_4wk", "sum(units_sold)", -4, -1),
    WindowMeasure("units_to_date", "sum(units_sold)"),
    WindowMeasure("first_week", "min(week_index)"),
)
_DAY_MS = 86_400_000


def compute_daily_measures(shelf_days: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date units per store and chain-wide (null ``store_id``).

    Given a full week of history, a day is flagged as a spike if it is more than 40% above the prior 7-day average.
    The average covers open days only, so closures don't lower the threshold.
    """
    deduplicated = distinct_shelf_days(shelf_days, "units")
    is_spike = "datediff(sale_date, first_date) >= 7 AND 10 * units_sold * open_days_prior_7d > 14 * units_prior_7d"
    return (
        evaluate(
            deduplicated,
            DAILY_MEASURES,
            STORE_AND_CHAIN_GROUPING_SETS,
            "sale_date",
            F.unix_date("sale_date"),
        )
        .withColumn("open_days_prior_7d", F.col("open_days_prior_7d").cast("int"))
        .withColumn("spike", F.expr(is_spike).eqNullSafe(True))
        .drop("first_date")
    )


def _week_index(first_monday: date) -> Column:
    return (divide_down(F.datediff("sale_date", F.lit(first_monday)), 7) + 1).cast(
        "int"
    )


def compute_weekly_measures(shelf_days: DataFrame, first_monday: date) -> DataFrame:
    """Compute weekly units per store and chain-wide (null ``store_id``), numbering weeks from ``first_monday``.

    The week index doesn't reset at year end, so lookback windows span years. Given four weeks of history, a week is
    flagged as a spike if it is more than 25% above the prior 4-week average.
    """
    with_week_index = distinct_shelf_days(shelf_days, "units").withColumn(
        "week_index", _week_index(first_monday)
    )
    is_spike = "week_index >= first_week + 4 AND 16 * units_sold > 5 * units_prior_4wk"
    return (
        evaluate(
            with_week_index,
            WEEKLY_MEASURES,
            STORE_AND_CHAIN_GROUPING_SETS,
            "week_index",
        )
        .withColumn("spike", F.expr(is_spike).eqNullSafe(True))
        .drop("first_week")
    )


def get_reported_weeks(shelf_days: DataFrame, first_monday: date) -> DataFrame:
    """Return the distinct week indexes that have data, per store and chain-wide (null ``store_id``)."""
    store_or_chain = F.explode(F.array("store_id", F.lit(None))).alias("store_id")
    return shelf_days.select(
        store_or_chain, _week_index(first_monday).alias("week_index")
    ).distinct()


def check_week_coverage(weeks: DataFrame) -> DataFrame:
    """Check each store and the chain for missing weeks, which cause trailing sums to be understated."""
    first_week = F.array_min("weeks")
    last_week = F.array_max("weeks")
    return (
        weeks.groupBy("store_id")
        .agg(F.collect_set("week_index").alias("weeks"))
        .select(
            "store_id",
            first_week.alias("first_week"),
            last_week.alias("last_week"),
            F.array_except(F.sequence(first_week, last_week), "weeks").alias(
                "missing_weeks"
            ),
            (F.size("weeks") == last_week - first_week + 1).alias("unbroken"),
        )
    )


def compare_prior_periods(shelf_days: DataFrame) -> DataFrame:
    """Compare each store-day's units with those one week, one month and one year earlier.

    Shifted dates are clamped to the last day of shorter months. The number of dates per store is bounded, so they are
    collected into a single lookup map to avoid three self-joins.
    """
    daily = (
        distinct_shelf_days(shelf_days, "units")
        .groupBy("store_id", "sale_date")
        .agg(F.sum("units").alias("units"))
    )
    prior_dates = {
        "week_ago": F.date_sub("sale_date", 7),
        "month_ago": F.add_months("sale_date", -1),
        "year_ago": F.add_months("sale_date", -12),
    }
    return (
        daily.groupBy("store_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("sale_date", "units"))).alias(
                "days"
            )
        )
        .select("store_id", "days", F.explode("days").alias("sale_date", "units"))
        .select(
            "store_id",
            "sale_date",
            "units",
            iso_weekday("sale_date").alias("iso_weekday"),
            (as_long(F.unix_date("sale_date")) * _DAY_MS).alias("timestamp_ms"),
            *(prior_date.alias(name) for name, prior_date in prior_dates.items()),
            *(
                F.col("days")[prior_date].alias(f"units_{name}")
                for name, prior_date in prior_dates.items()
            ),
        )
    )
