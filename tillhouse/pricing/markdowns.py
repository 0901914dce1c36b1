"""Markdown simulation, markdown planning and detection of temporary price cuts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    divide_down,
    divide_half_up,
    rounded_ratio,
    total,
    as_long,
)
from tillhouse.functions.times import during
from tillhouse.operators.sequences import match_rows
from tillhouse.sources.tables import distinct_shelf_days_by_series, sold_scans


def markdown_measures(markdown_pct: Column | int = 0) -> list[Column]:
    """Return aggregate expressions over product lines (``price_cents``, ``cost_cents``, ``units``) at a markdown.

    The discounted price is rounded to whole cents before aggregation, as it would be on the shelf.
    """
    discounted_price = divide_half_up(
        as_long("price_cents") * (100 - markdown_pct), 100
    )
    units, cost = F.col("units"), F.col("cost_cents")
    return [
        F.sum(units).alias("units"),
        F.sum(discounted_price * units).alias("net_cents"),
        F.sum((discounted_price - cost) * units).alias("margin_cents"),
        F.count_if(discounted_price < cost).alias("lines_below_cost"),
    ]


def simulate_markdowns(
    scans: DataFrame, products: DataFrame, week_start: date, percents: Sequence[int]
) -> DataFrame:
    """Reprice a week's sales per department at each markdown, and find the deepest with no price below cost."""
    week_scans = scans.filter(
        during(F.col("scanned_at"), week_start, week_start + timedelta(days=7))
    )
    units_by_sku = (
        sold_scans(week_scans, "sku", "qty")
        .groupBy("sku")
        .agg(F.sum("qty").alias("units"))
    )
    safe_pct = F.when(F.col("lines_below_cost") == 0, F.col("markdown_pct"))
    return (
        units_by_sku.join(products.filter(F.col("cost_cents").isNotNull()), "sku")
        .withColumn("markdown_pct", F.explode(F.lit(list(percents))))
        .groupBy("department", "markdown_pct")
        .agg(*markdown_measures(F.col("markdown_pct")))
        .withColumn(
            "deepest_safe_pct", F.max(safe_pct).over(Window.partitionBy("department"))
        )
    )


def plan_markdowns(
    shelf_days: DataFrame, run_date: date, horizon_days: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Choose an action for stock whose sell-by date is at most ``horizon_days`` after ``run_date``.

    Expired stock is pulled. Stock expected to sell out at the recent sales rate is kept. The rest is marked down by
    25%, or by 50% on its last two days. All dates derive from ``run_date``, so past runs are reproducible.
    """
    recent_days = shelf_days.filter(
        F.col("sale_date").between(run_date - timedelta(days=lookback_days), run_date)
    )
    is_run_date = F.col("sale_date") == run_date
    days_left = F.datediff("sell_by", F.lit(run_date))
    expected_units = divide_down(
        F.col("sold") * F.greatest(days_left, F.lit(0)), lookback_days
    )
    action = (
        F.when(days_left < 0, "pull")
        .when(F.col("on_hand") <= expected_units, "keep")
        .when(days_left <= 1, "50% off")
        .otherwise("25% off")
    )
    return (
        distinct_shelf_days_by_series(recent_days, "units", "on_hand", "sell_by")
        .groupBy("store_id", "sku")
        .agg(
            *(
                F.max(F.when(is_run_date, F.col(name))).alias(name)
                for name in ("sell_by", "on_hand")
            ),
            total("units", ~is_run_date).alias("sold"),
        )
        .filter(F.col("on_hand").isNotNull() & (days_left <= horizon_days))
        .withColumns(
            {
                "days_left": days_left,
                "per_day": rounded_ratio("sold", lookback_days, 14, 2),
                "expected_to_sell": expected_units,
                "action": action,
            }
        )
        .drop("sold")
    )


def find_price_dips(shelf_days: DataFrame) -> DataFrame:
    """Find periods where a shelf price fell, optionally stayed flat, then rose. Ignore drops with no later rise."""
    daily_prices = distinct_shelf_days_by_series(
        shelf_days.filter(F.col("price_cents").isNotNull()), "price_cents"
    )
    price = F.col("price_cents")
    previous_price = F.lag(price).over(
        Window.partitionBy("store_id", "sku").orderBy("sale_date")
    )
    direction = (
        F.when(price < previous_price, "D")
        .when(price > previous_price, "U")
        .otherwise("F")
    )
    days = F.col("matched.sale_date")
    prices = F.col("matched.price_cents")
    return match_rows(
        daily_prices,
        ["store_id", "sku"],
        "sale_date",
        direction,
        ".D[DF]*U+",
        ["price_cents"],
    ).select(
        "store_id",
        "sku",
        F.col("match_no").alias("dip_no"),
        days[0].alias("start_day"),
        days[1].alias("cut_day"),
        F.element_at(days, -1).alias("back_day"),
        F.size(days).alias("days"),
        prices[0].alias("before_cents"),
        F.array_min(prices).alias("promo_cents"),
        F.element_at(prices, -1).alias("back_cents"),
    )
