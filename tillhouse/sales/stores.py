"""Sales metrics by store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents, to_scaled_decimal, total
from tillhouse.functions.text import matches_wildcard
from tillhouse.functions.times import during, is_weekend, start_of_day
from tillhouse.operators.contribution import explain_change
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import sold_scans

DAILY_SALES_TABLE = "daily_sales"


def daily_sales(scans: DataFrame, store_pattern: str, start_date: date) -> DataFrame:
    """Aggregate daily sales from ``start_date`` for stores matching ``store_pattern``, where ``%`` is a wildcard.

    Both parameters are passed to the query plan as literals and are never interpolated into SQL.
    """
    for name, value in {
        "store_pattern": store_pattern,
        "start_date": start_date,
    }.items():
        if not value:
            raise ValueError(f"the parameter {name} has no value")
    filtered_scans = scans.filter(
        matches_wildcard(F.col("store_id"), store_pattern)
        & (F.col("scanned_at") >= start_of_day(start_date))
    )
    return (
        sold_scans(filtered_scans, "store_id", "scanned_at", "qty", "unit_cents")
        .groupBy("store_id", F.to_date("scanned_at").alias("scan_date"))
        .agg(
            F.count("*").alias("scan_lines"),
            F.sum("qty").alias("units"),
            F.sum(line_cents()).alias("sales_cents"),
        )
    )


def compute_department_revenue(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue in dollars by store and department. Unmatched products are grouped under a null department."""
    sku_sales = (
        sold_scans(scans, "store_id", "sku", "qty", "unit_cents")
        .groupBy("store_id", "sku")
        .agg(
            F.count("*").alias("lines"),
            F.sum("qty").alias("units"),
            F.sum(line_cents()).alias("cents"),
        )
    )
    return (
        lookup_join(sku_sales, products.select("sku", "department"), "sku")
        .groupBy("store_id", "department")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            to_scaled_decimal(F.sum("cents"), 20).alias("net_sales"),
        )
    )


def compute_store_kpis(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each store's per-day, per-basket and per-product averages, valuing sales at shelf prices.

    Each average needs totals at its own grain first; a single grouping sets aggregation produces all three.
    """
    sales = sold_scans(scans, "store_id", "basket_id", "scanned_at", "sku", "qty")
    lines = lookup_join(sales, products.select("sku", "price_cents"), "sku", "inner")
    grains = ("day", "basket_id", "sku")
    totals = (
        lines.withColumn("day", F.to_date("scanned_at"))
        .groupingSets([["store_id", grain] for grain in grains], "store_id", *grains)
        .agg(
            F.sum(line_cents(price="price_cents")).alias("cents"),
            F.sum("qty").alias("items"),
            F.count("*").alias("lines"),
            F.max("price_cents").alias("price"),
        )
    )
    is_day_grain, is_basket_grain, is_sku_grain = (
        F.col(grain).isNotNull() for grain in grains
    )
    cents, price = F.col("cents"), F.col("price")
    return totals.groupBy("store_id").agg(
        total(cents, is_day_grain).alias("revenue"),
        F.avg(F.when(is_day_grain, cents)).alias("avg_daily_revenue"),
        F.max(F.when(is_day_grain, cents)).alias("best_day_revenue"),
        F.avg(F.when(is_weekend("day"), cents)).alias("avg_weekend_day_revenue"),
        F.avg(F.when(is_basket_grain, cents)).alias("avg_basket_value"),
        F.avg(F.when(is_basket_grain, F.col("items"))).alias("avg_items_per_basket"),
        F.avg(F.when(is_sku_grain, price)).alias("avg_shelf_price"),
        (
            total(price * F.col("lines"), is_sku_grain) / total("lines", is_sku_grain)
        ).alias("naive_avg_shelf_price"),
    )


def compare_weeks_by_segment(
    scans: DataFrame, products: DataFrame, week_start: date
) -> DataFrame:
    """Break down the week-over-week change in units by every combination of store, category and channel."""
    one_week = timedelta(days=7)
    two_week_scans = scans.filter(
        during(F.col("scanned_at"), week_start - one_week, week_start + one_week)
    )
    is_current_week = F.col("scanned_at") >= start_of_day(week_start)
    sku_sales = (
        sold_scans(two_week_scans, "store_id", "sku", "channel", "scanned_at", "qty")
        .groupBy("store_id", "sku", "channel")
        .agg(
            total("qty", is_current_week).alias("metric_interest"),
            total("qty", ~is_current_week).alias("metric_reference"),
        )
    )
    facts = lookup_join(sku_sales, products.select("sku", "category"), "sku")
    return explain_change(
        facts,
        ["store_id", "category", "channel"],
        "metric_interest",
        "metric_reference",
    )
