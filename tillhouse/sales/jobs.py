"""Sales jobs that read their input tables from a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import start_of_day
from tillhouse.plans.scratch import materialize
from tillhouse.sales import calendar, products, rollup, stores
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse

FISCAL_START = date(2025, 9, 29)

log = logging.getLogger(__name__)


def store_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    store_pattern: str = "%",
    start_date: date = date(2026, 11, 2),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute daily sales for matching stores from ``start_date``, overwriting the output table on each run."""
    sales = stores.daily_sales(
        read_table(spark, data_dir, "scans"), store_pattern, start_date
    )
    with open_warehouse(spark, warehouse_dir).commit() as commit:
        return commit.overwrite(stores.DAILY_SALES_TABLE, sales)


def store_department_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by store and department for the financial close."""
    return stores.compute_department_revenue(
        *read_tables(spark, data_dir, "scans", "products")
    )


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's average daily revenue, basket value and shelf price."""
    return stores.compute_store_kpis(*read_tables(spark, data_dir, "scans", "products"))


def sales_key_drivers(
    spark: SparkSession, data_dir: str, *, week_start: date = date(2026, 11, 23)
) -> DataFrame:
    """Identify the stores, categories and channels driving the week-over-week change in units."""
    return stores.compare_weeks_by_segment(
        *read_tables(spark, data_dir, "scans", "products"), week_start
    )


def store_day_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    built_on: date = date(2026, 11, 24),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the store-day rollup with new scans and return it with each row's change status.

    If the rollup doesn't exist yet, it is first initialized from the scans loaded before ``built_on``.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    scans = read_table(spark, data_dir, "scans")
    if rollup.ROLLUP_TABLE not in warehouse.snapshot():
        rollup.append_scans(
            warehouse, scans.filter(F.col("loaded_at") < start_of_day(built_on))
        )
        rollup.refresh(warehouse)
    rollup.append_missing_scans(warehouse, scans)
    return rollup.refresh(warehouse)


def aisle_top_sellers(
    spark: SparkSession, data_dir: str, *, top_k: int = 2
) -> DataFrame:
    """Return the top-selling products in each aisle, including ties."""
    return products.get_top_sellers(
        *read_tables(spark, data_dir, "scans", "products"), top_k
    )


def flattened_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize sold scans and their products into one table, for tools that don't support joins."""
    return products.denormalize_scans(
        *read_tables(spark, data_dir, "scans", "products")
    )


def aisle_facing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and shelf facings per aisle, counting each product's facings once."""
    return products.compute_aisle_facings(flattened_scans(spark, data_dir))


def flyer_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units and households per advertised brand without double-counting products or flyers."""
    return products.compute_brand_reach(
        *read_tables(spark, data_dir, "flyers", "products")
    )


def sku_rollup_checksum(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write scan lines sorted by SKU and return the top five sellers with a checksum of the full rollup."""
    lines = products.write_sorted_lines(
        open_warehouse(spark, warehouse_dir), read_table(spark, data_dir, "scans")
    )
    return products.get_top_sellers_with_checksum(lines)


def sku_rollup_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and an order-independent fingerprint of the per-SKU rollup, for comparing runs or copies."""
    return products.compute_rollup_fingerprint(read_table(spark, data_dir, "scans"))


def rolling_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date units per store and chain-wide, flagging spikes."""
    return calendar.compute_daily_measures(read_table(spark, data_dir, "shelf_days"))


def fiscal_week_gaps(
    spark: SparkSession, data_dir: str, *, first_monday: date = FISCAL_START
) -> DataFrame:
    """List the fiscal weeks missing from each store's data."""
    return calendar.check_week_coverage(
        calendar.get_reported_weeks(
            read_table(spark, data_dir, "shelf_days"), first_monday
        )
    )


def fiscal_week_sales(
    spark: SparkSession, data_dir: str, *, first_monday: date = FISCAL_START
) -> DataFrame:
    """Compute units per fiscal week with lookback windows that span years, and warn if weeks are missing."""
    weekly = materialize(
        calendar.compute_weekly_measures(
            read_table(spark, data_dir, "shelf_days"), first_monday
        ),
        "weeks",
    )
    if (
        incomplete_count := calendar.check_week_coverage(weekly)
        .filter(~F.col("unbroken"))
        .count()
    ):
        log.warning(
            "%d series skip a fiscal week; the job fiscal_week_gaps lists the weeks",
            incomplete_count,
        )
    return weekly


def shifted_date_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store-day's units with those one week, one month and one year earlier."""
    return calendar.compare_prior_periods(read_table(spark, data_dir, "shelf_days"))
