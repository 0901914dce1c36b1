"""Basket jobs that read the chain's tables from a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import audiences, contents, reach, trips, values
from tillhouse.fulfilment.areas import filter_leafleted_homes
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse


def basket_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact basket value quartiles per store and count the baskets in the coupon and bulk bands."""
    return values.compute_value_bands(read_table(spark, data_dir, "scans"))


def basket_quantile_sketches(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate weekly basket value percentiles per store and chain-wide by merging stored daily sketches."""
    daily_sketches = values.write_daily_sketches(
        open_warehouse(spark, warehouse_dir), read_table(spark, data_dir, "scans")
    )
    return values.estimate_weekly_percentiles(daily_sketches)


def delivery_threshold_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: tuple[int, ...] = (3500, 5000, 7500),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate the share of baskets that would qualify for free delivery at each threshold from stored daily sketches."""
    daily_sketches = values.write_daily_sketches(
        open_warehouse(spark, warehouse_dir), read_table(spark, data_dir, "scans")
    )
    return values.estimate_weekly_shares_above(daily_sketches, thresholds)


def coupon_reach_sketches(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the buyers and spend that the coupon e-mail reached or missed, per store and chain-wide."""
    scans, homes = read_tables(spark, data_dir, "scans", "homes")
    mailed_cards = reach.get_mailed_cards(homes)
    return reach.build_reach_report(
        reach.write_reach_summaries(
            open_warehouse(spark, warehouse_dir), scans, mailed_cards
        ),
        mailed_cards,
    )


def mailing_overlap_sketches(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each store's buyer overlap with the mailing list from stored sketches, without joining on loyalty ID."""
    scans, homes = read_tables(spark, data_dir, "scans", "homes")
    sketches = reach.write_buyer_sketches(open_warehouse(spark, warehouse_dir), scans)
    return reach.estimate_audience_overlap(sketches, homes.filter("emailed"))


def audience_spend_sketches(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate buyers and spend for registered, e-mailed and leafleted homes from precomputed summaries."""
    scans, homes, flyers = read_tables(spark, data_dir, "scans", "homes", "flyers")
    summaries = audiences.write_spend_summaries(
        open_warehouse(spark, warehouse_dir), scans
    )
    homes_by_audience = {
        "registered": homes,
        "emailed": homes.filter("emailed"),
        "leafleted": filter_leafleted_homes(flyers, homes),
    }
    return audiences.estimate_audience_spend(summaries, homes_by_audience)


def shopping_trips(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = trips.GAP_MINUTES
) -> DataFrame:
    """Sessionize each loyalty card's scans into trips; inactivity longer than the gap starts a new trip."""
    return trips.sessionize_trips(
        read_table(spark, data_dir, "scans"), timedelta(minutes=gap_minutes)
    )


def basket_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report baskets, items and revenue by store, by category and by basket size, pricing line items once."""
    return contents.build_revenue_reports(
        *read_tables(spark, data_dir, "scans", "products")
    )


def basket_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the allergens in each basket and each aisle."""
    return contents.allergen_rollup(*read_tables(spark, data_dir, "scans", "products"))
