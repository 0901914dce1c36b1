"""Pricing jobs that read the chain's tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.pricing import books, markdowns, offers, shelf
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.streaming.replay import split_by_arrival

FEED_START = date(2026, 10, 1)
RUN_DATE = date(2026, 11, 30)


def current_shelf_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous price per layer and SKU."""
    return books.get_latest_announced_prices(read_table(spark, data_dir, "price_feed"))


def price_as_of_audit(
    spark: SparkSession, data_dir: str, *, feed_start: date = FEED_START
) -> DataFrame:
    """Flag sales whose chain price was revised after the sale date."""
    return books.compare_price_revisions(
        *read_tables(spark, data_dir, "scans", "price_feed"), feed_start
    )


def sale_price_beliefs(
    spark: SparkSession, data_dir: str, *, feed_start: date = FEED_START
) -> DataFrame:
    """Return the chain price as known on each sale date, with the batches that announced and superseded it."""
    scans, price_feed = read_tables(spark, data_dir, "scans", "price_feed")
    return books.join_sales_to_price_history(
        scans, books.build_bitemporal_price_history(price_feed), feed_start
    )


def price_book_switch(
    spark: SparkSession,
    data_dir: str,
    *,
    live_path: tuple[str, ...] = ("chain",),
    promo_path: tuple[str, ...] = ("clearance", "promo", "chain"),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute the savings per basket if the promotional price book overrode the regular one."""
    scans, price_feed = read_tables(spark, data_dir, "scans", "price_feed")
    totals = books.compute_basket_totals(
        scans,
        books.get_prices_as_of(price_feed, run_date),
        {"live": live_path, "promo": promo_path},
    )
    return totals.select(
        "store_id",
        "basket_id",
        "live_cents",
        "promo_cents",
        (F.col("live_cents") - F.col("promo_cents")).alias("saving_cents"),
        F.col("live_unpriced").alias("unpriced_lines"),
    )


def _load_lines_and_offers(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    scans, price_feed, stores, flyers = read_tables(
        spark, data_dir, "scans", "price_feed", "stores", "flyers"
    )
    flyer_offers = offers.distinct_offers(flyers)
    return (
        offers.priced_lines(
            scans, books.get_prices_as_of(price_feed, run_date), stores, flyer_offers
        ),
        flyer_offers,
    )


def basket_promo_pricing(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute gross sales, discounts and net sales per store using layered prices and flyer offers."""
    lines, _ = _load_lines_and_offers(spark, data_dir, run_date)
    return offers.compute_store_totals(lines)


def flyer_offer_hits(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each distinct offer's flyer listings and the line items for which it gave the best discount."""
    return offers.count_offer_hits(*_load_lines_and_offers(spark, data_dir, run_date))


def flyer_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flyer offers before and after deduplication."""
    return offers.count_offers(
        offers.distinct_offers(read_table(spark, data_dir, "flyers"))
    )


def weekly_ad_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertised offers that qualify as deals, with their per-kilogram and after-tax prices."""
    return offers.filter_qualifying_deals(
        *read_tables(spark, data_dir, "flyers", "products")
    )


def markdown_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date = date(2026, 11, 23),
    percents: tuple[int, ...] = (0, 10, 20, 30),
) -> DataFrame:
    """Simulate a week's sales and margin per department and markdown, and find the deepest with no price below cost."""
    return markdowns.simulate_markdowns(
        *read_tables(spark, data_dir, "scans", "products"), week_start, percents
    )


def markdown_plan(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Decide whether to pull, keep or mark down stock near its sell-by date, per store and SKU."""
    return markdowns.plan_markdowns(read_table(spark, data_dir, "shelf_days"), run_date)


def temporary_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a shelf price dropped and then rose again."""
    return markdowns.find_price_dips(read_table(spark, data_dir, "shelf_days"))


def shelf_price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between each store's consecutive price files."""
    return shelf.price_changes(read_table(spark, data_dir, "price_files"))


def shelf_price_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = 2,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert the price files in load order and return the latest shelf prices."""
    warehouse = open_warehouse(spark, warehouse_dir)
    for batch in split_by_arrival(
        read_table(spark, data_dir, "price_files"), "loaded_at", waves
    ):
        shelf.merge_price_files(warehouse, batch)
    return shelf.read_latest_prices(warehouse)


def shelf_tag_reprints(
    spark: SparkSession,
    data_dir: str,
    *,
    raised_department: str = "dairy",
    raise_cents: int = 20,
    cleared_region: str = "north",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List the tags to reprint, add or remove after a price increase, a regional delete and a latest-price upsert."""
    price_files, products, stores = read_tables(
        spark, data_dir, "price_files", "products", "stores"
    )
    warehouse = open_warehouse(spark, warehouse_dir)
    shelf.initialize_tags(warehouse, price_files)
    initial_version = warehouse.version
    shelf.increase_tag_prices(
        warehouse,
        products.filter(F.col("department") == raised_department),
        raise_cents,
    )
    shelf.delete_tags(
        warehouse,
        stores.filter(F.col("region") == cleared_region),
        products.filter(~F.col("in_stock")),
    )
    shelf.upsert_tags(warehouse, price_files)
    return shelf.get_tag_changes(warehouse, initial_version)
