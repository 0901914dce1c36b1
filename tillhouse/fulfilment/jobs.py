"""Fulfilment jobs that read the retail chain's tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.fulfilment import areas, lists, orders, substitutes
from tillhouse.sources.tables import read_table, read_tables

DELIVERY_RADIUS_M = 2500


def tote_manifest_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each order's picked items at any nesting depth, with a fixed-depth count for comparison."""
    return orders.compute_manifest_totals(read_table(spark, data_dir, "web_orders"))


def voided_pick_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's picks and their total value, excluding voided trailing scans."""
    return orders.price_remaining_picks(
        *read_tables(spark, data_dir, "web_orders", "products")
    )


def delivery_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DST-aware delivery deadlines and next-day pickup times."""
    return orders.compute_order_deadlines(
        *read_tables(spark, data_dir, "web_orders", "stores")
    )


def shopping_list_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity to pick from each free-text shopping-list line."""
    return lists.parse_list_quantities(read_table(spark, data_dir, "shopper_texts"))


def delivery_radius_coverage(
    spark: SparkSession, data_dir: str, *, radius_m: int = DELIVERY_RADIUS_M
) -> DataFrame:
    """List the stores that can deliver to each home, flagging the nearest and including homes with no coverage."""
    return areas.compute_delivery_coverage(
        *read_tables(spark, data_dir, "homes", "stores"), radius_m
    )


def store_delivery_catchments(
    spark: SparkSession, data_dir: str, *, radius_m: int = DELIVERY_RADIUS_M
) -> DataFrame:
    """Count the homes each store covers, is the nearest store for, and is the only store for."""
    homes, stores = read_tables(spark, data_dir, "homes", "stores")
    return areas.summarise_store_catchments(
        areas.compute_delivery_coverage(homes, stores, radius_m), stores
    )


def flyer_zone_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the homes inside each flyer's drop zone and identify degenerate zones (lines or points)."""
    return areas.zone_homes(*read_tables(spark, data_dir, "flyers", "homes"))


def nearest_substitutes(
    spark: SparkSession, data_dir: str, *, choices: int = 2
) -> DataFrame:
    """Find the most similar in-stock products for each out-of-stock product."""
    return substitutes.find_nearest_in_stock(
        read_table(spark, data_dir, "products"), choices
    )


def substitution_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed substitute as ``accept``, ``reject`` or ``ask_customer``."""
    return substitutes.evaluate_substitutes(read_table(spark, data_dir, "products"))


def substitute_walks(
    spark: SparkSession, data_dir: str, *, max_hops: int = 3
) -> DataFrame:
    """Count the substitution chains from out-of-stock products, flagging cycles."""
    return substitutes.count_chains(read_table(spark, data_dir, "products"), max_hops)


def substitute_chain_offers(
    spark: SparkSession, data_dir: str, *, max_hops: int = 3
) -> DataFrame:
    """Find the closest in-stock product in the substitution graph for each out-of-stock product."""
    return substitutes.find_chain_offers(
        read_table(spark, data_dir, "products"), max_hops
    )
