"""Shelf prices maintained from the full-snapshot price files that stores send."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import as_long
from tillhouse.operators.changes import build_change_feed, compare_tables
from tillhouse.operators.joins import (
    lookup_join,
    keep_latest_version,
    keep_earliest_version,
)
from tillhouse.sources.warehouse import Warehouse

KEYS = ["store_id", "sku"]
LISTING_COLUMNS = [*KEYS, "file_version", "price_cents"]
LISTINGS_TABLE = "price_listings"
LATEST_PRICES_TABLE = "latest_shelf_prices"
TAGS_TABLE = "shelf_tags"


def deduplicate_listings(price_files: DataFrame) -> DataFrame:
    """Deduplicate listings by store, file version and SKU, keeping the highest price."""
    return price_files.groupBy("store_id", "file_version", "sku").agg(
        F.max("price_cents").alias("price_cents")
    )


def price_changes(price_files: DataFrame) -> DataFrame:
    """Build a change feed from each store's consecutive price files.

    ``log_type`` and ``is_for_update`` are derived from ``change_type`` for consumers that expect an update as a delete
    followed by the new row.
    """
    change = F.col("change_type")
    log_type = (
        F.when(change == "insert", "INSERT")
        .when(change == "update_postimage", "UPDATE")
        .otherwise("DELETE")
    )
    change_feed = build_change_feed(
        deduplicate_listings(price_files),
        ["store_id"],
        "file_version",
        "sku",
        "price_cents",
    )
    return change_feed.withColumns(
        {"log_type": log_type, "is_for_update": change == "update_preimage"}
    )


def merge_price_files(warehouse: Warehouse, price_files: DataFrame) -> None:
    """Upsert price files into the latest prices table, writing only changed rows.

    Listing history is stored in a separate table, and affected keys are recomputed from it in version order. This
    handles late-arriving files and makes the merge idempotent.
    """
    listings = deduplicate_listings(price_files)
    previous_price = F.lag("price_cents").over(
        Window.partitionBy(*KEYS).orderBy("file_version")
    )
    with warehouse.commit() as commit:
        new_listings = commit.append(
            LISTINGS_TABLE,
            listings.join(
                commit.read(LISTINGS_TABLE, listings.schema),
                listings.columns,
                "left_anti",
            ),
        )
        prices = (
            deduplicate_listings(
                commit.read(LISTINGS_TABLE).join(new_listings, KEYS, "left_semi")
            )
            .withColumn("moved", ~previous_price.eqNullSafe(F.col("price_cents")))
            .filter("moved")
            .groupBy(*KEYS)
            .agg(
                F.max_by("price_cents", "file_version").alias("price_cents"),
                F.max("file_version").alias("changed_version"),
                (F.count("*") - 1).alias("updates"),
            )
        )
        commit.merge(LATEST_PRICES_TABLE, prices, KEYS)


def read_latest_prices(warehouse: Warehouse) -> DataFrame:
    """Return the stored prices, flagging SKUs missing from the store's latest file as ``delisted``."""
    snapshot = warehouse.snapshot()
    active_keys = keep_latest_version(
        snapshot.read(LISTINGS_TABLE).drop("price_cents"), ["store_id"], "file_version"
    ).select(*KEYS)
    flagged = snapshot.read(LATEST_PRICES_TABLE).join(
        active_keys.withColumn("delisted", F.lit(False)), KEYS, "left"
    )
    return flagged.fillna({"delisted": True})


def initialize_tags(warehouse: Warehouse, price_files: DataFrame) -> None:
    """Initialize the shelf tags table from each store's earliest price file."""
    earliest_listings = deduplicate_listings(
        keep_earliest_version(
            price_files.select(*LISTING_COLUMNS), ["store_id"], "file_version"
        )
    )
    with warehouse.commit() as commit:
        commit.overwrite(
            TAGS_TABLE,
            earliest_listings.select(
                *KEYS, as_long("price_cents").alias("price_cents")
            ),
        )


def increase_tag_prices(
    warehouse: Warehouse, products: DataFrame, increase_cents: int
) -> None:
    """Add ``increase_cents`` to the tag prices of the given products in every store."""
    with warehouse.commit() as commit:
        product_tags = lookup_join(
            commit.read(TAGS_TABLE), products.select("sku"), "sku", "left_semi"
        )
        commit.replace(
            TAGS_TABLE,
            product_tags.withColumn(
                "price_cents", F.col("price_cents") + increase_cents
            ),
            KEYS,
        )


def delete_tags(warehouse: Warehouse, stores: DataFrame, products: DataFrame) -> None:
    """Delete the tags of the given products in the given stores."""
    with warehouse.commit() as commit:
        product_tags = lookup_join(
            commit.read(TAGS_TABLE), products.select("sku"), "sku", "left_semi"
        )
        commit.delete(
            TAGS_TABLE,
            lookup_join(
                product_tags, stores.select("store_id"), "store_id", "left_semi"
            ).select(*KEYS),
        )


def upsert_tags(warehouse: Warehouse, price_files: DataFrame) -> None:
    """Upsert tags from each store's latest price file. Tags missing from the file are not deleted."""
    latest_listings = deduplicate_listings(
        keep_latest_version(
            price_files.select(*LISTING_COLUMNS), ["store_id"], "file_version"
        )
    )
    with warehouse.commit() as commit:
        commit.merge(TAGS_TABLE, latest_listings.select(*KEYS, "price_cents"), KEYS)


def get_tag_changes(warehouse: Warehouse, since_version: int) -> DataFrame:
    """List the tags to add, reprint or remove for each commit after ``since_version``, which counts as step 1."""

    def diff_version(version: int) -> DataFrame:
        before, after = (
            warehouse.snapshot(v).read(TAGS_TABLE) for v in (version - 1, version)
        )
        change = F.col("change")
        return (
            compare_tables(before, after, KEYS)
            .filter(change != "same")
            .select(
                F.lit(version - since_version + 1).alias("step"),
                *KEYS,
                F.col("before.price_cents").alias("before_cents"),
                F.col("after.price_cents").alias("after_cents"),
                F.when(change == "new", "new")
                .when(change == "removed", "remove")
                .otherwise("reprint")
                .alias("action"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        map(diff_version, range(since_version + 1, warehouse.version + 1)),
    )
