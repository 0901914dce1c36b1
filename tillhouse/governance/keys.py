"""Uniqueness and referential integrity checks for the join keys used in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents, total
from tillhouse.operators.joins import (
    lookup_join,
    keep_latest_version,
    with_group_aggregates,
)
from tillhouse.operators.relationships import (
    Cardinality,
    Dataset,
    Relationship,
    audit_relationships,
    find_key_violations,
)
from tillhouse.plans.partitions import (
    PARTITION_ID_COL,
    repartition_by_keys,
    compute_partition_count,
)
from tillhouse.sources.tables import distinct_shelf_days, sold_scans

_SHELF_KEYS = ("store_id", "sku")


def _product_barcodes(products: DataFrame) -> DataFrame:
    return products.select("sku", "barcode").dropna()


def barcode_usage(products: DataFrame, scans: DataFrame) -> DataFrame:
    """Aggregate catalog listings and sold scans by barcode. Scans without a barcode are grouped under null."""
    catalog_stats = (
        _product_barcodes(products)
        .groupBy("barcode")
        .agg(
            F.count("*").alias("listings"),
            F.min("sku").alias("first_sku"),
            F.max("sku").alias("last_sku"),
        )
    )
    scan_stats = (
        sold_scans(scans, "barcode", "qty", "unit_cents")
        .groupBy("barcode")
        .agg(F.count("*").alias("scans"), F.sum(line_cents()).alias("true_cents"))
    )
    usage = catalog_stats.join(scan_stats, "barcode", "full").fillna(0)
    return usage.withColumn("joined_rows", F.col("scans") * F.col("listings"))


def find_invalid_barcodes(usage: DataFrame) -> DataFrame:
    """Return duplicate and orphan barcodes, with the sales that join fan-out would overcount."""
    listings = F.col("listings")
    return usage.filter(F.col("barcode").isNotNull() & (listings != 1)).select(
        "barcode",
        F.when(listings > 1, "duplicate").otherwise("orphan").alias("problem"),
        *usage.columns[1:],
        (F.col("true_cents") * F.greatest(listings - 1, F.lit(0))).alias(
            "overcount_cents"
        ),
    )


def barcode_join_totals(usage: DataFrame) -> DataFrame:
    """Compare actual sales with the totals that an inner join to the catalog on barcode would report."""
    return usage.agg(
        *(total(name).alias(name) for name in ("scans", "true_cents", "joined_rows")),
        total(F.col("true_cents") * F.col("listings")).alias("joined_cents"),
    )


def find_orphan_scans(products: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the sold scans whose barcode is not in the catalog."""
    sales = sold_scans(scans.dropna(subset="barcode"), "barcode")
    return lookup_join(
        sales, products.select("barcode").distinct(), "barcode", "left_anti"
    )


def find_duplicate_barcode_products(products: DataFrame) -> DataFrame:
    """Return products that a unique constraint on barcode would reject, with the lowest SKU as ``kept_sku``."""
    barcodes = with_group_aggregates(
        _product_barcodes(products), ["barcode"], F.min("sku").alias("kept_sku")
    )
    return barcodes.filter(F.col("sku") != F.col("kept_sku"))


def _sales_dataset(scans: DataFrame, *join_keys: str) -> Dataset:
    num_partitions = compute_partition_count(scans)
    sales = sold_scans(
        repartition_by_keys(scans, num_partitions, "scan_id"),
        PARTITION_ID_COL,
        "qty",
        "unit_cents",
        *join_keys,
    )
    return Dataset(sales, line_cents(), num_partitions)


def _shelf_dataset(shelf_days: DataFrame) -> Dataset:
    num_partitions = compute_partition_count(shelf_days)
    deduped = distinct_shelf_days(
        repartition_by_keys(shelf_days, num_partitions, *_SHELF_KEYS),
        PARTITION_ID_COL,
        "units",
        "price_cents",
    )
    return Dataset(deduped, line_cents("units", "price_cents"), num_partitions)


def _price_dataset(price_files: DataFrame) -> Dataset:
    """Build the latest-price dataset. Version selection shuffles by store, so the result is repartitioned again."""
    num_partitions = compute_partition_count(price_files)
    prices = repartition_by_keys(
        price_files.select(*_SHELF_KEYS, "price_cents", "file_version"),
        num_partitions,
        *_SHELF_KEYS,
    )
    latest_prices = keep_latest_version(prices, ["store_id"], "file_version")
    return Dataset(
        repartition_by_keys(latest_prices, num_partitions, *_SHELF_KEYS),
        portions=num_partitions,
    )


def scan_relationships(
    scans: DataFrame, products: DataFrame, stores: DataFrame, homes: DataFrame
) -> list[Relationship]:
    """Define the many-to-one relationships that scan reports rely on, each named after its join key."""
    product_dim, store_dim, home_dim = (
        Dataset(df, portions=compute_partition_count(df))
        for df in (products, stores, homes)
    )
    targets = {
        "barcode": product_dim,
        "sku": product_dim,
        "store_id": store_dim,
        "loyalty_id": home_dim,
    }
    sales = _sales_dataset(scans, *targets)
    return [Relationship(key, sales, target, [key]) for key, target in targets.items()]


def feed_relationships(
    scans: DataFrame, shelf_days: DataFrame, price_files: DataFrame
) -> list[Relationship]:
    """Define the expected relationships between sales, shelf reports and each store's latest price file."""
    sales = _sales_dataset(
        scans.withColumn("sale_date", F.to_date("scanned_at")),
        *_SHELF_KEYS,
        "sale_date",
    )
    shelves = _shelf_dataset(shelf_days)
    prices = _price_dataset(price_files)
    return [
        Relationship(
            "sales_prices", sales, prices, _SHELF_KEYS, Cardinality.MANY_TO_ONE
        ),
        Relationship(
            "prices_shelves", prices, shelves, _SHELF_KEYS, Cardinality.ONE_TO_MANY
        ),
        Relationship(
            "sales_shelves", sales, shelves, _SHELF_KEYS, Cardinality.MANY_TO_MANY
        ),
        Relationship(
            "shelves_sales",
            shelves,
            sales,
            [*_SHELF_KEYS, "sale_date"],
            Cardinality.ONE_TO_ONE,
        ),
    ]


def audit_joins(relationships: list[Relationship]) -> DataFrame:
    """Validate each relationship and report the amount in cents that its join would drop or overcount."""
    column_mapping = {
        "dropped_value": "dropped_cents",
        "overcounted_value": "overcount_cents",
    }
    return audit_relationships(relationships).withColumnsRenamed(column_mapping)


def find_join_key_violations(relationships: list[Relationship]) -> DataFrame:
    """Return the duplicate and orphan keys behind :func:`audit_joins`, with row counts and source amounts in cents."""
    return find_key_violations(relationships).withColumnRenamed("value", "cents")
