"""Governance jobs that run on a directory of the retail chain's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.governance import access, copies, keys, labels, operations, personal_data
from tillhouse.sources.landing import filter_files
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse


def barcode_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report barcodes that are duplicated in or missing from the catalog, and their impact on joined sales."""
    return keys.find_invalid_barcodes(
        keys.barcode_usage(*read_tables(spark, data_dir, "products", "scans"))
    )


def barcode_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sales with the totals that a join on barcode would report."""
    return keys.barcode_join_totals(
        keys.barcode_usage(*read_tables(spark, data_dir, "products", "scans"))
    )


def orphan_barcode_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scans whose barcode is not in the catalog."""
    return keys.find_orphan_scans(*read_tables(spark, data_dir, "products", "scans"))


def duplicate_barcode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products that a unique constraint on barcode would reject."""
    return keys.find_duplicate_barcode_products(read_table(spark, data_dir, "products"))


def join_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that scans join many-to-one to products, stores and homes, and report the impact in cents."""
    relationships = keys.scan_relationships(
        *read_tables(spark, data_dir, "scans", "products", "stores", "homes")
    )
    return (
        keys.audit_joins(relationships)
        .drop("source_duplicates")
        .withColumnRenamed("target_duplicates", "duplicate_keys")
    )


def broken_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and orphan keys in the joins from scans to products, stores and homes."""
    relationships = keys.scan_relationships(
        *read_tables(spark, data_dir, "scans", "products", "stores", "homes")
    )
    return keys.find_join_key_violations(relationships).withColumnRenamed(
        "source_rows", "scans"
    )


def feed_relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared store and SKU joins between sales, shelf reports and price files, with the impact in cents."""
    feeds = read_tables(spark, data_dir, "scans", "shelf_days", "price_files")
    return keys.audit_joins(keys.feed_relationships(*feeds))


def broken_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and orphan keys that break the joins between sales, shelf reports and price files."""
    feeds = read_tables(spark, data_dir, "scans", "shelf_days", "price_files")
    return keys.find_join_key_violations(keys.feed_relationships(*feeds))


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    scan_minutes: int = 15,
    delivery_minutes: int = 120,
    price_minutes: int = 30
) -> DataFrame:
    """Count late rows per store in the scan, delivery and price feeds, each against its own freshness threshold."""
    scans, files, price_files = read_tables(
        spark, data_dir, "scans", "drop_files", "price_files"
    )
    return (
        operations.check_freshness(scans, "scans", "scanned_at", scan_minutes)
        .unionByName(
            operations.check_freshness(
                filter_files(files, "asn"), "deliveries", "sent_at", delivery_minutes
            )
        )
        .unionByName(
            operations.check_freshness(
                price_files, "price_tags", "sent_at", price_minutes
            )
        )
    )


def job_run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2026, 11, 1),
    name_pattern: str = "store%"
) -> DataFrame:
    """Report outcomes and durations of scheduled jobs by name, from their definition and run logs."""
    return operations.build_run_report(
        read_table(spark, data_dir, "drop_files"), since, name_pattern
    )


def query_tag_attribution(
    spark: SparkSession, data_dir: str, *, feature: str = "close"
) -> DataFrame:
    """Attribute report statements and their output rows to stores by query tag, and count tag limit violations."""
    return operations.attribute_statements(
        read_table(spark, data_dir, "drop_files"), feature
    )


def personal_data_scan_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the potential PII columns in the landing folder that each scan policy version covers or misses."""
    return personal_data.summarize_scan_coverage(
        read_table(spark, data_dir, "drop_files")
    )


def unscanned_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and potential PII columns that each scan policy version misses."""
    return personal_data.find_unscanned_columns(
        read_table(spark, data_dir, "drop_files")
    )


def store_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each store's free-text attributes into valid storage labels."""
    return labels.build_store_labels(read_table(spark, data_dir, "stores"))


def store_label_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stores, cost centers and retention days by normalized owner label."""
    return labels.summarize_by_owner(store_label_cleanup(spark, data_dir))


def price_book_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    copy_dir: str | None = None
) -> DataFrame:
    """Write the price book, copy it to a second location, and compare the two by fingerprint."""
    source = open_warehouse(spark, warehouse_dir)
    target = open_warehouse(spark, copy_dir)
    copies.write_price_book(source, read_table(spark, data_dir, "products"))
    copies.copy_price_book(source, target)
    return copies.compare_price_books(source, target)


def store_scoped_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: str | None = None,
    role: str | None = None
) -> DataFrame:
    """Return the price view for the given store and role, or for every store and role if neither is given."""
    price_files, stores = read_tables(spark, data_dir, "price_files", "stores")
    if store_id is not None or role is not None:
        return access.price_view(price_files, store_id, role)
    requests = stores.select(
        "store_id", F.explode(F.lit(list(access.ROLES))).alias("role")
    )
    return access.serve_price_requests(price_files, requests)


def price_policy_audit(
    spark: SparkSession, data_dir: str, *, policy_file: str | None = None
) -> DataFrame:
    """Count the price rows matched by each access policy or by none, and flag policies that match no rows."""
    prices = access.regional_prices(
        *read_tables(spark, data_dir, "price_files", "stores")
    )
    return access.audit_policies(prices, access.read_policies(spark, policy_file))


def uncovered_price_rows(
    spark: SparkSession, data_dir: str, *, policy_file: str | None = None
) -> DataFrame:
    """List the price rows that match no access policy."""
    prices = access.regional_prices(
        *read_tables(spark, data_dir, "price_files", "stores")
    )
    return access.find_uncovered_rows(prices, access.read_policies(spark, policy_file))
