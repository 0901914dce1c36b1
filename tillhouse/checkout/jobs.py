"""Checkout job entry points that read source tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.checkout import devices, lanes, payloads, receipts
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse


def lane_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items scanned per lane from cumulative counters that reset when a till reboots."""
    return lanes.count_items_per_lane(read_table(spark, data_dir, "lane_events"))


def barcode_check_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid barcode scans per lane to identify faulty scanners."""
    return lanes.count_barcode_faults(read_table(spark, data_dir, "scans"))


def lane_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales per lane, with separate counts of unpriced scans and loyalty scans."""
    return lanes.summarise_lane_sales(read_table(spark, data_dir, "scans"))


def scan_rush_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scan volume and product health scores per half hour across all stores."""
    return lanes.summarise_time_slots(
        *read_tables(spark, data_dir, "scans", "products")
    )


def lane_device_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tills whose IP address is invalid, in an unknown network, or in another store's network."""
    return devices.audit_devices(*read_tables(spark, data_dir, "lane_events", "stores"))


def scan_payload_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed till payloads and compute lane totals from the valid ones."""
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads.split_events(warehouse, read_table(spark, data_dir, "lane_events"))
    return payloads.build_payload_report(warehouse)


def quarantined_payloads(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return events with invalid JSON, including the raw payload, for till technicians to troubleshoot."""
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads.split_events(warehouse, read_table(spark, data_dir, "lane_events"))
    return warehouse.read(payloads.QUARANTINE_TABLE)


def receipt_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse printed receipts into priced line items, with each receipt's total."""
    return receipts.parse_receipts(read_table(spark, data_dir, "drop_files"))
