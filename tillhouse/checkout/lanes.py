"""Scan volume, sales and barcode error metrics for checkout lanes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.named import BARCODE_STATUS
from tillhouse.functions.numbers import rounded_ratio, total, as_long
from tillhouse.functions.times import slot_start
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import counter_totals
from tillhouse.sources.tables import distinct_scans, sold_scans

# Stores open at a quarter past, so slots start at 15 and 45 minutes past the hour.
SLOT_LENGTH = timedelta(minutes=30)
SLOT_OFFSET = timedelta(minutes=15)
# Minimum health score for a product to count as healthy.
HEALTHY_SCORE = 70
BARCODE_FAULTS = ("bad_check_digit", "bad_length", "not_numeric")


def count_items_per_lane(lane_events: DataFrame) -> DataFrame:
    """Compute items scanned per lane from cumulative counters. A decrease is treated as a reboot and contributes zero.

    ``naive_max_minus_min`` is the total without accounting for counter resets, for comparison.
    """
    readings = lane_events.select(
        "store_id", "lane", "read_at", "event_id", "scan_counter"
    ).distinct()
    return counter_totals(
        readings, ["store_id", "lane"], ["read_at", "event_id"], "scan_counter"
    ).select(
        "store_id",
        "lane",
        "readings",
        "resets",
        F.col("total_increase").alias("items_scanned"),
        F.col("peak_increase").alias("peak_items"),
        (F.col("highest") - F.col("lowest")).alias("naive_max_minus_min"),
    )


def count_barcode_faults(scans: DataFrame) -> DataFrame:
    """Count each lane's scans by barcode validation status, including voided scans, to identify faulty scanners."""
    status = F.col("status")
    return (
        distinct_scans(scans, "store_id", "lane", "barcode")
        .groupBy("store_id", "lane", "barcode")
        .count()
        .withColumn("status", BARCODE_STATUS.call(scans.sparkSession, "barcode"))
        .groupBy("store_id", "lane")
        .agg(
            F.sum("count").alias("scans"),
            *(
                total("count", status == name).alias(name)
                for name in ("valid", *BARCODE_FAULTS)
            ),
            F.count_if(status.isin(*BARCODE_FAULTS)).alias("distinct_bad_codes"),
        )
    )


def summarise_lane_sales(scans: DataFrame) -> DataFrame:
    """Summarise each lane's sales. Null prices and loyalty IDs are treated as missing, never as zero."""
    return (
        sold_scans(scans, "store_id", "lane", "sku", "qty", "unit_cents", "loyalty_id")
        .groupBy("store_id", "lane")
        .agg(
            F.count("*").alias("scans"),
            F.sum("qty").alias("units"),
            F.sum(as_long("qty") * F.col("unit_cents")).alias("revenue_cents"),
            F.count_if(F.col("unit_cents").isNull()).alias("unpriced_scans"),
            F.count("loyalty_id").alias("loyalty_scans"),
            F.count_distinct("sku").alias("distinct_skus"),
        )
    )


def summarise_time_slots(
    scans: DataFrame,
    products: DataFrame,
    length: timedelta = SLOT_LENGTH,
    offset: timedelta = SLOT_OFFSET,
) -> DataFrame:
    """Count scans per time slot across all stores, with the mean health score and percentage of healthy products."""
    slot = slot_start(F.col("scanned_at"), length, offset).alias("slot_start")
    scan_counts = (
        distinct_scans(scans, "scanned_at", "sku")
        .groupBy(slot, "sku")
        .agg(F.count("*").alias("scans"))
    )
    score = F.col("health_score")
    count = F.col("scans")
    return (
        lookup_join(scan_counts, products.select("sku", "health_score"), "sku")
        .groupBy("slot_start")
        .agg(
            F.sum(count).alias("scans"),
            rounded_ratio(
                F.sum(score * count), total(count, score.isNotNull()), 12, 1
            ).alias("avg_health_score"),
            rounded_ratio(
                100 * total(count, score >= HEALTHY_SCORE), F.sum(count), 4, 1
            ).alias("pct_healthy"),
        )
    )
