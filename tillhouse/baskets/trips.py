"""Sessionize loyalty card scans into shopping trips using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sequences import event_spans, merge_spans
from tillhouse.sources.tables import distinct_scans

# Maximum gap between consecutive scans in the same trip.
GAP_MINUTES = 45
TRIP_GAP = timedelta(minutes=GAP_MINUTES)


def sessionize_trips(scans: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Group each card's scans across all stores into numbered trips. Scans exactly ``gap`` apart are in the same trip."""
    loyalty_scans = distinct_scans(
        scans.filter(F.col("loyalty_id").isNotNull()), "loyalty_id", "scanned_at"
    )
    return merge_spans(
        event_spans(loyalty_scans, ["loyalty_id"], "scanned_at", gap),
        ["loyalty_id"],
        gap,
    ).select(
        "loyalty_id",
        F.col("session_no").cast("int").alias("trip_no"),
        F.col("first").alias("first_scan"),
        F.col("last").alias("last_scan"),
        F.col("events").alias("scans"),
    )
