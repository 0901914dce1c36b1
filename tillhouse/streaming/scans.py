"""Incrementally maintain half-hourly sales totals and shopping trips from the stream of scans.

Both tables are partitioned by day, so a micro-batch reads and rewrites only the partitions that its scans can affect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.baskets.trips import TRIP_GAP
from tillhouse.checkout.lanes import SLOT_LENGTH, SLOT_OFFSET
from tillhouse.functions.numbers import line_cents, as_long
from tillhouse.functions.times import slot_start
from tillhouse.operators.changes import SIGN, net_rows, signed_changes
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import event_spans, merge_spans
from tillhouse.plans.partitions import collect_partition_values
from tillhouse.plans.scratch import staged
from tillhouse.sources.warehouse import Commit
from tillhouse.streaming.sink import Flow

SEEN_SCANS_TABLE = "seen_scans"
SLOTS_TABLE = "scan_slots"
SLOTS_SCHEMA = "store_id string, slot_start timestamp_ntz, scans bigint, units bigint, revenue_cents bigint"
TRIPS_TABLE = "shopping_trips"
TRIPS_SCHEMA = (
    "loyalty_id bigint, first_scan timestamp_ntz, last_scan timestamp_ntz, scans bigint"
)
_ID_BUCKET_BITS = 9


def _deduplicate_and_record_scans(
    commit: Commit, batch: DataFrame, days: set[date], *columns: str
) -> DataFrame:
    """Record and return previously unseen scans. State from batches that ended before ``days`` is not read.

    Scans are grouped into buckets of up to 512 consecutive IDs, so a single shuffle both deduplicates the batch and
    joins it to the recorded IDs.
    """
    distinct_scans = F.collect_set(F.struct("scan_id", "scanned_at", *columns)).alias(
        "scans"
    )
    buckets = batch.groupBy(
        F.shiftright("scan_id", _ID_BUCKET_BITS).alias("id_run")
    ).agg(distinct_scans)
    if SEEN_SCANS_TABLE in commit:
        recent_state = commit.read(
            SEEN_SCANS_TABLE,
            partitions=lambda last_day: date.fromisoformat(last_day) >= min(days),
        )
        seen_ids = recent_state.groupBy("id_run").agg(
            F.flatten(F.collect_list("scans.scan_id")).alias("seen")
        )
        new_scans = F.filter(
            "scans",
            lambda scan: ~F.array_contains("seen", scan["scan_id"]).eqNullSafe(True),
        )
        buckets = buckets.join(seen_ids, "id_run", "left").select(
            "id_run", new_scans.alias("scans")
        )
    new_state = buckets.withColumn("last_day", F.lit(max(days)))
    commit.create(SEEN_SCANS_TABLE, new_state.schema, partition_by="last_day")
    return commit.append(SEEN_SCANS_TABLE, new_state).select(F.inline("scans"))


def update_slots(commit: Commit, batch: DataFrame) -> None:
    """Add the batch's new, non-voided scans to each store's half-hour slot totals, no matter how late they arrive."""
    commit.create(SLOTS_TABLE, SLOTS_SCHEMA, partition_by="date(slot_start)")
    sales = batch.filter(~F.col("voided"))
    slot = slot_start(F.col("scanned_at"), SLOT_LENGTH, SLOT_OFFSET)
    days = collect_partition_values(sales, F.to_date(slot))
    if not days:
        return
    increments = _deduplicate_and_record_scans(
        commit, sales, days, "store_id", "qty", "unit_cents"
    ).select(
        "store_id",
        slot.alias("slot_start"),
        as_long(1).alias("scans"),
        as_long("qty").alias("units"),
        line_cents().alias("revenue_cents"),
    )
    stored_totals = commit.take(
        SLOTS_TABLE, lambda day: date.fromisoformat(day) in days
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("scans", "units", "revenue_cents")
    ]
    commit.append(
        SLOTS_TABLE,
        stored_totals.unionByName(increments)
        .groupBy("store_id", "slot_start")
        .agg(*sum_exprs),
    )


def update_trips(commit: Commit, batch: DataFrame) -> None:
    """Merge the batch's new loyalty card scans into the stored trips. A late scan may extend one trip or merge two.

    Only trips for the batch's loyalty IDs are merged. New trips are appended, and a day's partition is rewritten only
    if one of its existing trips has changed.
    """
    commit.create(TRIPS_TABLE, TRIPS_SCHEMA, partition_by="date(last_scan)")
    keys = ["loyalty_id"]
    loyalty_scans = batch.dropna(subset=keys)
    days = collect_partition_values(
        loyalty_scans, F.to_date(F.col("scanned_at") - F.lit(TRIP_GAP))
    )
    if not days:
        return
    new_spans = event_spans(
        _deduplicate_and_record_scans(commit, loyalty_scans, days, *keys),
        keys,
        "scanned_at",
        TRIP_GAP,
    )
    recent_trips = commit.read(
        TRIPS_TABLE, partitions=lambda day: date.fromisoformat(day) >= min(days)
    )
    matched_trips = lookup_join(
        recent_trips, loyalty_scans.select(*keys).distinct(), keys, "left_semi"
    )
    merged_trips = (
        merge_spans(new_spans.union(matched_trips), keys, TRIP_GAP)
        .drop("session_no")
        .toDF(*matched_trips.columns)
    )
    with staged(signed_changes(matched_trips, merged_trips), "trip-changes") as changes:
        stale_days = collect_partition_values(
            changes.filter(F.col(SIGN) < 0), F.to_date("last_scan")
        )
        trips_to_rewrite = commit.take(
            TRIPS_TABLE, lambda day: date.fromisoformat(day) in stale_days
        )
        commit.append(
            TRIPS_TABLE,
            net_rows(trips_to_rewrite.withColumn(SIGN, F.lit(1)).unionByName(changes)),
        )


SLOT_FLOW = Flow(
    source="scans",
    arrival="loaded_at",
    columns=("scan_id", "store_id", "scanned_at", "qty", "unit_cents", "voided"),
    update=update_slots,
    result=lambda tables: tables.read(SLOTS_TABLE, SLOTS_SCHEMA),
)
TRIP_FLOW = Flow(
    source="scans",
    arrival="loaded_at",
    columns=("scan_id", "loyalty_id", "scanned_at"),
    update=update_trips,
    result=lambda tables: tables.read(TRIPS_TABLE, TRIPS_SCHEMA),
)
