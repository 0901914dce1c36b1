"""Quarantine malformed till payloads before building the lane report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    is_json,
    json_integer,
    json_number,
    parse_json_fields,
)
from tillhouse.plans.expressions import with_columns_once
from tillhouse.sources.warehouse import Warehouse

CLEAN_EVENTS_TABLE = "clean_events"
QUARANTINE_TABLE = "quarantined_events"


def split_events(warehouse: Warehouse, lane_events: DataFrame) -> None:
    """Write events with strictly valid JSON to the clean table, and quarantine the rest with their raw payloads."""
    events = lane_events.select("event_id", "store_id", "payload")
    with warehouse.commit() as commit:
        quarantined = commit.overwrite(
            QUARANTINE_TABLE, events.filter(~is_json(F.col("payload"))).distinct()
        )
        commit.overwrite(
            CLEAN_EVENTS_TABLE,
            events.distinct().join(quarantined, "event_id", "left_anti"),
        )


def build_payload_report(warehouse: Warehouse) -> DataFrame:
    """Aggregate stored events by store, status and the payload's lane. Fields of the wrong type are parsed as null."""
    fields = parse_json_fields(
        F.col("payload"), "lane variant, qty variant, price variant"
    )
    clean = with_columns_once(warehouse.read(CLEAN_EVENTS_TABLE), fields=fields).select(
        "store_id",
        F.lit("clean").alias("status"),
        json_integer(F.col("fields.lane"), "int").alias("lane"),
        json_integer(F.col("fields.qty"), "int").alias("qty"),
        json_number(F.col("fields.price"), "decimal(10,2)").alias("price"),
    )
    quarantined = warehouse.read(QUARANTINE_TABLE).select(
        "store_id", F.lit("quarantined").alias("status")
    )
    return (
        clean.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("store_id", "status", "lane")
        .agg(
            F.count("*").alias("events"),
            F.sum("qty").alias("units"),
            F.sum(F.col("qty") * F.col("price")).cast("decimal(28,2)").alias("revenue"),
        )
    )
