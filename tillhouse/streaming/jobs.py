"""Streaming jobs. Each processes all available input, stops, and returns the table that it maintains.

Given an ``inbox_dir``, a job ingests the Parquet files added there since its last run on the same warehouse.
Otherwise it backfills from the table in ``data_dir``, replayed in arrival order as ``waves`` batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.schemas import empty_table
from tillhouse.sources.tables import SCHEMAS, read_table
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.streaming import inventory, prices, scans
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sink import Flow, start_file_stream

WAVES = 3


def _run_flow(
    spark: SparkSession,
    flow: Flow,
    data_dir: str,
    waves: int,
    inbox_dir: str | None,
    warehouse_dir: str | None,
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir)
    if inbox_dir:
        schema = empty_table(spark, SCHEMAS[flow.source]).select(*flow.columns).schema
        start_file_stream(inbox_dir, schema, warehouse, flow.update).awaitTermination()
    else:
        replay(read_table(spark, data_dir, flow.source), flow, waves, warehouse)
    return flow.result(warehouse.snapshot())


def scan_slots_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = WAVES,
    inbox_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Aggregate scans, units and revenue per store and 30-minute window, updating totals as late scans arrive."""
    return _run_flow(spark, scans.SLOT_FLOW, data_dir, waves, inbox_dir, warehouse_dir)


def shopping_trips_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = WAVES,
    inbox_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Sessionize each loyalty card's scans into trips, extending and merging them as late scans arrive."""
    return _run_flow(spark, scans.TRIP_FLOW, data_dir, waves, inbox_dir, warehouse_dir)


def price_files_newest_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = WAVES,
    inbox_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain each store's shelf prices as the full contents of its latest price file, regardless of arrival order."""
    return _run_flow(
        spark, prices.SHELF_PRICE_FLOW, data_dir, waves, inbox_dir, warehouse_dir
    )


def price_bitemporal_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = WAVES,
    inbox_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain a bitemporal price history, with effective dates as valid time and feed batches as system time."""
    return _run_flow(
        spark, prices.HISTORY_FLOW, data_dir, waves, inbox_dir, warehouse_dir
    )


def inventory_history_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: int = WAVES,
    inbox_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of on-hand counts per store and SKU from nightly snapshots."""
    return _run_flow(
        spark, inventory.HISTORY_FLOW, data_dir, waves, inbox_dir, warehouse_dir
    )
