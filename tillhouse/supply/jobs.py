"""Supply jobs that read the retail chain's tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.scratch import materialize, staging_folder
from tillhouse.sources.landing import filter_files, read_folder, restore_folder
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse, open_warehouse
from tillhouse.supply import costs, notes, receiving, sheets, transfers


def delivery_note_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse XML delivery notes into typed lines, keeping values that don't match the schema in ``rescued``."""
    return notes.extract_note_lines(
        notes.read_notes(read_table(spark, data_dir, "drop_files"))
    )


def delivery_note_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery note's value and its total, priced and rescued line counts."""
    return notes.compute_note_totals(delivery_note_ingest(spark, data_dir))


def malformed_delivery_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery notes that contain malformed XML and must be resent."""
    return notes.filter_malformed_notes(
        notes.read_notes(read_table(spark, data_dir, "drop_files"))
    )


def goods_receipt_booking(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Book each delivery into receipts and stock atomically and exactly once, and return every note's status."""
    warehouse = open_warehouse(spark, warehouse_dir)
    receiving.book_deliveries(
        warehouse, *read_tables(spark, data_dir, "drop_files", "shelf_days")
    )
    return warehouse.read(receiving.NOTE_STATUS_TABLE)


def receiving_restock_split(
    spark: SparkSession, data_dir: str, *, day: date = date(2026, 11, 30)
) -> DataFrame:
    """Split a day's delivered quantities between the shelves and the backroom."""
    return receiving.split_received(
        *read_tables(spark, data_dir, "drop_files", "shelf_days"), day
    )


def restock_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nightly pick list, with one row per case needed to restock a shelf."""
    return receiving.build_pick_list(
        *read_tables(spark, data_dir, "shelf_days", "products")
    )


def supplier_cost_restage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose shelf prices where the latest supplier cost leaves too little margin, then remove the staging data."""
    files, products = read_tables(spark, data_dir, "drop_files", "products")
    with staging_folder(spark, "cost-staging") as staging_dir:
        staged_costs = costs.stage_latest_costs(Warehouse(spark, staging_dir), files)
        return materialize(
            costs.propose_prices(staged_costs, products), "price-proposals"
        )


def cost_table_reload(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the previous supplier costs, overwrite them with the latest plus unit costs, and return the comparison."""
    files = read_table(spark, data_dir, "drop_files")
    warehouse = open_warehouse(spark, warehouse_dir)
    previous = costs.overwrite_costs(
        warehouse,
        costs.parse_cost_records(costs.select_cost_files(files, age=1)).drop(
            "delivery"
        ),
    )
    current = costs.overwrite_costs(
        warehouse,
        costs.with_unit_cost(costs.parse_cost_records(costs.select_cost_files(files))),
    )
    return costs.compare_costs(previous, current)


def cost_file_fingerprints(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a manifest of the cost files and verify that a test restore of those files matches it."""
    files = filter_files(read_table(spark, data_dir, "drop_files"), "costs", ".csv")
    with open_warehouse(spark, warehouse_dir).commit() as commit, staging_folder(
        spark, "cost-restore"
    ) as staging_dir:
        manifest = commit.overwrite(
            costs.MANIFEST_TABLE, costs.fingerprint_files(files)
        )
        restore_folder(files, f"{staging_dir}/landing")
        if mismatch := costs.diff_manifest(
            manifest, read_folder(spark, f"{staging_dir}/landing")
        ).first():
            raise RuntimeError(
                f"the restored folder differs: {mismatch.path} is {mismatch.change}"
            )
    return manifest


def supplier_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract SKUs and case costs from suppliers' HTML price sheets."""
    return sheets.extract_sheet_costs(read_table(spark, data_dir, "drop_files"))


def stock_transfer_routes(
    spark: SparkSession, data_dir: str, *, max_roads: int = 3
) -> DataFrame:
    """Find routes from overstocked to understocked stores, and choose one source for each destination."""
    return transfers.find_transfer_routes(
        read_table(spark, data_dir, "stores"), max_roads
    )
