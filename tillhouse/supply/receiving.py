"""Book deliveries into stock and plan shelf restocking."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.named import CASES_TO_PICK
from tillhouse.functions.numbers import total, as_long
from tillhouse.functions.times import during
from tillhouse.operators.joins import lookup_join, keep_latest_version
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.scratch import staged
from tillhouse.sources.warehouse import Commit, Warehouse
from tillhouse.supply.notes import LINE_SCHEMA, read_notes

SHELF_KEYS = ["store_id", "sku"]
NOTE_STATUS_TABLE = "judged_notes"
NOTE_STATUS_SCHEMA = """
    path string, delivery_id string, store_id string, status string, booked_lines bigint, booked_units bigint"""
RECEIPTS_TABLE = "goods_receipts"
STOCK_TABLE = "stock"
STOCK_SCHEMA = "store_id string, sku string, on_hand bigint"


def _parse_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per note with its ``lines``. The delivery and store IDs are both null if either is missing."""
    delivery_id = F.col("root")["id"]
    store_id = F.col("root")["store"]
    has_ids = delivery_id.isNotNull() & store_id.isNotNull()
    lines = F.transform(
        "rows",
        lambda row: F.struct(
            *(LINE_SCHEMA[name](row[name]).alias(name) for name in ("sku", "qty"))
        ),
    )
    return read_notes(files).select(
        "path",
        "loaded_at",
        F.when(has_ids, delivery_id).alias("delivery_id"),
        F.when(has_ids, store_id).alias("store_id"),
        lines.alias("lines"),
    )


def _initialize_missing_stock(commit: Commit, shelf_days: DataFrame) -> DataFrame:
    """Insert shelves missing from the stock table with their latest on-hand count, and return the updated table."""
    latest_count = F.max_by(
        "on_hand", F.when(F.col("on_hand").isNotNull(), F.col("sale_date"))
    )
    shelves = shelf_days.groupBy(*SHELF_KEYS).agg(
        F.zeroifnull(latest_count).alias("on_hand")
    )
    commit.create(STOCK_TABLE, STOCK_SCHEMA)
    commit.append(
        STOCK_TABLE, shelves.join(commit.read(STOCK_TABLE), SHELF_KEYS, "left_anti")
    )
    return commit.read(STOCK_TABLE)


def _validate_deliveries(
    deliveries: DataFrame, stock: DataFrame, processed_notes: DataFrame
) -> DataFrame:
    """Assign a status to each note. Order matters only within a delivery, where the first valid note is committed."""
    note_cols = ["path", "loaded_at", "delivery_id", "store_id"]
    lines = deliveries.select(
        *note_cols, F.posexplode_outer("lines").alias("index", "line")
    ).select("*", "line.*")
    is_valid_line = (F.col("qty") > 0) & F.col("on_hand").isNotNull()
    validated = (
        lookup_join(lines, stock, SHELF_KEYS)
        .groupBy(*note_cols)
        .agg(
            F.count("index").alias("lines"),
            total("qty").alias("units"),
            (F.count_if(is_valid_line) == F.count("index")).alias("sound"),
        )
    )
    arrival_order = F.struct("loaded_at", "path")
    first_valid = (
        validated.filter("sound")
        .groupBy("delivery_id")
        .agg(F.min(arrival_order).alias("first_sound"))
    )
    already_booked = processed_notes.filter("status = 'committed'").select(
        "delivery_id", F.lit(True).alias("booked_before")
    )
    status = (
        F.when(F.col("delivery_id").isNull(), "unreadable")
        .when(
            F.col("booked_before") | (arrival_order > F.col("first_sound")),
            "already booked",
        )
        .when(F.col("sound"), "committed")
        .otherwise("bad line")
    )
    return lookup_join(
        lookup_join(validated, first_valid, "delivery_id"),
        already_booked,
        "delivery_id",
    ).select(
        "path",
        "delivery_id",
        "store_id",
        status.alias("status"),
        *(
            F.when(status == "committed", F.col(name))
            .otherwise(0)
            .alias(f"booked_{name}")
            for name in ("lines", "units")
        ),
    )


def book_deliveries(
    warehouse: Warehouse, files: DataFrame, shelf_days: DataFrame
) -> None:
    """Validate unprocessed delivery notes and book the valid ones into receipts and stock.

    A note is valid if every line has a positive quantity of a SKU that the store carries. Otherwise the whole note is
    rejected, and a corrected one may be sent later. Statuses, receipts and stock are updated in one atomic commit, so
    a delivery is never booked partially or twice.
    """
    with warehouse.commit() as commit:
        stock = _initialize_missing_stock(commit, shelf_days)
        processed_notes = commit.read(NOTE_STATUS_TABLE, NOTE_STATUS_SCHEMA)
        with staged(
            _parse_deliveries(files.join(processed_notes, "path", "left_anti")),
            "deliveries",
        ) as deliveries:
            statuses = commit.append(
                NOTE_STATUS_TABLE,
                _validate_deliveries(deliveries, stock, processed_notes),
            )
            accepted = deliveries.join(
                statuses.filter("status = 'committed'"), "path", "left_semi"
            )
            receipts = commit.append(
                RECEIPTS_TABLE,
                accepted.select("path", "delivery_id", "store_id", F.inline("lines")),
            )
        received = receipts.groupBy(*SHELF_KEYS).agg(F.sum("qty").alias("received"))
        updated_stock = received.join(stock, SHELF_KEYS).select(
            *SHELF_KEYS, F.expr("on_hand + received").alias("on_hand")
        )
        commit.replace(STOCK_TABLE, updated_stock, SHELF_KEYS)


def split_received(files: DataFrame, shelf_days: DataFrame, day: date) -> DataFrame:
    """Allocate one day's deliveries to each shelf up to its free capacity, and the remainder to the backroom.

    Only the most recently loaded note per delivery is used. A shelf with no count that day is treated as full.
    """
    notes = _parse_deliveries(
        files.filter(during(F.col("sent_at"), day, day + timedelta(days=1)))
    ).dropna(subset="delivery_id")
    received = (
        top_k_per_group(
            notes, ["delivery_id"], [F.desc("loaded_at"), F.desc("path")], 1, "_latest"
        )
        .select("store_id", F.inline("lines"))
        .filter("sku <> '' AND qty > 0")
        .groupBy(*SHELF_KEYS)
        .agg(F.sum("qty").alias("received"))
    )
    capacity_expr = F.max(as_long("par") - F.col("on_hand")).alias("room")
    free_capacity = (
        shelf_days.filter(F.col("sale_date") == day)
        .groupBy(*SHELF_KEYS)
        .agg(capacity_expr)
    )
    to_shelf = F.least(F.greatest("room", F.lit(0)), F.col("received"))
    return received.join(free_capacity, SHELF_KEYS, "left").select(
        *SHELF_KEYS,
        "received",
        to_shelf.alias("to_shelf"),
        (F.col("received") - to_shelf).alias("to_backroom"),
    )


def build_pick_list(shelf_days: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per case needed to fill each shelf as of its store's latest report, with the product's aisle."""
    latest_counts = [
        F.max_by(name, "sale_date").alias(name) for name in ("on_hand", "par", "pack")
    ]
    shelves = shelf_days.groupBy(*SHELF_KEYS).agg(
        F.max("sale_date").alias("sale_date"), *latest_counts
    )
    latest = keep_latest_version(shelves, ["store_id"], "sale_date")
    cases = CASES_TO_PICK.call(shelf_days.sparkSession, "on_hand", "par", "pack").cast(
        "int"
    )
    understocked = latest.withColumn("cases", cases).filter("cases > 0")
    return lookup_join(understocked, products.select("sku", "aisle"), "sku").select(
        *SHELF_KEYS,
        F.explode(F.sequence(F.lit(1), "cases")).alias("case_no"),
        "cases",
        "aisle",
    )
