"""Load till exports into typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.text import matches, to_integer, to_iso_date
from tillhouse.plans.scratch import staged
from tillhouse.sources.csv_files import as_text, read_csv
from tillhouse.sources.landing import filter_files
from tillhouse.sources.warehouse import Warehouse

SCANS_TABLE = "export_scans"
SCANS_SCHEMA = """
    path string, line_no int, store_id string, sku string, qty bigint, unit_price decimal(10,2), scan_date date"""
REJECTED_RECORDS_TABLE = "refused_export_records"
LOADED_FILES_TABLE = "loaded_exports"
STORE_DAY_LINES_TABLE = "store_day_lines"
STORE_DAY_KEYS = ["store_id", "scan_date"]


def _to_price(cell: Column) -> Column:
    return F.when(
        matches(cell, r"[+-]?[0-9]{1,8}(?:\.[0-9]{1,2})?"),
        cell.try_cast("decimal(10,2)"),
    )


EXPORT_COLUMN_PARSERS = {
    "store_id": as_text,
    "sku": as_text,
    "qty": to_integer,
    "unit_price": _to_price,
    "scan_date": to_iso_date,
}


def append_exports(warehouse: Warehouse, files: DataFrame) -> None:
    """Incrementally load new export files, quarantining records that don't match the scan table's schema.

    Valid records, rejected records and the list of loaded files are committed atomically, so an interrupted or
    repeated run can't load a file twice.
    """
    with warehouse.commit() as commit:
        commit.create(SCANS_TABLE, SCANS_SCHEMA)
        new_files = filter_files(files, "exports", ".csv").join(
            commit.read(LOADED_FILES_TABLE, "path string"), "path", "left_anti"
        )
        parse_error = F.when(
            F.size("misfits") > 0,
            F.concat(F.lit("bad "), F.array_join("misfits", ", ")),
        )
        validated = (
            read_csv(new_files, EXPORT_COLUMN_PARSERS)
            .withColumn(
                "reason",
                F.when(~F.col("complete"), "wrong cell count").otherwise(parse_error),
            )
            .withColumn("cells", F.when(F.col("reason").isNotNull(), F.col("cells")))
        )
        with staged(validated, "export-records") as records:
            commit.append(
                SCANS_TABLE,
                records.filter("reason IS NULL").select(
                    "path", "line_no", *EXPORT_COLUMN_PARSERS
                ),
            )
            commit.append(
                REJECTED_RECORDS_TABLE,
                records.filter("reason IS NOT NULL").select(
                    "path", "line_no", "reason", "cells"
                ),
            )
        commit.append(LOADED_FILES_TABLE, new_files.select("path"))


def parse_export_lines(files: DataFrame, folder: str) -> DataFrame:
    """Parse a folder of exports leniently: skip records with the wrong field count and set invalid values to null."""
    return (
        read_csv(filter_files(files, folder, ".csv"), EXPORT_COLUMN_PARSERS)
        .filter("complete")
        .select(*EXPORT_COLUMN_PARSERS)
    )


def overwrite_store_days(
    warehouse: Warehouse, lines: DataFrame, nulls_match: bool = True
) -> DataFrame:
    """Atomically overwrite the store-days present in ``lines`` and return the updated table.

    Idempotent only with null-safe key matching (``nulls_match``); otherwise every run appends null-date lines again.
    """
    with warehouse.commit() as commit:
        commit.create(
            STORE_DAY_LINES_TABLE, lines.schema, partition_by="trunc(scan_date, 'week')"
        )
        commit.replace(STORE_DAY_LINES_TABLE, lines, STORE_DAY_KEYS, nulls_match)
    return warehouse.read(STORE_DAY_LINES_TABLE)


def compute_store_day_totals(lines: DataFrame) -> DataFrame:
    """Count lines and units per store and day; lines with a null date form their own group."""
    return lines.groupBy(*STORE_DAY_KEYS).agg(
        F.count("*").alias("lines"), total("qty").alias("units")
    )
