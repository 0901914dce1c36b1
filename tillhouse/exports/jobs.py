"""Export jobs that read their input tables from a data directory."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.exports import keeping, loading
from tillhouse.plans.scratch import staged
from tillhouse.sources.landing import filter_files, list_folder, listing
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse

# Zstandard levels, from fastest to highest compression.
COMPRESSION_LEVELS = (-5, 1, 3, 19)


def scan_export_append(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally append new exports to the typed scan table and return the table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loading.append_exports(warehouse, read_table(spark, data_dir, "drop_files"))
    return warehouse.read(loading.SCANS_TABLE)


def refused_export_records(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new exports and return the rejected records, with their source file and rejection reason."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loading.append_exports(warehouse, read_table(spark, data_dir, "drop_files"))
    return warehouse.read(loading.REJECTED_RECORDS_TABLE)


def corrected_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the corrections twice each with standard and null-safe key equality, to show which is idempotent."""
    files = read_table(spark, data_dir, "drop_files")
    results = []
    with (
        staged(loading.parse_export_lines(files, "exports"), "exports") as exports,
        staged(
            loading.parse_export_lines(files, "corrections"), "corrections"
        ) as corrections,
    ):
        for mode, null_safe in {"using": False, "on": True}.items():
            warehouse = open_warehouse(spark)
            loading.overwrite_store_days(warehouse, exports)
            for run in (1, 2):
                totals = loading.compute_store_day_totals(
                    loading.overwrite_store_days(warehouse, corrections, null_safe)
                )
                results.append(
                    totals.select(
                        F.lit(mode).alias("mode"), F.lit(run).alias("run"), "*"
                    )
                )
    return reduce(DataFrame.unionByName, results)


def export_drop_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2026, 11, 26),
    last_day: date = date(2026, 11, 30),
    landing_dir: str | None = None,
) -> DataFrame:
    """Audit the landing table, or ``landing_dir`` if given, for missing or empty daily exports."""
    files, stores = read_tables(spark, data_dir, "drop_files", "stores")
    file_sizes = list_folder(spark, landing_dir) if landing_dir else listing(files)
    return keeping.audit_export_files(
        filter_files(file_sizes, "exports", ".csv"), stores, first_day, last_day
    )


def export_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: tuple[int, ...] = COMPRESSION_LEVELS,
    guard_bytes: int = 4096,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Archive the raw exports at several Zstandard levels and verify that each round-trips unchanged."""
    files = read_table(spark, data_dir, "drop_files")
    return keeping.verify_archive(
        keeping.archive_exports(open_warehouse(spark, warehouse_dir), files, levels),
        guard_bytes,
    )


def export_archive_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: tuple[int, ...] = COMPRESSION_LEVELS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Archive the raw exports and return the compression ratio of each Zstandard level."""
    files = read_table(spark, data_dir, "drop_files")
    return keeping.compute_compression_ratios(
        keeping.archive_exports(open_warehouse(spark, warehouse_dir), files, levels)
    )
