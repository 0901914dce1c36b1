"""A materialized store-day rollup with on-demand incremental refresh.

Appending scans only marks the affected store-days as stale. A refresh recomputes those days from the stored scans,
which keeps distinct basket counts correct when a basket spans two loads. The source and rollup tables are partitioned
by date, so a refresh reads and rewrites only the affected partitions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents
from tillhouse.operators.changes import compare_tables
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.partitions import collect_partition_values
from tillhouse.sources.tables import sold_scans
from tillhouse.sources.warehouse import Warehouse

SOURCE_TABLE = "rollup_scans"
STALE_DAYS_TABLE = "stale_store_days"
ROLLUP_TABLE = "store_day_sales"
KEYS = ["store_id", "sale_date"]


def append_scans(warehouse: Warehouse, scans: DataFrame) -> None:
    """Append scans to the source table. The rollup is not updated until :func:`refresh` is called."""
    columns = ["scan_id", "store_id", "basket_id", "qty", "unit_cents", "voided"]
    dated_scans = scans.select(*columns, F.to_date("scanned_at").alias("sale_date"))
    with warehouse.commit() as commit:
        commit.create(SOURCE_TABLE, dated_scans.schema, partition_by="sale_date")
        commit.append(
            STALE_DAYS_TABLE,
            commit.append(SOURCE_TABLE, dated_scans)
            .filter(~F.col("voided"))
            .select(*KEYS)
            .distinct(),
        )


def append_missing_scans(warehouse: Warehouse, scans: DataFrame) -> None:
    """Append scans that are not yet in the source table, regardless of their load timestamp."""
    append_scans(
        warehouse, scans.join(warehouse.read(SOURCE_TABLE), "scan_id", "left_anti")
    )


def refresh(warehouse: Warehouse) -> DataFrame:
    """Recompute stale store-days in one commit and return the rollup with each row marked new, changed or same."""
    with warehouse.commit() as commit:
        stale_keys = commit.take(STALE_DAYS_TABLE)
        stale_dates = set(
            map(date.isoformat, collect_partition_values(stale_keys, "sale_date"))
        )
        sales = sold_scans(
            commit.read(SOURCE_TABLE, partitions=stale_dates.__contains__),
            *KEYS,
            "basket_id",
            "qty",
            "unit_cents"
        )
        recomputed_rows = (
            lookup_join(sales, stale_keys, KEYS, "left_semi")
            .groupBy(*KEYS)
            .agg(
                F.count_distinct("basket_id").alias("receipts"),
                F.sum("qty").alias("units"),
                F.sum(line_cents()).alias("revenue_cents"),
            )
        )
        commit.create(ROLLUP_TABLE, recomputed_rows.schema, partition_by="sale_date")
        previous_rollup = commit.read(ROLLUP_TABLE)
        unaffected_rows = commit.take(ROLLUP_TABLE, stale_dates.__contains__).join(
            stale_keys, KEYS, "left_anti"
        )
        commit.append(ROLLUP_TABLE, unaffected_rows.unionByName(recomputed_rows))
    return compare_tables(previous_rollup, warehouse.read(ROLLUP_TABLE), KEYS).select(
        *KEYS, "after.*", "change"
    )
