"""Supplier cost lists. Each file, ``costs/<supplier>_<delivery>.csv``, is a full snapshot of one supplier's costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import (
    divide_half_up,
    divide_up,
    to_scaled_decimal,
    total,
    as_long,
)
from tillhouse.functions.text import matches, to_integer
from tillhouse.operators.changes import compare_tables
from tillhouse.operators.joins import lookup_join, with_group_aggregates
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.scratch import materialize
from tillhouse.sources.csv_files import as_text, read_csv
from tillhouse.sources.landing import filter_files
from tillhouse.sources.warehouse import Warehouse

KEYS = ["supplier", "sku"]
STAGED_COSTS_TABLE = "staged_costs"
STAGED_DELIVERIES_TABLE = "staged_deliveries"
MANIFEST_TABLE = "cost_file_manifest"
COSTS_TABLE = "supplier_costs"
COSTS_COMMENT = "What each supplier charges, from its newest cost list"
COSTS_SCHEMA = """
    supplier string COMMENT 'Sender of the cost list',
    sku string COMMENT 'Product offered',
    units bigint COMMENT 'Units in a case',
    case_cost decimal(10,2) COMMENT 'Dollars per case'"""


def _to_case_cost(cell: Column) -> Column:
    return F.when(
        matches(cell, r"[0-9]{1,8}\.[0-9]{2}"), cell.try_cast("decimal(10,2)")
    )


def _unit_cents() -> Column:
    return divide_half_up(F.col("case_cost") * 100, "units")


def _supplier_delivery_columns() -> dict[str, Column]:
    path_pattern = r"(?s)\Acosts/(.+)_(0|[1-9][0-9]*)\.csv\z"
    supplier, delivery = (
        F.regexp_extract("path", path_pattern, group) for group in (1, 2)
    )
    return {"supplier": supplier, "delivery": delivery}


def _numeric_sort_key(col_name: str) -> Column:
    """Return a numeric sort key for digit strings. Some delivery numbers are timestamps that may overflow an integer."""
    return F.struct(F.length(col_name).alias("length"), F.col(col_name).alias("digits"))


def select_cost_files(files: DataFrame, age: int = 0) -> DataFrame:
    """Return each supplier's latest cost file, or the one ``age`` deliveries before it, even if it is empty."""
    cost_files = filter_files(files, "costs", ".csv")
    parsed_paths = (
        cost_files.select("path")
        .withColumns(_supplier_delivery_columns())
        .filter("delivery <> ''")
    )
    ranked = top_k_per_group(
        parsed_paths,
        ["supplier"],
        [_numeric_sort_key("delivery").desc()],
        age + 1,
        "_place",
    )
    selected = materialize(
        ranked.filter(F.col("_place") == age + 1).drop("_place"), "chosen-cost-files"
    )
    return cost_files.select("path", "content").join(selected, "path")


def parse_cost_records(files: DataFrame) -> DataFrame:
    """Return the last valid record per file and SKU. A valid record is complete, with a SKU, positive units and a cost."""
    records = read_csv(
        files, {"sku": as_text, "units": to_integer, "case_cost": _to_case_cost}
    )
    return (
        records.filter(
            "complete AND sku IS NOT NULL AND units > 0 AND case_cost IS NOT NULL"
        )
        .withColumns(_supplier_delivery_columns())
        .groupBy(*KEYS, "delivery")
        .agg(
            *(F.max_by(name, "line_no").alias(name) for name in ("units", "case_cost"))
        )
    )


def stage_latest_costs(staging: Warehouse, files: DataFrame) -> DataFrame:
    """Fully replace the staged cost list of each supplier that sent a newer one, and return all staged records."""
    with staging.commit() as commit:
        staged_deliveries = commit.read(
            STAGED_DELIVERIES_TABLE, "supplier string, staged string"
        )
        is_newer = F.col("staged").isNull() | (
            _numeric_sort_key("delivery") > _numeric_sort_key("staged")
        )
        newer_files = (
            select_cost_files(files)
            .join(staged_deliveries, "supplier", "left")
            .filter(is_newer)
        )
        records = parse_cost_records(newer_files)
        upserted = commit.replace(
            STAGED_DELIVERIES_TABLE,
            newer_files.selectExpr("supplier", "delivery AS staged"),
            ["supplier"],
        )
        commit.create(STAGED_COSTS_TABLE, records.schema)
        commit.delete(STAGED_COSTS_TABLE, upserted.select("supplier"))
        commit.append(STAGED_COSTS_TABLE, records)
    return staging.read(STAGED_COSTS_TABLE)


def propose_prices(staged_costs: DataFrame, products: DataFrame) -> DataFrame:
    """Flag staged costs that leave a margin below 25%, and suggest the lowest price ending in 9 that restores it.

    The output ``delivery`` is a 32-bit integer. An overflow fails the job instead of falling back to an older list.
    """
    overflow_error = F.raise_error(
        F.format_string("delivery %s of %s doesn't fit 32 bits", "delivery", "supplier")
    )
    with_counts = with_group_aggregates(
        staged_costs, ["supplier"], F.count("*").alias("batch_rows")
    )
    cost = _unit_cents()
    price = as_long("price_cents")
    below_target = 4 * (price - cost) < price
    min_price = divide_up(4 * cost, 3)
    return lookup_join(
        with_counts, products.select("sku", "aisle", "price_cents"), "sku", "inner"
    ).select(
        *KEYS,
        F.coalesce(F.col("delivery").try_cast("int"), overflow_error).alias("delivery"),
        "aisle",
        "price_cents",
        cost.alias("cost_cents"),
        below_target.alias("below_target"),
        F.when(below_target, min_price - min_price % 10 + 9).alias("suggested_cents"),
        "batch_rows",
    )


def overwrite_costs(
    warehouse: Warehouse, costs: DataFrame, view: str = "supplier_prices"
) -> DataFrame:
    """Atomically overwrite the cost table, preserving its comments, and refresh the session's temporary price view.

    ``costs`` may add columns to the schema. The view includes ``unit_cost`` as soon as the table has it.
    """
    with warehouse.commit() as commit:
        commit.create(COSTS_TABLE, COSTS_SCHEMA, COSTS_COMMENT)
        stored_costs = commit.overwrite(COSTS_TABLE, costs)
    stored_costs.drop("units", "delivery").createOrReplaceTempView(view)
    return stored_costs


def with_unit_cost(records: DataFrame) -> DataFrame:
    """Add ``unit_cost``, rounded half up to the cent, with its column comment."""
    return records.select(
        "*",
        to_scaled_decimal(_unit_cents(), 10).alias(
            "unit_cost", metadata={"comment": "Dollars per unit"}
        ),
    )


def compare_costs(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two versions of the cost table by case cost, and flag each supplier's product with the lowest unit cost."""
    old = F.col("old_case_cost")
    new = F.col("case_cost")
    change_type = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
    joined = previous.select(*KEYS, new.alias("old_case_cost")).join(
        current, KEYS, "full"
    )
    cheapest_skus = current.groupBy("supplier").agg(
        F.min(F.struct("unit_cost", "sku"))["sku"].alias("cheapest_sku")
    )
    return lookup_join(joined, cheapest_skus, "supplier").select(
        *KEYS,
        old,
        new,
        "units",
        "unit_cost",
        change_type.alias("change"),
        F.col("sku").eqNullSafe(F.col("cheapest_sku")).alias("cheapest"),
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each cost file's SHA-256 checksum, with a record count and a cost total for manual reconciliation."""
    cost_files = filter_files(files, "costs", ".csv")
    totals = (
        read_csv(cost_files, {"case_cost": _to_case_cost})
        .groupBy("path")
        .agg(
            F.count("*").alias("records"),
            total("case_cost", F.col("complete")).alias("cost_total"),
        )
    )
    digests = cost_files.select(
        "path", F.sha2(F.col("content").cast("binary"), 256).alias("sha256")
    )
    return digests.join(totals, "path", "left").withColumns(
        {
            "records": F.zeroifnull("records"),
            "cost_total": F.zeroifnull("cost_total").cast("decimal(18,2)"),
        }
    )


def diff_manifest(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return the cost files that are ``new``, ``removed`` or ``changed`` relative to a manifest."""
    diff = compare_tables(manifest, fingerprint_files(files), ["path"])
    return diff.filter(F.col("change") != "same").select("path", "change")
