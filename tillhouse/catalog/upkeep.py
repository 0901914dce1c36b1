"""Catalog maintenance: assign surrogate keys, backfill columns and strip nulls from supplier payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import (
    count_nulls,
    is_json,
    parse_json_fields,
    strip_nulls,
)
from tillhouse.functions.numbers import total
from tillhouse.operators.digests import fingerprint
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import number_rows
from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import spread
from tillhouse.sources.tables import sold_scans
from tillhouse.sources.warehouse import Warehouse

CATALOG_TABLE = "catalog"
MASTER_TABLE = "product_master"
MASTER_SCHEMA = "barcode string, product_key bigint, name string, load_no int"
SCAN_FACTS_TABLE = "scan_facts"
# Start value and increment for product surrogate keys.
FIRST_KEY = 1000
KEY_STEP = 10
_PAYLOAD_SCHEMA = "nutriments variant, labels variant, packaging string"
# Ingredients that require a nut warning on the shelf tag.
NUT_WORDS = ("almond", "cashew", "hazelnut", "peanut", "pecan", "walnut")


def load_barcodes(warehouse: Warehouse, products: DataFrame, load_no: int) -> None:
    """Insert new barcodes into the product master, each with the next surrogate key and the name of its lowest SKU.

    Existing rows are never updated, so keys are stable across loads and reruns. Callers cannot supply their own keys.
    """
    if "product_key" in map(str.lower, products.columns):
        raise ValueError(
            "product keys are assigned by the master and can't be supplied"
        )
    barcodes = (
        products.dropna(subset="barcode")
        .groupBy("barcode")
        .agg(F.min_by("name", "sku").alias("name"))
    )
    with warehouse.commit() as commit:
        commit.create(MASTER_TABLE, MASTER_SCHEMA)
        master = commit.read(MASTER_TABLE)
        new_barcodes = barcodes.join(master, "barcode", "left_anti").withColumn(
            "load_no", F.lit(load_no)
        )
        max_key = master.agg(
            F.coalesce(F.max("product_key"), F.lit(FIRST_KEY - KEY_STEP))
        ).scalar()
        numbered = number_rows(new_barcodes, ["load_no"], ["barcode"], "product_key")
        commit.append(
            MASTER_TABLE,
            numbered.withColumn(
                "product_key", max_key + KEY_STEP * F.col("product_key")
            ),
        )


def write_scan_facts(warehouse: Warehouse, scans: DataFrame) -> None:
    """Overwrite the fact table with sold scans and their product keys (null for barcodes missing from the master)."""
    with warehouse.commit() as commit:
        keys = commit.read(MASTER_TABLE).select("barcode", "product_key")
        commit.overwrite(
            SCAN_FACTS_TABLE,
            lookup_join(sold_scans(scans, "barcode", "qty"), keys, "barcode").drop(
                "barcode"
            ),
        )


def join_master_with_sales(warehouse: Warehouse) -> DataFrame:
    """Return the product master with scan and unit totals from the fact table for each product key."""
    facts = warehouse.read(SCAN_FACTS_TABLE)
    sales = facts.groupBy("product_key").agg(
        F.count("*").alias("scans"), F.sum("qty").alias("units")
    )
    master = warehouse.read(MASTER_TABLE)
    return (
        master.join(sales, "product_key", "left")
        .select(*master.columns, "scans", "units")
        .fillna(0)
    )


def backfill_tag_columns(warehouse: Warehouse) -> DataFrame:
    """Add or recompute ``ingredient_count`` and ``nut_warning`` in the catalog table, and return the updated table.

    The new version is committed only if all other columns, read back from disk, match the old version's fingerprint.
    """
    backfill_cols = {
        "ingredient_count": F.regexp_count("ingredients", F.lit(",")) + 1,
        "nut_warning": F.lower("ingredients").rlike("|".join(NUT_WORDS)),
    }
    with warehouse.commit() as commit:
        original = commit.read(CATALOG_TABLE)
        updated = commit.overwrite(CATALOG_TABLE, original.withColumns(backfill_cols))
        other_cols_fingerprint = fingerprint(original.drop(*backfill_cols))
        if (
            original.agg(other_cols_fingerprint).first()
            != updated.agg(other_cols_fingerprint).first()
        ):
            raise RuntimeError("the backfill changed other columns of the catalog")
    return updated


def strip_payload_nulls(products: DataFrame) -> DataFrame:
    """Strip nulls from each supplier payload and count the remaining values. Invalid JSON yields null results.

    ``label_slots`` counts all label array elements, including nulls; ``labels`` counts only non-null elements.
    """
    valid_json = F.col("valid")
    payloads = spread(products.select("sku", "payload"))
    payloads = with_columns_once(
        payloads, valid=F.when(is_json(F.col("payload")), F.col("payload"))
    )
    payloads = with_columns_once(
        payloads, padded=strip_nulls(valid_json, keep_array_nulls=True)
    )
    fields = parse_json_fields(
        F.when(F.col("padded").startswith("{"), F.col("padded")), _PAYLOAD_SCHEMA
    )
    payloads = with_columns_once(payloads, slim=strip_nulls(valid_json), fields=fields)

    def count_elements(values: Column) -> Column:
        return F.when(valid_json.isNotNull(), F.zeroifnull(F.array_size(values)))

    labels = F.col("fields.labels").try_cast("array<string>")
    return payloads.select(
        "sku",
        "payload",
        "slim",
        (count_nulls(valid_json) - count_nulls(F.col("slim"))).alias("nulls_removed"),
        count_elements(
            F.map_keys(F.col("fields.nutriments").try_cast("map<string,variant>"))
        ).alias("nutriments_filled"),
        count_elements(F.array_compact(labels)).alias("labels"),
        count_elements(labels).alias("label_slots"),
        F.when(valid_json.isNotNull(), F.col("fields.packaging").isNotNull()).alias(
            "has_packaging"
        ),
    )


def summarise_payload_savings(stripped_payloads: DataFrame) -> DataFrame:
    """Sum the size in bytes of valid payloads before and after :func:`strip_payload_nulls`."""
    return stripped_payloads.dropna(subset="slim").agg(
        F.count("*").alias("payloads"),
        total("nulls_removed").alias("nulls_removed"),
        total(F.octet_length("payload")).alias("bytes_before"),
        total(F.octet_length("slim")).alias("bytes_after"),
    )
