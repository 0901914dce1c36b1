"""Sales metrics by product, aisle and advertised brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents, total
from tillhouse.operators.digests import (
    count_distinct_ids,
    ordered_sha256,
    xor_of_digests,
)
from tillhouse.operators.joins import flatten_star_schema, lookup_join
from tillhouse.operators.measures import sum_once_per_key
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.schemas import require_schema
from tillhouse.plans.scratch import materialize
from tillhouse.sources.tables import distinct_scans, sold_scans
from tillhouse.sources.warehouse import Warehouse

SORTED_LINES_TABLE = "scan_lines_by_sku"
FLAT_SCANS_SCHEMA = """
    scans_scan_id bigint, scans_sku string, scans_qty int,
    products_sku string, products_aisle string, products_facings int"""


def get_top_sellers(scans: DataFrame, products: DataFrame, top_k: int = 2) -> DataFrame:
    """Return the top products in each aisle by units sold. Tied products share a rank."""
    sku_sales = (
        sold_scans(scans, "sku", "store_id", "qty")
        .groupBy("sku")
        .agg(F.sum("qty").alias("units"), F.count_distinct("store_id").alias("stores"))
    )
    sales_with_aisle = (
        products.select("sku", "aisle")
        .join(sku_sales, "sku")
        .select("aisle", "sku", "units", "stores")
    )
    return top_k_per_group(
        sales_with_aisle, ["aisle"], [F.desc("units")], top_k, "sales_rank", ties=True
    )


def denormalize_scans(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Join sold scans to products, prefix each column with its table name, and validate the output schema."""
    product_dim = products.select("sku", "aisle", "facings")
    denormalized = flatten_star_schema(
        "scans", sold_scans(scans, "sku", "qty"), {"products": (product_dim, "sku")}
    )
    return require_schema(denormalized, FLAT_SCANS_SCHEMA)


def compute_aisle_facings(denormalized_scans: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`denormalize_scans` by aisle.

    ``facings`` counts each product once, while ``naive_facings`` counts it once per scan.
    """
    facings = F.col("products_facings")
    return (
        denormalized_scans.groupBy("products_aisle", "scans_sku", facings)
        .agg(F.count("*").alias("scans"), F.sum("scans_qty").alias("units"))
        .groupBy(F.col("products_aisle").alias("aisle"))
        .agg(
            F.count("*").alias("products"),
            F.sum("scans").alias("scans"),
            F.sum("units").alias("units"),
            F.sum(facings).alias("facings"),
            F.sum(facings * F.col("scans")).alias("naive_facings"),
        )
    )


def compute_brand_reach(flyers: DataFrame, products: DataFrame) -> DataFrame:
    """Sum each advertised brand's weekly units once per product and its households once per flyer.

    The ``naive_*`` columns sum once per flyer slot, showing the effect of join fan-out.
    """
    flyer_skus = flyers.select(
        "flyer_id", "households", F.explode("slots.sku").alias("sku")
    )
    slots = lookup_join(
        flyer_skus,
        products.select("sku", "brand", F.col("weekly_units").alias("units")),
        "sku",
        "inner",
    )
    return sum_once_per_key(
        slots, ["brand"], {"sku": "units", "flyer_id": "households"}
    ).select(
        "brand",
        F.col("joined_rows").alias("slots"),
        F.col("sku_count").alias("products"),
        "units",
        "naive_units",
        "households",
        "naive_households",
    )


def write_sorted_lines(warehouse: Warehouse, scans: DataFrame) -> DataFrame:
    """Write sold lines sorted by SKU, committing only if the row count matches the number of distinct sold scans.

    ``scan_id`` is the secondary sort key so that a skewed SKU can be split across multiple files.
    """
    valid_scans = scans.filter(~F.col("voided") & F.col("sku").isNotNull())
    lines = distinct_scans(valid_scans, "sku", "qty", "unit_cents")
    with warehouse.commit() as commit:
        written_lines = commit.overwrite(
            SORTED_LINES_TABLE, lines.orderBy("sku", "scan_id")
        )
        written_count = written_lines.count()
        expected_count = count_distinct_ids(valid_scans, "scan_id")
        if written_count != expected_count:
            raise RuntimeError(
                f"the sort wrote {written_count} lines for {expected_count} scans"
            )
    return written_lines


def _aggregate_by_sku(lines: DataFrame) -> DataFrame:
    return lines.groupBy("sku").agg(
        F.sum("qty").alias("units"), F.sum(line_cents()).alias("revenue_cents")
    )


def _rollup_totals() -> list[Column]:
    sum_exprs = total("units").alias("total_units"), total("revenue_cents").alias(
        "total_cents"
    )
    return [F.count("*").alias("distinct_skus"), *sum_exprs]


def compute_rollup_fingerprint(scans: DataFrame) -> DataFrame:
    """Compute the per-SKU rollup's totals and an order-independent hash of its ``sku:units:revenue_cents`` rows.

    Fingerprints of disjoint SKU ranges combine with XOR, so a mismatch can be located by bisection.
    """
    rollup = _aggregate_by_sku(
        sold_scans(scans.filter(F.col("sku").isNotNull()), "sku", "qty", "unit_cents")
    )
    return rollup.agg(
        *_rollup_totals(),
        xor_of_digests(F.concat_ws(":", *rollup.columns)).alias("fingerprint"),
    )


def get_top_sellers_with_checksum(lines: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the top products by units sold, with the totals and checksum of the full per-SKU rollup.

    The checksum is a prefix of the SHA-256 of the rollup, serialized as one ``sku:units:revenue_cents`` line per SKU
    in SKU order, so another system can reconcile its results against it.
    """
    rollup = materialize(_aggregate_by_sku(lines), "sku-rollup")
    checksum = ordered_sha256(
        rollup, ["sku"], F.concat(F.concat_ws(":", *rollup.columns), F.lit("\n"))
    )
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(-F.col("units"), F.struct(*rollup.columns).alias("row"))
        )
    )
    top_sellers = (
        rollup.orderBy(F.desc("units"), "sku")
        .limit(top_k)
        .agg(sorted_rows["row"].alias("rows"))
    )
    totals = rollup.agg(F.struct(*_rollup_totals())).scalar()
    return top_sellers.select(
        totals.alias("totals"), F.posexplode("rows").alias("index", "row")
    ).select(
        (F.col("index") + 1).alias("position"),
        "row.*",
        "totals.*",
        F.lit(checksum[:16]).alias("checksum"),
    )
