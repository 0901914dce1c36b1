"""Basket contents: revenue reports by store, category and basket size, and allergen rollups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.scratch import materialize
from tillhouse.sources.tables import sold_scans

# A basket or aisle is nut-free only if it has none of these allergens.
NUT_ALLERGENS = ["peanuts", "tree_nuts"]


def _aggregate_baskets(
    report_name: str, baskets: DataFrame, group_col: str
) -> DataFrame:
    return baskets.groupBy(
        F.lit(report_name).alias("report"),
        F.col(group_col).cast("string").alias("group_key"),
    ).agg(
        F.count("*").alias("baskets"),
        F.sum("items").alias("items"),
        F.sum("cents").alias("revenue_cents"),
    )


def build_revenue_reports(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Report baskets, items and revenue at catalog prices by store, by category and by lines per basket.

    Line items are priced once and cached at the finest grain the reports need, then unpersisted once all three
    reports are materialized.
    """
    line_items = sold_scans(scans, "store_id", "basket_id", "sku", "qty")
    basket_category_totals = (
        lookup_join(
            line_items,
            products.select("sku", "category", "price_cents"),
            "sku",
            "inner",
        )
        .groupBy("store_id", "basket_id", "category")
        .agg(
            F.count("*").alias("lines"),
            F.sum("qty").alias("items"),
            F.sum(line_cents(price="price_cents")).alias("cents"),
        )
        .persist()
    )
    try:
        sum_exprs = [F.sum(name).alias(name) for name in ("lines", "items", "cents")]
        baskets = basket_category_totals.groupBy("store_id", "basket_id").agg(
            *sum_exprs
        )
        reports = (
            _aggregate_baskets("store", baskets, "store_id")
            .unionByName(
                _aggregate_baskets("category", basket_category_totals, "category")
            )
            .unionByName(_aggregate_baskets("size", baskets, "lines"))
        )
        return materialize(reports, "basket-reports")
    finally:
        basket_category_totals.unpersist()


def _aggregate_allergens(level: str, df: DataFrame, group_col: Column) -> DataFrame:
    return (
        df.select(
            group_col.alias("group_key"), F.explode_outer("allergens").alias("allergen")
        )
        .groupBy("group_key")
        .agg(F.sort_array(F.collect_set("allergen")).alias("allergens"))
        .select(
            F.lit(level).alias("level"), F.col("group_key").cast("string"), "allergens"
        )
    )


def allergen_rollup(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct declared allergens and a nut-free flag for each basket and each aisle."""
    non_voided_scans = scans.filter(~F.col("voided")).select("basket_id", "sku")
    line_items = lookup_join(
        non_voided_scans, products.select("sku", "allergens"), "sku", "inner"
    )
    return (
        _aggregate_allergens("basket", line_items, F.col("basket_id"))
        .unionByName(_aggregate_allergens("aisle", products, F.col("aisle")))
        .withColumns(
            {
                "n_allergens": F.size("allergens"),
                "nut_free": ~F.arrays_overlap("allergens", F.lit(NUT_ALLERGENS)),
            }
        )
    )
