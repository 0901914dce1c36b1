"""Catalog jobs that read the chain's tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog import labels, nutrition, translation, upkeep
from tillhouse.operators.scoring import find_label_errors, multi_label_scores
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse

NEW_PRODUCT_CUTOFF = date(2026, 10, 1)


def product_key_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = NEW_PRODUCT_CUTOFF,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to barcodes across two loads: existing products, then the full catalog."""
    products, scans = read_tables(spark, data_dir, "products", "scans")
    warehouse = open_warehouse(spark, warehouse_dir)
    upkeep.load_barcodes(
        warehouse, products.filter(F.col("listed_on") < new_from), load_no=1
    )
    upkeep.load_barcodes(warehouse, products, load_no=2)
    upkeep.write_scan_facts(warehouse, scans)
    return upkeep.join_master_with_sales(warehouse)


def catalog_backfill(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the catalog table and backfill an ingredient count and a nut warning for every product."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        commit.overwrite(upkeep.CATALOG_TABLE, read_table(spark, data_dir, "products"))
    catalog = upkeep.backfill_tag_columns(warehouse)
    return catalog.select(
        "sku", "name", "ingredients", "price_cents", "ingredient_count", "nut_warning"
    )


def product_payload_slimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip nulls from supplier payloads and measure the remaining content of each."""
    return upkeep.strip_payload_nulls(read_table(spark, data_dir, "products")).drop(
        "payload"
    )


def product_payload_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total supplier payload size in bytes before and after stripping nulls."""
    return upkeep.summarise_payload_savings(
        upkeep.strip_payload_nulls(read_table(spark, data_dir, "products"))
    )


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nutrition metrics per category, comparing organic and conventional products."""
    return nutrition.compute_category_scores(read_table(spark, data_dir, "products"))


def health_predictor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the organic label and the nutrition grade as predictors of a product's health score."""
    return nutrition.evaluate_health_predictors(read_table(spark, data_dir, "products"))


def shelf_badge_classifier(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """Predict diet badges for new products with a model trained on the ingredients of existing products."""
    products = read_table(spark, data_dir, "products")
    return nutrition.predict_labels_from_ingredients(
        products, new_from, "badges", nutrition.BADGES, "badge"
    )


def shelf_badge_mistakes(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """List the model's false negatives and false positives for each new product with declared badges."""
    return find_label_errors(
        shelf_badge_classifier(spark, data_dir, new_from=new_from), "sku", "badge"
    )


def shelf_badge_scores(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """Compute micro-averaged precision, recall and F1, and product-level exact matches, for the badge model."""
    return multi_label_scores(shelf_badge_mistakes(spark, data_dir, new_from=new_from))


def allergen_flag_classifier(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """Predict allergen flags for new products with a model trained on the ingredients of existing products."""
    products = read_table(spark, data_dir, "products")
    return nutrition.predict_labels_from_ingredients(
        products, new_from, "allergens", nutrition.ALLERGENS, "allergen"
    )


def allergen_flag_mistakes(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """List the model's false negatives and false positives for each new product with declared allergens."""
    return find_label_errors(
        allergen_flag_classifier(spark, data_dir, new_from=new_from), "sku", "allergen"
    )


def allergen_flag_scores(
    spark: SparkSession, data_dir: str, *, new_from: date = NEW_PRODUCT_CUTOFF
) -> DataFrame:
    """Compute micro-averaged precision, recall and F1, and product-level exact matches, for the allergen model."""
    return multi_label_scores(
        allergen_flag_mistakes(spark, data_dir, new_from=new_from)
    )


def unit_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unit-price labels, truncated to the cent so that neither price nor saving is overstated."""
    return labels.build_unit_labels(read_table(spark, data_dir, "products"))


def pack_price_labels(
    spark: SparkSession, data_dir: str, *, tolerance_pct: int = 20
) -> DataFrame:
    """Build price labels per 100 g, 100 ml or piece from free-text pack sizes, validated against measured weight."""
    return labels.build_pack_labels(
        read_table(spark, data_dir, "products"), tolerance_pct
    )


def pack_price_label_scores(
    spark: SparkSession, data_dir: str, *, tolerance_pct: int = 20
) -> DataFrame:
    """Report how many pack sizes were parsed and how often they match the measured weight."""
    return labels.score_pack_labels(
        pack_price_labels(spark, data_dir, tolerance_pct=tolerance_pct)
    )


def pack_size_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text pack sizes and rank products by unit price within each category."""
    return labels.rank_by_unit_price(read_table(spark, data_dir, "products"))


def prompt_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tokens needed to generate a description for every product with each prompt template."""
    return labels.estimate_token_budget(read_table(spark, data_dir, "products"))


def tag_translation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of the agency's Spanish tags preserves numbers, names the product and differs from the source."""
    tag_checks = translation.check_tags(read_table(spark, data_dir, "products"))
    return tag_checks.select("sku", "numbers_kept", "product_word", "changed")


def shelf_tag_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate English tags to Spanish using a translation memory built from the agency's valid translations."""
    products = read_table(spark, data_dir, "products")
    return translation.translate_tags(
        products, translation.build_phrase_table(products)
    )
