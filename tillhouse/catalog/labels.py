"""Shelf label unit prices, unit price rankings, and token estimates for generating label descriptions."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.named import PACK_SIZE
from tillhouse.functions.numbers import (
    divide_half_up,
    divide_toward_zero,
    exact,
    rounded_ratio,
    to_scaled_decimal,
    as_long,
)
from tillhouse.functions.text import estimate_token_count
from tillhouse.operators.ranking import number_rows
from tillhouse.plans.partitions import spread

# Candidate prompt templates for shelf label descriptions. Placeholders are product column names.
PROMPT_TEMPLATES = {
    "short": "Tag line for {name} ({brand}, {category}): {ingredients}",
    "verbose": (
        "Write one friendly sentence for a shelf label, using only these facts. "
        "Name: {name}. Maker: {brand}. Section: {category}. Made from: {ingredients}."
    ),
}


def build_unit_labels(products: DataFrame) -> DataFrame:
    """Return the price and promotional saving in dollars per 100 g, truncated toward zero so neither is overstated.

    ``unit_rounded`` is the conventionally rounded unit price, for comparison.
    """

    def to_dollars_per_100g(cents: Column) -> Column:
        return to_scaled_decimal(divide_toward_zero(100 * cents, "pack_g"), 12)

    price = as_long("price_cents")
    return products.filter("pack_g > 0").select(
        "sku",
        to_dollars_per_100g(price).alias("unit_label"),
        rounded_ratio(price, "pack_g", 12, 2).alias("unit_rounded"),
        to_dollars_per_100g(F.col("promo_cents") - price).alias("saving_label"),
        F.concat(F.lit("$"), to_dollars_per_100g(price), F.lit(" / 100 g")).alias(
            "label_text"
        ),
    )


def _with_pack_size(products: DataFrame, *columns: str) -> DataFrame:
    return products.withColumn(
        "pack", PACK_SIZE.call(products.sparkSession, "pack_label")
    ).select(*columns, "pack.*")


def build_pack_labels(products: DataFrame, tolerance_pct: int = 20) -> DataFrame:
    """Format each product's price per 100 g, 100 ml or piece, based on its free-text pack size.

    ``weight_agrees`` validates the parsed size against the measured weight, treating 1 ml as 1 g. Labels where it is
    false need manual review before use; it is null when there is nothing to compare.
    """
    unit = F.col("unit")
    quantity = F.when(F.col("base_qty") > 0, F.col("base_qty"))
    cents = divide_half_up(
        as_long("price_cents") * F.when(unit == "ct", 1).otherwise(100), quantity
    )
    unit_suffix = F.when(unit == "ct", " each").otherwise(
        F.concat(F.lit(" / 100 "), unit)
    )
    pack_weight = F.when((unit != "ct") & (F.col("pack_g") > 0), exact("pack_g"))
    return _with_pack_size(products, "sku", "price_cents", "pack_g").select(
        "sku",
        "base_qty",
        unit,
        F.concat(F.lit("$"), to_scaled_decimal(cents, 14), unit_suffix).alias(
            "label_text"
        ),
        (
            100 * F.abs(F.col("base_qty") - pack_weight) <= tolerance_pct * pack_weight
        ).alias("weight_agrees"),
    )


def score_pack_labels(labels: DataFrame) -> DataFrame:
    """Score the output of :func:`build_pack_labels` per unit. Unparseable pack sizes fall under the null unit."""
    return labels.groupBy("unit").agg(
        F.count("*").alias("products"),
        F.count("label_text").alias("labelled"),
        F.count("weight_agrees").alias("checked"),
        F.avg(F.col("weight_agrees").cast("double")).alias("agreement"),
    )


def rank_by_unit_price(products: DataFrame) -> DataFrame:
    """Parse each pack label and rank products by price per 100 g, 100 ml or piece, reported in tenths of a cent.

    Ranks are partitioned by category and unit. Products with an unparseable label get a null price and rank.
    """
    quantity = F.when(F.col("base_qty") > 0, F.col("base_qty"))
    tenth_cents = as_long("price_cents") * F.when(F.col("unit") == "ct", 10).otherwise(
        1000
    )
    unit_prices = (
        _with_pack_size(products, "sku", "category", "price_cents")
        .withColumns(
            {
                "tenth_cents_per": divide_half_up(tenth_cents, quantity),
                "exact": tenth_cents / quantity,
            }
        )
        .withColumn("priced", quantity.isNotNull())
    )
    return number_rows(
        unit_prices, ["category", "unit", "priced"], ["exact", "sku"], "place"
    ).select(
        "sku",
        "category",
        "base_qty",
        "unit",
        "tenth_cents_per",
        F.when(F.col("priced"), F.col("place").cast("int")).alias("value_rank"),
    )


def fill_template(template: str) -> Column:
    """Substitute each row's values into a template's ``{column}`` placeholders, rendering nulls as empty strings."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts += [F.lit(text), F.col(field)] if field else [F.lit(text)]
    return F.concat_ws("", *parts)


def estimate_token_budget(
    products: DataFrame,
    templates: Mapping[str, str] = PROMPT_TEMPLATES,
    baseline: str = "verbose",
) -> DataFrame:
    """Estimate each template's token usage at one prompt per product, and its saving relative to ``baseline``."""
    token_counts = [
        F.struct(
            F.lit(name).alias("template"),
            estimate_token_count(fill_template(template)).alias("cost"),
        )
        for name, template in templates.items()
    ]
    fields = {
        field
        for template in templates.values()
        for _, field, _, _ in Formatter().parse(template)
        if field
    }
    budgets = (
        spread(products.select(*sorted(fields | {"sku"})))
        .select("sku", F.inline(F.array(*token_counts)))
        .groupBy("template")
        .agg(
            F.count("*").alias("prompts"),
            F.sum("cost").alias("tokens"),
            F.max("cost").alias("max_tokens"),
            F.max(F.struct("cost", "sku"))["sku"].alias("max_sku"),
        )
    )
    # With one row per template, collect_list is bounded and avoids a second pass for the baseline.
    collected_budgets = budgets.agg(
        F.collect_list(F.struct("*")).alias("budgets"),
        F.max(F.when(F.col("template") == baseline, F.col("tokens"))).alias("baseline"),
    )
    saving = 100 * (1 - F.try_divide("tokens", "baseline"))
    return (
        collected_budgets.select(F.inline("budgets"), "baseline")
        .withColumn("saving_pct", saving)
        .drop("baseline")
    )
