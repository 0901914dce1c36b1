"""Flyer offers: find qualifying deals and apply discounts to baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import divide_down, divide_half_up, total, as_long
from tillhouse.operators.joins import join_in_tiles, lookup_join
from tillhouse.operators.ranking import medians
from tillhouse.plans.scratch import materialize
from tillhouse.sources.tables import sold_scans

OFFER_KEYS = ["sku", "kind", "amount", "min_qty"]
STORES_PER_PAGE = 32


def filter_qualifying_deals(
    flyers: DataFrame,
    products: DataFrame,
    min_saving_cents: int = 75,
    max_cents_per_kg: int = 1200,
) -> DataFrame:
    """Return percent-off offers that meet the savings and price-per-kg thresholds. Each step rounds to whole cents."""
    pct_offers = (
        flyers.select("flyer_id", F.inline("slots"))
        .filter((F.col("kind") == "pct") & F.col("amount").between(0, 100))
        .select("flyer_id", "sku", F.col("amount").alias("ad_pct"))
    )
    valid_products = products.filter("price_cents > 0 AND pack_g > 0").select(
        "sku", "price_cents", "pack_g", "tax_bp"
    )
    promo_price = F.col("promo_cents")
    return (
        lookup_join(pct_offers, valid_products, "sku", "inner")
        .withColumn(
            "promo_cents",
            divide_half_up(as_long("price_cents") * (100 - F.col("ad_pct")), 100),
        )
        .withColumns(
            {
                "saving_cents": F.col("price_cents") - promo_price,
                "cents_per_kg": divide_half_up(promo_price * 1000, "pack_g"),
                "checkout_cents": divide_half_up(
                    promo_price * (10_000 + as_long("tax_bp")), 10_000
                ),
            }
        )
        .filter(
            (F.col("saving_cents") >= min_saving_cents)
            & (F.col("cents_per_kg") <= max_cents_per_kg)
        )
        .drop("pack_g", "tax_bp")
        .distinct()
    )


def distinct_offers(flyers: DataFrame) -> DataFrame:
    """Drop offers with null fields and deduplicate the rest, counting each offer's flyer slots as ``listings``."""
    return (
        flyers.select(F.inline("slots"))
        .dropna()
        .groupBy(*OFFER_KEYS)
        .agg(F.count("*").alias("listings"))
    )


def count_offers(offers: DataFrame) -> DataFrame:
    """Return the raw and distinct offer counts from the output of :func:`distinct_offers`."""
    return offers.agg(
        total("listings").alias("raw_offers"), F.count("*").alias("distinct_offers")
    )


def _discount(kind: Column, amount: Column, min_qty: Column) -> Column:
    """Return an offer's discount on a line item with ``qty`` and ``gross``, or null if the offer doesn't apply."""
    percent_off = divide_down(F.col("gross") * amount, 100)
    cents_off = as_long(amount) * F.col("qty")
    return F.when(
        F.col("qty") >= min_qty,
        F.when(kind == "pct", percent_off).when(kind == "off", cents_off),
    )


def _select_candidate_offers(offers: DataFrame) -> DataFrame:
    """Collect per SKU only the offers that could give the largest discount, regardless of the number of flyers.

    The discount is monotonic in the amount, so each kind and minimum quantity needs only its min and max amounts.
    """
    return (
        offers.groupBy("sku", "kind", "min_qty")
        .agg(
            F.array_distinct(F.array(F.min("amount"), F.max("amount"))).alias(
                "extremes"
            )
        )
        .withColumn("amount", F.explode("extremes"))
        .groupBy("sku")
        .agg(F.collect_list(F.struct("kind", "amount", "min_qty")).alias("offers"))
    )


def _is_store_layer() -> Column:
    return F.col("layer").startswith("store:")


def _compute_page_counts(prices: DataFrame) -> DataFrame:
    """Return the number of ``pages`` (hash buckets of store prices) for SKUs that need more than one.

    Non-store prices are replicated to every page, so the page size is at least the number of those prices. The result
    is keyed by SKU hash to keep it small; a hash collision only makes SKUs share a page count.
    """
    page_size = F.greatest(F.count_if(~_is_store_layer()), F.lit(STORES_PER_PAGE))
    return (
        prices.groupBy(F.xxhash64("sku").alias("sku_hash"))
        .agg(F.ceil(F.count_if(_is_store_layer()) / page_size).alias("pages"))
        .filter("pages > 1")
    )


def _join_page_counts(df: DataFrame, page_counts: DataFrame) -> DataFrame:
    return df.join(page_counts, F.xxhash64("sku") == F.col("sku_hash"), "left").drop(
        "sku_hash"
    )


def _page(store_layer: Column) -> Column:
    return F.zeroifnull(F.pmod(F.xxhash64(store_layer), F.col("pages")))


def _build_price_pages(prices: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Build a layer-to-price map per SKU and ``page``, covering the chain, all regions and that page's stores."""
    all_pages = F.sequence(F.lit(0), F.zeroifnull(F.col("pages") - 1))
    target_pages = F.when(_is_store_layer(), F.array(_page(F.col("layer")))).otherwise(
        all_pages
    )
    return (
        _join_page_counts(prices, page_counts)
        .withColumn("page", F.explode(target_pages))
        .groupBy("sku", "page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("layer", "price_cents"))).alias(
                "prices"
            )
        )
    )


def priced_lines(
    scans: DataFrame, prices: DataFrame, stores: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the purchased line items that have a price, with their ``gross`` value and largest ``discount``.

    ``prices`` has one row per layer and SKU. Price precedence is store, then region, then chain. Offers don't stack.
    Prices and offers are pre-aggregated per SKU, so joining them shuffles the line items only once. SKUs with many
    store-level prices are split across pages (hash buckets), so row size doesn't grow with the number of stores.
    """
    layer = F.col("layer")
    prices = prices.filter(
        _is_store_layer() | layer.startswith("region:") | (layer == "chain")
    )
    # Materialize the page counts so Spark knows their size and can broadcast them when small, avoiding a shuffle.
    page_counts = materialize(_compute_page_counts(prices), "page-counts")
    price_book = lookup_join(
        _build_price_pages(prices, page_counts), _select_candidate_offers(offers), "sku"
    )

    store_layer = F.concat(F.lit("store:"), "store_id")
    region_layer = F.concat(F.lit("region:"), "region")
    lines = sold_scans(
        scans.filter(F.col("qty") > 0), "store_id", "basket_id", "sku", "qty"
    )
    lines = lookup_join(
        lines.filter(F.col("store_id").isNotNull()),
        stores.select("store_id", "region"),
        "store_id",
    )
    lines = _join_page_counts(lines, page_counts).withColumn("page", _page(store_layer))
    # A shuffle hash join avoids sorting the lines. Pages are small and have unique keys, so they partition evenly.
    lines = lookup_join(
        lines, price_book.hint("shuffle_hash"), ["sku", "page"], "inner"
    )
    price = F.coalesce(
        *(
            F.try_element_at("prices", key)
            for key in (store_layer, region_layer, F.lit("chain"))
        )
    )
    discounts = F.transform(
        "offers",
        lambda offer: _discount(offer["kind"], offer["amount"], offer["min_qty"]),
    )
    return (
        lines.withColumn("gross", as_long("qty") * price)
        .filter(F.col("gross").isNotNull())
        .withColumn("discount", F.greatest(F.array_max(discounts), F.lit(0)))
        .select("store_id", "basket_id", "sku", "qty", "gross", "discount")
    )


def compute_store_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`priced_lines` per store, including the exact median net basket value."""
    baskets = lines.groupBy("store_id", "basket_id").agg(
        F.sum("gross").alias("gross_cents"),
        F.sum("discount").alias("discount_cents"),
        F.count_if(F.col("discount") > 0).alias("discounted_lines"),
    )
    net = F.col("gross_cents") - F.col("discount_cents")
    baskets = materialize(baskets, "priced-baskets").withColumn("net_cents", net)
    sums = [
        F.sum(name).alias(name)
        for name in ("gross_cents", "discount_cents", "net_cents", "discounted_lines")
    ]
    totals = baskets.groupBy("store_id").agg(F.count("*").alias("baskets"), *sums)
    return totals.join(
        medians(baskets, ["store_id"], "net_cents", "median_basket_cents"), "store_id"
    )


def count_offer_hits(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Count each distinct offer's eligible line items and its ``hits``, those where no other offer was better.

    Line items are pre-aggregated by SKU, quantity and value before the join.
    """
    line_counts = lines.groupBy("sku", "qty", "gross", "discount").agg(
        F.count("*").alias("lines")
    )
    joined = join_in_tiles(offers, materialize(line_counts, "alike-lines"), "sku")
    offer_discount = _discount(F.col("kind"), F.col("amount"), F.col("min_qty"))
    return (
        joined.unionByName(offers, allowMissingColumns=True)
        .groupBy(*offers.columns)
        .agg(
            total("lines", offer_discount.isNotNull()).alias("eligible_lines"),
            total(
                "lines", (offer_discount > 0) & (offer_discount == F.col("discount"))
            ).alias("hits"),
        )
    )
