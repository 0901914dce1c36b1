"""Price books built from the head office price change feed.

The feed has layers (``chain``, ``promo``, ``region:...``, ``store:...``), and may restate a date in a later batch.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents
from tillhouse.operators.as_of import max_as_of
from tillhouse.operators.history import bitemporal_spans, span_contains
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import sold_scans


def _price_precedence() -> Column:
    """Return the sort key for a SKU's price changes: effective date, then batch, then price. The maximum applies."""
    return F.struct("effective_date", "feed_batch", "price_cents")


def get_prices_as_of(price_feed: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``price_cents`` in effect on ``as_of_date`` per layer and SKU."""
    effective_changes = price_feed.filter(F.col("effective_date") <= as_of_date)
    return effective_changes.groupBy("layer", "sku").agg(
        F.max(_price_precedence())["price_cents"].alias("price_cents")
    )


def get_latest_announced_prices(price_feed: DataFrame) -> DataFrame:
    """Return the latest announced price, the previous price and the number of effective dates per layer and SKU."""
    history_window = Window.partitionBy("layer", "sku").orderBy("effective_date")
    return (
        price_feed.groupBy("layer", "sku", "effective_date")
        .agg(F.max(_price_precedence())["price_cents"].alias("price_cents"))
        .withColumn("previous_cents", F.lag("price_cents").over(history_window))
        .groupBy("layer", "sku")
        .agg(
            F.max("effective_date").alias("effective_date"),
            *(
                F.max_by(name, "effective_date").alias(name)
                for name in ("price_cents", "previous_cents")
            ),
            F.count("*").alias("changes"),
        )
    )


def compute_basket_totals(
    scans: DataFrame, prices: DataFrame, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute basket totals for each named search path, a list of price layers in priority order.

    Returns ``<name>_cents`` and ``<name>_unpriced`` (the number of unpriced lines) per path. Paths are resolved before
    the join, so the scans are joined only once regardless of the number of paths and layers.
    """

    def resolve_price(path: Sequence[str]) -> Column:
        return F.min_by(
            "price_cents",
            F.nullifzero(F.array_position(F.lit(list(path)), F.col("layer"))),
        )

    price_book = (
        prices.filter(
            F.col("layer").isin(
                sorted({layer for path in paths.values() for layer in path})
            )
        )
        .groupBy("sku")
        .agg(
            *(
                resolve_price(path).alias(f"{name}_price")
                for name, path in paths.items()
            )
        )
    )
    return (
        lookup_join(
            sold_scans(scans, "store_id", "basket_id", "sku", "qty"), price_book, "sku"
        )
        .groupBy("store_id", "basket_id")
        .agg(
            *(
                F.sum(line_cents(price=f"{name}_price")).alias(f"{name}_cents")
                for name in paths
            ),
            *(
                F.count_if(F.col(f"{name}_price").isNull()).alias(f"{name}_unpriced")
                for name in paths
            ),
        )
    )


def _aggregate_daily_units(scans: DataFrame) -> DataFrame:
    return (
        sold_scans(scans.filter(F.col("sku").isNotNull()), "sku", "scanned_at", "qty")
        .groupBy("sku", F.to_date("scanned_at").alias("sale_date"))
        .agg(F.sum("qty").alias("units"))
    )


def compare_price_revisions(
    scans: DataFrame, price_feed: DataFrame, feed_start: date
) -> DataFrame:
    """For each SKU and sale date, compare that date's chain price as known at the time and as known now.

    Batch ``n`` was sent ``n`` days after ``feed_start``, so a change became visible on the later of its send date and
    its effective date.
    """
    sales = _aggregate_daily_units(scans)
    visible_from = {
        "then": F.greatest(
            "effective_date", F.date_add(F.lit(feed_start), "feed_batch")
        ),
        "now": F.col("effective_date"),
    }
    chain_prices = price_feed.filter(F.col("layer") == "chain")
    then = F.col("then.price_cents")
    now = F.col("now.price_cents")
    return max_as_of(
        sales, chain_prices, ["sku"], "sale_date", _price_precedence(), visible_from
    ).select(
        *sales.columns,
        then.alias("then_cents"),
        now.alias("now_cents"),
        (~then.eqNullSafe(now)).alias("revised"),
    )


def build_bitemporal_price_history(price_feed: DataFrame) -> DataFrame:
    """Build in a single batch the same bitemporal history that the price stream maintains incrementally."""
    changes = price_feed.groupBy("layer", "sku", "effective_date", "feed_batch").agg(
        F.max("price_cents").alias("price_cents")
    )
    return bitemporal_spans(
        changes, ["layer", "sku"], "feed_batch", "effective_date", "price_cents"
    )


def join_sales_to_price_history(
    scans: DataFrame, history: DataFrame, feed_start: date
) -> DataFrame:
    """Point-in-time join daily sales per SKU to the chain price history as it was known on the sale date.

    ``from_batch`` is the feed batch that announced the price, and ``to_batch`` the one that superseded it or changed
    its dates. Both sides have at most one row per SKU, day and batch, so best sellers do not skew the join.
    """
    sales = _aggregate_daily_units(scans)
    sale_date = F.col("sale_date")
    chain_history = history.filter(F.col("layer") == "chain").withColumnRenamed(
        "sku", "priced_sku"
    )
    sale_batch = F.datediff(sale_date, F.lit(feed_start))
    is_valid = span_contains("start_date", "end_date", sale_date) & span_contains(
        "from_batch", "to_batch", sale_batch
    )
    return sales.join(
        chain_history, (F.col("sku") == F.col("priced_sku")) & is_valid, "left"
    ).drop("layer", "priced_sku")
