"""Estimate spend for any audience of loyalty cards from precomputed, audience-independent store summaries.

Each summary is a sample of a store's cards with their spend. A card has the same uniform hash in all stores and is
sampled if that hash is below its inclusion probability (``chance``): the store's base sampling ``rate``, or higher for
a card with a large share of the spend. Distinct counts use the cards that hash below the base rate, which merge across
stores like a theta sketch. Spend estimates use inverse probability weighting, so an outlier such as a courtesy card
with a third of the revenue is always sampled and has a weight of one.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents, total
from tillhouse.operators.joins import lookup_join, with_group_aggregates
from tillhouse.plans.scratch import materialize
from tillhouse.sources.tables import sold_scans
from tillhouse.sources.warehouse import Warehouse

SPEND_SUMMARIES_TABLE = "buyer_spend_summaries"
# A summary is exact up to this many cards and holds at most about twice as many. Above this size, error is about 1%.
SUMMARY_SAMPLE_SIZE = 8192


def _uniform_card_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("loyalty_id"), 11) / 2.0**53


def write_spend_summaries(
    warehouse: Warehouse, scans: DataFrame, size: int = SUMMARY_SAMPLE_SIZE
) -> DataFrame:
    """Write one row per store: its sampling ``rate`` and sampled ``cards``, each with ``cents`` and ``chance``."""
    spend = (
        sold_scans(
            scans.filter(F.col("loyalty_id").isNotNull()),
            "store_id",
            "loyalty_id",
            "qty",
            "unit_cents",
        )
        .groupBy("store_id", "loyalty_id")
        .agg(F.sum(line_cents()).alias("cents"))
    )
    store_aggs = F.least(size / F.count("*"), F.lit(1.0)).alias("rate"), F.sum(
        F.abs("cents")
    ).alias("turnover")
    inclusion_prob = F.least(
        F.greatest("rate", size * F.try_divide(F.abs("cents"), "turnover")), F.lit(1.0)
    )
    summaries = (
        with_group_aggregates(spend, ["store_id"], *store_aggs)
        .filter(_uniform_card_hash() < inclusion_prob)
        .groupBy("store_id", "rate")
        .agg(
            F.collect_list(
                F.struct("loyalty_id", "cents", inclusion_prob.alias("chance"))
            ).alias("cards")
        )
    )
    with warehouse.commit() as commit:
        return commit.overwrite(SPEND_SUMMARIES_TABLE, summaries)


def _weighted_cards(summaries: DataFrame) -> DataFrame:
    """Return sampled cards with weighted ``buyers`` and ``cents``, per store and chain-wide (null ``store_id``)."""
    weighted_cents = F.when(
        F.col("chance") < 1, F.round(F.col("cents") / F.col("chance")).cast("long")
    )
    cards = summaries.select("store_id", "rate", F.inline("cards")).withColumn(
        "cents", F.coalesce(weighted_cents, "cents")
    )
    chain_cards = cards.groupBy("loyalty_id").agg(F.sum("cents").alias("cents"))
    combined = cards.unionByName(
        chain_cards.withColumn("rate", summaries.agg(F.min("rate")).scalar()),
        allowMissingColumns=True,
    )
    buyer_weight = F.when(_uniform_card_hash() < F.col("rate"), 1 / F.col("rate"))
    return combined.select(
        "store_id", "loyalty_id", "cents", buyer_weight.alias("buyers")
    )


def estimate_audience_spend(
    summaries: DataFrame, audiences: Mapping[str, DataFrame]
) -> DataFrame:
    """Estimate reached and missed buyers and spend for each audience, per store and chain-wide.

    ``audiences`` maps each name to a DataFrame with a ``loyalty_id`` column. ``touched`` counts the union of buyers
    and audience members. Estimates use the summaries without rereading the scans.
    """
    labeled = (
        cards.select("loyalty_id", F.lit(name).alias("audience"))
        for name, cards in audiences.items()
    )
    members = reduce(DataFrame.unionByName, labeled).dropna().groupBy("loyalty_id")
    members = materialize(
        members.agg(F.collect_set("audience").alias("member_of")), "audiences"
    )
    audience_sizes = members.agg(
        F.array(
            *(F.count_if(F.array_contains("member_of", name)) for name in audiences)
        )
    ).scalar()
    is_reached = F.array_contains("member_of", F.col("audience")).eqNullSafe(True)

    def estimate_buyers(condition: Column) -> Column:
        return F.round(total("buyers", condition)).cast("long")

    return (
        lookup_join(_weighted_cards(summaries), members, "loyalty_id")
        .select("*", F.posexplode(F.lit(list(audiences))).alias("number", "audience"))
        .groupBy("number", "audience", "store_id")
        .agg(
            estimate_buyers(is_reached).alias("reached_buyers"),
            total("cents", is_reached).alias("reached_spend_cents"),
            estimate_buyers(~is_reached).alias("missed_buyers"),
            total("cents", ~is_reached).alias("missed_spend_cents"),
        )
        .withColumn("touched", F.col("missed_buyers") + F.get(audience_sizes, "number"))
        .withColumn(
            "touched_spend_cents",
            F.col("reached_spend_cents") + F.col("missed_spend_cents"),
        )
        .drop("number")
    )
