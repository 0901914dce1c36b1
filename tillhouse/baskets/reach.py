"""Estimate coupon e-mail reach from summaries that are mergeable across stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_cents, total
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.tables import sold_scans
from tillhouse.sources.warehouse import Warehouse

REACH_SUMMARIES_TABLE = "coupon_reach_summaries"
BUYER_SKETCHES_TABLE = "buyer_sketches"
# A theta sketch with 2^14 entries is exact up to that many cards, and accurate to about 1% above that.
LOG_SKETCH_SIZE = 14


def get_mailed_cards(homes: DataFrame) -> DataFrame:
    """Return the distinct loyalty IDs with at least one e-mailed home."""
    return (
        homes.filter(F.col("emailed") & F.col("loyalty_id").isNotNull())
        .select("loyalty_id")
        .distinct()
    )


def write_reach_summaries(
    warehouse: Warehouse, scans: DataFrame, mailed_cards: DataFrame
) -> DataFrame:
    """Write per-store theta sketches and spend totals for mailed and unmailed buyers.

    Only distinct card counts need sketches, because a card may be used at several stores. Spend is additive across
    stores and is stored exactly; a sample-based estimate would be skewed by a single outlier such as a courtesy card.
    """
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
    is_reached = F.col("mailed").isNotNull()
    loyalty_id = F.col("loyalty_id")
    summaries = (
        lookup_join(spend, mailed_cards.withColumn("mailed", F.lit(True)), "loyalty_id")
        .groupBy("store_id")
        .agg(
            F.theta_sketch_agg(F.when(is_reached, loyalty_id), LOG_SKETCH_SIZE).alias(
                "reached"
            ),
            F.theta_sketch_agg(F.when(~is_reached, loyalty_id), LOG_SKETCH_SIZE).alias(
                "missed"
            ),
            total("cents", is_reached).alias("reached_spend_cents"),
            total("cents", ~is_reached).alias("missed_spend_cents"),
        )
    )
    with warehouse.commit() as commit:
        return commit.overwrite(REACH_SUMMARIES_TABLE, summaries)


def build_reach_report(summaries: DataFrame, mailed_cards: DataFrame) -> DataFrame:
    """Report reached and missed buyers and spend, per store and chain-wide (null ``store_id``).

    ``touched`` counts the union of buyers and mailed cards.
    """
    chain_summary = summaries.groupBy(F.lit(None).cast("string").alias("store_id")).agg(
        *(
            F.theta_union_agg(name, LOG_SKETCH_SIZE).alias(name)
            for name in ("reached", "missed")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("reached_spend_cents", "missed_spend_cents")
        ),
    )
    reached_buyers = F.theta_sketch_estimate("reached")
    missed_buyers = F.theta_sketch_estimate("missed")
    return summaries.unionByName(chain_summary).select(
        "store_id",
        (reached_buyers + missed_buyers).alias("buyers"),
        (F.col("reached_spend_cents") + F.col("missed_spend_cents")).alias(
            "spend_cents"
        ),
        reached_buyers.alias("reached_buyers"),
        "reached_spend_cents",
        missed_buyers.alias("missed_buyers"),
        "missed_spend_cents",
        (missed_buyers + mailed_cards.agg(F.count("*")).scalar()).alias("touched"),
    )


def write_buyer_sketches(warehouse: Warehouse, scans: DataFrame) -> DataFrame:
    """Write one ``buyers`` theta sketch per store. Sketches ignore duplicates, so no deduplication shuffle is needed."""
    loyalty_scans = scans.filter(~F.col("voided") & F.col("loyalty_id").isNotNull())
    sketches = loyalty_scans.groupBy("store_id").agg(
        F.theta_sketch_agg("loyalty_id", LOG_SKETCH_SIZE).alias("buyers")
    )
    with warehouse.commit() as commit:
        return commit.overwrite(BUYER_SKETCHES_TABLE, sketches)


def estimate_audience_overlap(sketches: DataFrame, audience: DataFrame) -> DataFrame:
    """Estimate buyer overlap with any audience of loyalty cards, per store and chain-wide (null ``store_id``).

    The audience is sketched separately, so it can be defined after the buyer sketches are written. Unlike
    :func:`build_reach_report`, this does not report spend, and is imprecise for stores much smaller than the audience.
    """
    chain_sketch = sketches.groupBy(F.lit(None).cast("string").alias("store_id")).agg(
        F.theta_union_agg("buyers", LOG_SKETCH_SIZE).alias("buyers")
    )
    audience_sketch = audience.agg(
        F.theta_sketch_agg("loyalty_id", LOG_SKETCH_SIZE)
    ).scalar()
    sketch_exprs = {
        "buyers": F.col("buyers"),
        "reached_buyers": F.theta_intersection("buyers", "listed"),
        "missed_buyers": F.theta_difference("buyers", "listed"),
        "touched": F.theta_union("buyers", "listed", LOG_SKETCH_SIZE),
    }
    estimates = [
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_exprs.items()
    ]
    return (
        sketches.unionByName(chain_sketch)
        .withColumn("listed", audience_sketch)
        .select("store_id", *estimates)
    )
