"""Analyse sales drivers: price, promotion, weather, foot traffic and one-off store interventions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.demand.series import SERIES_KEYS, weekday_window
from tillhouse.functions.numbers import (
    EPSILON,
    exact,
    is_finite,
    line_cents,
    snap_to_zero,
    two_tailed_normal_p,
    as_long,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import average_rank, value_positions
from tillhouse.operators.scoring import correlation, kendall_tau
from tillhouse.plans.scratch import materialize
from tillhouse.sources.tables import distinct_shelf_days_by_series, distinct_shelf_days


def estimate_price_response(shelf_days: DataFrame) -> DataFrame:
    """Estimate each series' change in units per $1 price cut, with and without controlling for promotion.

    Price cuts and promotions tend to coincide; their effects are ``separable`` only if they aren't perfectly collinear.
    Covariances are computed from exact integer sums, so a constant price has a variance of exactly 0.
    """
    variables = {
        "price": as_long("price_cents"),
        "units": as_long("units"),
        "promo": as_long("on_promo"),
    }
    n_days = F.count("*")

    def covariance(a: str, b: str) -> Column:
        moment = F.sum(exact(variables[a] * variables[b])) * n_days - exact(
            F.sum(variables[a])
        ) * F.sum(variables[b])
        dollar_scale = 100 ** [a, b].count("price")
        return F.try_divide(moment.cast("double"), n_days * (n_days - 1) * dollar_scale)

    moments = {f"var_{a}": covariance(a, a) for a in variables} | {
        f"cov_{a}_{b}": covariance(a, b)
        for a, b in (("price", "units"), ("price", "promo"), ("promo", "units"))
    }
    xx, yy, pp, xy, xp, py = map(F.col, moments)
    determinant = xx * pp - xp * xp
    is_separable = (xx > 0) & (pp > 0) & (determinant > EPSILON * xx * pp)
    return (
        distinct_shelf_days_by_series(
            shelf_days.filter(F.col("price_cents").isNotNull()),
            "price_cents",
            "units",
            "on_promo",
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            n_days.alias("days"),
            *(moment.alias(name) for name, moment in moments.items()),
        )
        .filter("days >= 2")
        .select(
            *SERIES_KEYS,
            "days",
            *(snap_to_zero(name).alias(name) for name in moments),
            snap_to_zero(F.try_divide(-xy, xx)).alias("units_per_dollar_cut"),
            snap_to_zero(F.try_divide(xy, F.sqrt(xx * yy))).alias("price_units_corr"),
            is_separable.alias("separable"),
            snap_to_zero(F.when(is_separable, (xp * py - pp * xy) / determinant)).alias(
                "price_effect"
            ),
            snap_to_zero(F.when(is_separable, (xx * py - xp * xy) / determinant)).alias(
                "promo_effect"
            ),
        )
    )


def estimate_intervention_effects(
    shelf_days: DataFrame, start_date: date, alpha: float = 0.05
) -> DataFrame:
    """Compare each series' units from ``start_date`` with its pre-period weekday means, and z-test the difference.

    Series with no pre-period residual variance, or with a weekday not observed in the pre-period, are excluded.
    """
    is_post_period = F.col("sale_date") >= start_date
    units = F.col("units")
    baseline = F.col("expectation")
    effect = F.col("absolute_effect")
    p_value = F.col("p")
    return (
        distinct_shelf_days_by_series(shelf_days, "units")
        .withColumn(
            "expectation", F.avg(F.when(~is_post_period, units)).over(weekday_window())
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count_if(is_post_period).alias("post_days"),
            F.sum(F.when(is_post_period, baseline)).alias("expected_units"),
            snap_to_zero(F.sum(F.when(is_post_period, units - baseline))).alias(
                "absolute_effect"
            ),
            F.stddev_samp(F.when(~is_post_period, units - baseline)).alias("sigma"),
            F.bool_and(baseline.isNotNull()).alias("comparable"),
        )
        .filter("sigma > 0 AND post_days > 0 AND comparable")
        .withColumn("z", effect / (F.col("sigma") * F.sqrt("post_days")))
        .withColumn("p", two_tailed_normal_p(F.col("z")))
        .select(
            *SERIES_KEYS,
            "post_days",
            "expected_units",
            effect,
            snap_to_zero(F.try_divide(effect, "expected_units")).alias(
                "relative_effect"
            ),
            F.round(p_value, 4).alias("p_value"),
            F.when(p_value >= alpha, "no effect")
            .when(effect > 0, "lift")
            .otherwise("drop")
            .alias("verdict"),
        )
    )


def _store_day_drivers(shelf_days: DataFrame) -> DataFrame:
    """Return one row per store-day and non-null ``driver``, with its ``value`` and the day's ``revenue``."""
    drivers = {
        "max_temp_c": F.max(F.when(is_finite("max_temp_c"), F.col("max_temp_c"))),
        "foot_traffic": F.max("foot_traffic").cast("double"),
        "promo_share": F.count_if("on_promo") / F.count("*"),
    }
    return (
        distinct_shelf_days(
            shelf_days, "units", "price_cents", "on_promo", "max_temp_c", "foot_traffic"
        )
        .groupBy("store_id", "sale_date")
        .agg(
            F.sum(line_cents("units", "price_cents")).cast("double").alias("revenue"),
            *(value.alias(name) for name, value in drivers.items()),
        )
        .unpivot(["store_id", "revenue"], list(drivers), "driver", "value")
        .dropna(subset="value")
    )


def compute_revenue_correlations(shelf_days: DataFrame) -> DataFrame:
    """Correlate daily store revenue with temperature, foot traffic and the share of products on promotion.

    Pearson and Spearman are computed per store and pooled (null ``store_id``). Pooled Spearman uses within-store ranks
    to control for store size; ``SPEARMAN_NO_DIMS`` ranks all store-days together.
    """
    corr_cols = ["revenue", "value"]
    store_days = materialize(_store_day_drivers(shelf_days), "store-days")

    def rank_in_store(name: str) -> Column:
        window = Window.partitionBy("store_id", "driver").orderBy(name)
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    def correlate(method: str, pairs: DataFrame, per_store: bool = True) -> DataFrame:
        grouping_sets = (
            [["store_id", "driver"], ["driver"]] if per_store else [["driver"]]
        )
        return (
            pairs.groupingSets(grouping_sets, "store_id", "driver")
            .agg(
                F.count("*").alias("segment_size"),
                correlation(*corr_cols).alias("correlation"),
            )
            .select(F.lit(method).alias("method"), "*")
        )

    positions = value_positions(
        store_days.unpivot("driver", corr_cols, "side", "number"),
        ["driver", "side"],
        "number",
    )
    global_ranks = store_days
    for name in corr_cols:
        ranks = positions.filter(F.col("side") == name).select(
            "driver", F.col("number").alias(name), average_rank()
        )
        global_ranks = lookup_join(
            global_ranks, ranks.toDF("driver", name, "rank"), ["driver", name]
        )
        global_ranks = global_ranks.withColumn(name, F.col("rank")).drop("rank")
    return (
        correlate("PEARSON", store_days)
        .unionByName(
            correlate(
                "SPEARMAN",
                store_days.withColumns(
                    {name: rank_in_store(name) for name in corr_cols}
                ),
            )
        )
        .unionByName(correlate("SPEARMAN_NO_DIMS", global_ranks, per_store=False))
    )


def revenue_concordance(shelf_days: DataFrame) -> DataFrame:
    """Compute Kendall's tau between each store's daily revenue and each sales driver.

    Tau depends only on whether pairs of days are concordant or discordant, so it is robust to outliers. The collected
    arrays are bounded because each store and driver has at most one value per calendar day.
    """
    observations = F.collect_list(F.struct("revenue", "value")).alias("days")
    return (
        _store_day_drivers(shelf_days)
        .groupBy("store_id", "driver")
        .agg(observations)
        .select(
            "store_id",
            "driver",
            as_long(F.size("days")).alias("segment_size"),
            kendall_tau("days.revenue", "days.value").alias("tau"),
        )
    )
