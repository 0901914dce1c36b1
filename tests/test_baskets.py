from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import NOON, assert_rows_equal, table, collect_tuples
from tillhouse.baskets import audiences, jobs, reach, trips, values
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import open_warehouse


@pytest.fixture(scope="module")
def busy_scans(spark):
    """Generate enough single-scan baskets and cards to force sketch compaction. Card 0 has a third of the purchases."""
    return spark.range(150_000).selectExpr(
        "id AS scan_id",
        "id AS basket_id",
        "concat('S', id % 2) AS store_id",
        "TIMESTAMP_NTZ '2026-11-18' + make_dt_interval(int(id % 7)) AS scanned_at",
        "1 AS qty",
        "pmod(hash(id), 9000) AS unit_cents",
        "false AS voided",
        "IF(id % 3 = 0, 0, pmod(xxhash64(id), 80000)) AS loyalty_id",
    )


def _weekly_basket_values(scans):
    baskets = defaultdict(list)
    sales = scans.where("NOT voided").selectExpr(
        "scan_id", "store_id", "basket_id", "scanned_at", "qty", "unit_cents"
    )
    for _, store, basket, scanned_at, qty, cents in set(collect_tuples(sales)):
        baskets[store, basket].append((scanned_at.date(), qty * (cents or 0)))
    weekly_values = defaultdict(list)
    for (store, _), lines in baskets.items():
        day = min(lines)[0]
        for group in (store, None):
            weekly_values[day - timedelta(days=day.weekday()), group].append(
                sum(cents for _, cents in lines)
            )
    return {group: np.array(cents) for group, cents in weekly_values.items()}


@pytest.mark.parametrize("source", ["awkward", "busy_scans"])
def test_sketch_estimates_are_within_rank_error(spark, request, source):
    fixture_value = request.getfixturevalue(source)
    scans = (
        read_table(spark, fixture_value, "scans")
        if source == "awkward"
        else fixture_value
    )
    exact = _weekly_basket_values(scans)
    daily_sketches = values.write_daily_sketches(open_warehouse(spark), scans)
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 25_000

    percentiles = collect_tuples(values.estimate_weekly_percentiles(daily_sketches))
    assert {(week, store): n for week, store, n, *_ in percentiles} == {
        k: len(v) for k, v in exact.items()
    }
    for week, store, _, *estimates in percentiles:
        assert estimates == sorted(estimates)
        for share, estimate in zip((0.5, 0.9, 0.99), estimates):
            cents = exact[week, store]
            assert (
                (cents < estimate).mean() - 0.03
                <= share
                <= (cents <= estimate).mean() + 0.03
            )

    shares = collect_tuples(
        values.estimate_weekly_shares_above(daily_sketches, [0, 3500, 7500])
    )
    assert len(shares) == 3 * len(exact)
    for week, store, threshold, _, share in shares:
        assert share == pytest.approx((exact[week, store] > threshold).mean(), abs=0.03)


def test_sketches_are_exact_below_capacity(spark, awkward):
    exact = _weekly_basket_values(read_table(spark, awkward, "scans")).items()
    quantiles = [
        (
            *group,
            len(cents),
            *np.quantile(cents, [0.5, 0.9, 0.99], method="inverted_cdf"),
        )
        for group, cents in exact
    ]
    assert_rows_equal(jobs.basket_quantile_sketches(spark, awkward), quantiles)
    thresholds = (3500, 5000, 7500)
    shares = [
        (*group, threshold, len(cents), (cents > threshold).mean())
        for group, cents in exact
        for threshold in thresholds
    ]
    assert_rows_equal(jobs.delivery_threshold_shares(spark, awkward), shares)


def test_writing_daily_sketches_is_idempotent(spark):
    warehouse = open_warehouse(spark)
    scans = table(spark, "scans", [dict(unit_cents=5)])
    values.write_daily_sketches(warehouse, scans)
    assert collect_tuples(
        values.estimate_weekly_percentiles(
            values.write_daily_sketches(warehouse, scans)
        ),
        "baskets",
    ) == [(1,), (1,)]


def test_reach_is_within_tolerance_and_spend_is_exact_above_sketch_capacity(
    spark, busy_scans
):
    mailing_list = spark.range(0, 100_000, 2).toDF("loyalty_id")
    report = reach.build_reach_report(
        reach.write_reach_summaries(open_warehouse(spark), busy_scans, mailing_list),
        mailing_list,
    ).collect()
    purchases = busy_scans.select("store_id", "loyalty_id", "unit_cents").toPandas()
    assert {row.store_id for row in report} == {"S0", "S1", None}
    for row in report:
        group_purchases = (
            purchases
            if row.store_id is None
            else purchases[purchases.store_id == row.store_id]
        )
        reached = group_purchases[group_purchases.loyalty_id % 2 == 0]
        missed = group_purchases[group_purchases.loyalty_id % 2 == 1]
        assert (row.reached_spend_cents, row.missed_spend_cents) == (
            reached.unit_cents.sum(),
            missed.unit_cents.sum(),
        )
        assert row.buyers == pytest.approx(
            group_purchases.loyalty_id.nunique(), rel=0.03
        )
        assert row.reached_buyers == pytest.approx(
            reached.loyalty_id.nunique(), rel=0.03
        )
        assert row.touched == pytest.approx(
            50_000 + missed.loyalty_id.nunique(), rel=0.03
        )


def test_new_audience_overlap_is_within_tolerance_above_sketch_capacity(
    spark, busy_scans
):
    sketches = reach.write_buyer_sketches(open_warehouse(spark), busy_scans)
    audience_ids = set(range(0, 100_000, 2))
    overlap = reach.estimate_audience_overlap(
        sketches, spark.range(0, 100_000, 2).toDF("loyalty_id")
    )
    buyer_ids = {
        loyalty_id
        for (loyalty_id,) in collect_tuples(busy_scans.select("loyalty_id").distinct())
    }
    [(_, *estimates)] = collect_tuples(overlap.where("store_id IS NULL"))
    exact = [
        len(buyer_ids),
        len(buyer_ids & audience_ids),
        len(buyer_ids - audience_ids),
        len(buyer_ids | audience_ids),
    ]
    assert estimates == pytest.approx(exact, rel=0.04)


def test_gap_equal_to_session_timeout_does_not_split_trip(spark):
    offsets = [
        timedelta(),
        timedelta(minutes=45),
        timedelta(minutes=90, microseconds=1),
    ]
    scans = table(
        spark,
        "scans",
        [dict(loyalty_id=7, scanned_at=NOON + offset) for offset in offsets],
    )
    assert collect_tuples(trips.sessionize_trips(scans), "trip_no", "scans") == [
        (1, 2),
        (2, 1),
    ]


def test_basket_reports_unpersist_priced_lines(spark, awkward):
    jobs.basket_reports(spark, awkward)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_compact_summaries_estimate_audience_spend_under_heavy_skew(spark):
    scans = spark.range(120_000).selectExpr(
        "id AS scan_id",
        "concat('S', id % 2) AS store_id",
        "id div 3 AS loyalty_id",
        "1 AS qty",
        "IF(id = 0, 20000000, 100) AS unit_cents",
        "false AS voided",
    )
    summaries = audiences.write_spend_summaries(open_warehouse(spark), scans, size=4096)
    assert all(len(cards) < 2 * 4096 for (cards,) in collect_tuples(summaries, "cards"))
    estimates = audiences.estimate_audience_spend(
        summaries, {"fourths": spark.range(0, 80_000, 4).toDF("loyalty_id")}
    )
    all_stores, first_store, _ = (row[2:] for row in collect_tuples(estimates))
    assert all_stores == pytest.approx(
        (10_000, 23e6, 30_000, 9e6, 50_000, 32e6), rel=0.08
    )
    assert first_store == pytest.approx(
        (10_000, 22e6, 30_000, 4e6, 50_000, 26e6), rel=0.08
    )
