"""Test jobs on small inputs against expected results calculated by hand from each job's requirements."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import NOON, assert_rows_equal, write_tables
from tillhouse.registry import get_all_jobs

JOBS = get_all_jobs()


def november_date(day):
    return date(2026, 11, 1) + timedelta(days=day - 1)


def make_sales_rows(units_by_day, **extra_fields):
    return [
        dict(sale_date=november_date(day), units=units, **extra_fields)
        for day, units in units_by_day.items()
    ]


PRODUCTS = [
    dict(
        sku="A",
        barcode="1",
        price_cents=100,
        aisle="a",
        department="dairy",
        facings=2,
        allergens=["milk"],
    ),
    dict(
        sku="B",
        barcode="1",
        price_cents=400,
        aisle="a",
        department="dairy",
        facings=3,
        allergens=["peanuts", None],
    ),
]
# A Monday basket with a duplicate scan and an unknown product, a Sunday basket, and a voided scan.
SCANS = [
    *[dict(scan_id=1, sku="A", barcode="1", qty=2, unit_cents=100)] * 2,
    dict(scan_id=2, sku="B", unit_cents=400),
    dict(scan_id=3, sku="X", barcode="9", unit_cents=50),
    dict(scan_id=4, sku="A", basket_id=2, scanned_at=NOON - timedelta(days=1)),
    dict(scan_id=5, sku="B", qty=9, unit_cents=400, voided=True),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, tables))


@pytest.mark.parametrize(
    "job, expected",
    {
        "store_kpis": [("S1", 700, 350, 600, 100, 350, 2, 250, 200)],
        "lane_sales_summary": [("S1", 1, 4, 5, 650, 1, 0, 3)],
        "barcode_join_totals": [(4, 650, 2, 400)],
        "orphan_barcode_scans": [(3, "9")],
        "duplicate_barcode_products": [("B", "1", "A")],
        "aisle_top_sellers": [("a", "A", 3, 1, 1), ("a", "B", 1, 1, 2)],
        "aisle_facing_measures": [("a", 2, 3, 4, 5, 7)],
        "store_department_close": [
            ("S1", "dairy", 3, 4, 6),
            ("S1", None, 1, 1, Decimal("0.5")),
        ],
        "basket_reports": [
            ("store", "S1", 2, 4, 700),
            ("category", None, 2, 4, 700),
            ("size", "2", 1, 3, 600),
            ("size", "1", 1, 1, 100),
        ],
        "basket_allergens": [
            ("aisle", "a", ["milk", "peanuts"], 2, False),
            ("basket", "1", ["milk", "peanuts"], 2, False),
            ("basket", "2", ["milk"], 1, True),
        ],
        "barcode_key_audit": [
            ("1", "duplicate", 2, "A", "B", 1, 200, 2, 200),
            ("9", "orphan", 0, None, None, 1, 50, 0, 0),
        ],
        "join_contract_audit": [
            ("barcode", 2, 1, 1, 1, 50, 200, False),
            ("sku", 0, 0, 1, 1, 50, 0, False),
            ("store_id", 0, 0, 0, 0, 0, 0, True),
            ("loyalty_id", 4, 0, 0, 0, 0, 0, True),
        ],
        "feed_freshness": [("scans", "S1", 6, 1, 1440)],
    }.items(),
)
def test_reports_on_two_baskets(run, job, expected):
    assert_rows_equal(
        run(job, scans=SCANS, products=PRODUCTS, stores=[dict(store_id="S1")]), expected
    )


def test_applies_most_specific_price_layer_and_best_single_offer(run):
    feed = [dict(), dict(layer="region:north", price_cents=90)]
    feed += [dict(sku="B"), dict(layer="store:S1", sku="B", price_cents=70)]
    offers = [
        dict(sku="A", kind="pct", amount=25, min_qty=2),
        dict(sku="A", kind="off", amount=10, min_qty=1),
    ]
    stores = [dict(store_id="S1", region="north")]
    actual = run(
        "basket_promo_pricing",
        scans=SCANS,
        price_feed=feed,
        stores=stores,
        flyers=[dict(slots=offers * 2)],
    )
    assert_rows_equal(
        actual, [("S1", 2, 180 + 70 + 90, 45 + 10, 285, 2, (205 + 80) / 2)]
    )


def test_promo_price_book_falls_back_to_chain_price(run):
    feed = [dict(), dict(sku="B"), dict(layer="promo", price_cents=80)]
    actual = run("price_book_switch", scans=SCANS, price_feed=feed)
    assert_rows_equal(actual, [("S1", 1, 300, 260, 40, 1), ("S1", 2, 100, 80, 20, 0)])


def test_current_price_uses_latest_effective_date_then_latest_batch(run):
    updates = [
        dict(effective_date=november_date(5), feed_batch=batch, price_cents=cents)
        for batch, cents in ((2, 130), (3, 120))
    ]
    assert_rows_equal(
        run("current_shelf_prices", price_feed=[dict(), *updates]),
        [("chain", "A", november_date(5), 120, 100, 2)],
    )


def test_key_drivers_attribute_change_to_faster_growing_store(run):
    weekly_sales = [("S1", 3, 30), ("S1", 10, 10), ("S2", 3, 20), ("S2", 10, 10)]
    scans = [
        dict(store_id=store, scanned_at=NOON - timedelta(days=days_ago), qty=qty)
        for store, days_ago, qty in weekly_sales
    ]
    actual = run("sales_key_drivers", scans=scans).filter("dims IN ('all', 'store_id')")
    expected = [(None, 30, 30, 1), ("S1", 20, 10, 0.6), ("S2", 10, -10, 0.5)]
    assert_rows_equal(
        actual.select(
            "store_id", "difference", "unexpected_difference", "apriori_support"
        ),
        expected,
    )


def test_price_sensitivity_separates_price_and_promo_effects(run):
    daily_prices = [(100, False), (200, False), (100, True), (300, True)]
    rows = [
        dict(
            sale_date=november_date(day),
            price_cents=cents,
            on_promo=on_promo,
            units=20 - 4 * cents // 100 + 7 * on_promo,
        )
        for day, (cents, on_promo) in enumerate(daily_prices)
    ]
    assert_rows_equal(
        run("price_sensitivity", shelf_days=rows).select(
            "price_effect", "promo_effect"
        ),
        [(4, 7)],
    )


def test_shelf_reset_reports_lift_at_two_stddevs_above_weekday_mean(run):
    actual = run(
        "shelf_reset_effect",
        shelf_days=make_sales_rows({-19: 8, -12: 10, -5: 12, 2: 14}),
    )
    assert_rows_equal(actual, [("S1", "A", 1, 10, 4, 0.4, 0.0455, "lift")])


def test_nonlinear_increase_has_perfect_spearman_but_not_pearson_correlation(run):
    rows = [
        row | dict(max_temp_c=float(row["sale_date"].day))
        for row in make_sales_rows({1: 1, 2: 2, 3: 9}, price_cents=1)
    ]
    actual = run("sales_driver_correlations", shelf_days=rows).filter(
        "driver = 'max_temp_c' AND store_id IS NULL"
    )
    expected = [
        ("PEARSON", 8 / (2 * 38) ** 0.5),
        ("SPEARMAN", 1),
        ("SPEARMAN_NO_DIMS", 1),
    ]
    assert_rows_equal(actual.select("method", "correlation"), expected)


def test_exactly_30_percent_deviation_from_median_is_not_an_anomaly(run):
    actual = run(
        "sales_anomalies",
        shelf_days=make_sales_rows({-11: 8, -4: 12, 3: 13, 4: 5, 10: 14}),
    )
    assert_rows_equal(
        actual.select("units", "expected", "is_anomaly"),
        [(5, None, None), (13, 10, False), (14, 10, True)],
    )


def test_promo_forecast_applies_previous_promo_lift(run):
    rows = [
        *make_sales_rows({-4: 8, 10: 12}),
        *make_sales_rows({3: 30, 17: 1}, on_promo=True),
    ]
    assert_rows_equal(
        run("promo_aware_forecast", shelf_days=rows),
        [("S1", "A", november_date(17), True, 3, 30, 1)],
    )


def test_holiday_forecast_scales_prior_year_sales_by_growth(run):
    actual = run(
        "holiday_forecast",
        shelf_days=make_sales_rows({1 - 364: 10, 26 - 364: 40, 1: 15}),
    )
    assert_rows_equal(actual, [("S1", "A", november_date(26), 1.5, 60, None)])


def test_multi_target_forecast_uses_weekday_mean_per_target(run):
    actual = run(
        "multi_target_forecast",
        shelf_days=make_sales_rows({3: 2, 10: 4, 17: 9}, price_cents=10),
    )
    expected = [
        ("foot_traffic", None, None),
        ("revenue_cents", 30, 90),
        ("units", 3, 9),
    ]
    assert_rows_equal(
        actual.filter("sale_date = '2026-11-17'").select(
            "target", "forecast", "actual"
        ),
        expected,
    )


def test_transfer_routes_prefer_fewer_hops_over_shorter_travel_time(run):
    def make_store(store_id, roads, **extra_fields):
        return dict(
            store_id=store_id,
            roads=[
                dict(to_store=dest, minutes=minutes) for dest, minutes in roads.items()
            ],
            **extra_fields,
        )

    stores = [
        make_store("T", dict(N=90, X=1, Y=5), short_cases=1),
        make_store("Z", {}, short_cases=1),
    ]
    stores += [make_store("X", {}), make_store("Y", {})]
    stores += [
        make_store("N", dict(T=60), surplus_cases=1),
        make_store("F", dict(X=2, Y=1), surplus_cases=1),
    ]
    expected = [
        ("T", "N", 1, 60, False, True),
        ("T", "F", 2, 3, True, False),
        ("Z", None, None, None, False, False),
    ]
    assert_rows_equal(run("stock_transfer_routes", stores=stores), expected)


def test_substitute_is_accepted_within_inclusive_limits(run):
    defaults = dict(kind="milk", variant="plain", pack_g=100, allergens=[])
    substitutes = dict(
        B=dict(pack_g=120, price_cents=120),
        C=dict(price_cents=121),
        D=dict(allergens=["soy"]),
    )
    products = [
        defaults | dict(sku=sku) | overrides for sku, overrides in substitutes.items()
    ]
    products.append(defaults | dict(sku="A", in_stock=False, substitutes=[*"ABCD"]))
    actual = run("substitution_verdicts", products=products)
    assert_rows_equal(
        actual,
        [
            ("A", "B", False, "accept"),
            ("A", "C", False, "ask_customer"),
            ("A", "D", True, "reject"),
        ],
    )


def test_duplicate_flyer_slot_does_not_increase_household_reach(run):
    flyers = [dict(households=500, slots=[dict(sku="A")] * 2)]
    actual = run(
        "flyer_brand_reach",
        flyers=flyers,
        products=[dict(sku="A", brand="b", weekly_units=7.0)],
    )
    assert_rows_equal(actual, [("b", 2, 1, 7, 14, 500, 1000)])


def test_deal_requires_savings_of_at_least_75_cents(run):
    flyers = [
        dict(slots=[dict(sku="A", kind="pct", amount=amount) for amount in (24, 25)])
    ]
    actual = run(
        "weekly_ad_deals",
        flyers=flyers,
        products=[dict(sku="A", price_cents=302, pack_g=200, tax_bp=1000)],
    )
    assert_rows_equal(actual, [(1, "A", 25, 302, 227, 75, 1135, 250)])


def test_voids_cancel_the_last_picks(run):
    orders = [dict(picks=[*"AXAB"], voids=voids) for voids in (1, 5)]
    expected = [(1, [*"AXA"], 3, 200, 1), (2, None, None, None, None)]
    assert_rows_equal(
        run("voided_pick_totals", web_orders=orders, products=PRODUCTS), expected
    )


def test_restock_rounds_up_to_whole_cases(run):
    actual = run(
        "restock_pick_list",
        shelf_days=[dict(on_hand=-1, par=6, pack=6)],
        products=PRODUCTS,
    )
    assert_rows_equal(actual, [("S1", "A", 1, 2, "a"), ("S1", "A", 2, 2, "a")])


def test_scan_policy_misses_pii_columns_in_excluded_folders(run):
    actual = run(
        "personal_data_scan_scope",
        drop_files=[dict(path="costs/a_1.csv", content="sku,contact_email\n")],
    )
    assert_rows_equal(
        actual.drop("folder"),
        [("v1", False, 1, 0, 1), ("v2", False, 1, 0, 1), ("v3", True, 1, 1, 0)],
    )


def test_job_run_duration_sums_hourly_periods(run):
    job = dict(workspace_id="w", job_id="j")
    periods = [("01:50", "02:00", None), ("02:00", "02:05", "FAILED")]
    runs = [
        job
        | dict(
            update_id="u",
            period_start=f"2026-11-02T{start}:00",
            period_end=f"2026-11-02T{end}:00",
            result_state=state,
        )
        for start, end, state in periods
    ]
    logs = {
        "jobs": [job | dict(name="store close", change_time="2026-10-01T00:00:00")],
        "runs": runs,
    }
    files = [
        dict(path=f"{name}/a.jsonl", content="\n".join(map(json.dumps, records)))
        for name, records in logs.items()
    ]
    assert_rows_equal(
        run("job_run_report", drop_files=files),
        [("store close", 1, 0, 1, 0, 1, 0, 0, 0, 900, 900, "FAILED")],
    )


def test_basket_above_upper_tukey_fence_is_bulk(run):
    scans = [
        dict(basket_id=cents, unit_cents=cents) for cents in (100, 200, 300, 400, 1000)
    ]
    assert_rows_equal(
        run("basket_bands", scans=scans),
        [("S1", 5, 400, 125_000**0.5, 100, 200, 300, 400, 1000, 700, 1, 1)],
    )


def test_new_trip_starts_only_when_gap_exceeds_45_minutes(run):
    times = [NOON + timedelta(minutes=minutes) for minutes in (0, 45, 91)]
    trips = run(
        "shopping_trips", scans=[dict(loyalty_id=7, scanned_at=time) for time in times]
    )
    assert_rows_equal(
        trips, [(7, 1, times[0], times[1], 2), (7, 2, times[2], times[2], 1)]
    )


def test_rush_windows_are_offset_15_minutes_and_unknown_products_are_not_healthy(run):
    def noon_plus(minutes):
        return NOON + timedelta(minutes=minutes)

    scans = [
        dict(sku=sku, scanned_at=noon_plus(minutes))
        for sku, minutes in [("A", 14), ("A", 15), ("B", 15), ("X", 44)]
    ]
    products = [dict(sku="A", health_score=70), dict(sku="B", health_score=45)]
    expected = [
        (noon_plus(-15), 1, 70, 100),
        (noon_plus(15), 3, Decimal("57.5"), Decimal("33.3")),
    ]
    assert_rows_equal(run("scan_rush_hours", scans=scans, products=products), expected)


def test_delivery_radius_is_inclusive_and_ties_resolve_to_first_store(run):
    stores = [dict(store_id="S1", x_m=0, y_m=0), dict(store_id="S2", x_m=3000, y_m=0)]
    homes = [
        dict(x_m=1500, y_m=2000),
        dict(x_m=-300, y_m=400),
        dict(x_m=9000, y_m=9000),
    ]
    expected = [
        (1, "S1", 2500, 2, True),
        (1, "S2", 2500, 2, False),
        (2, "S1", 500, 1, True),
        (3, None, None, 0, False),
    ]
    assert_rows_equal(
        run("delivery_radius_coverage", stores=stores, homes=homes), expected
    )
    assert_rows_equal(
        run("store_delivery_catchments", stores=stores, homes=homes),
        [("S1", 2, 2, 1), ("S2", 1, 0, 0)],
    )


def test_flyer_zone_excludes_boundary(run):
    flyers = [dict(x1=10, y1=10, x2=0, y2=0), dict(x1=5, y1=0, x2=5, y2=10)]
    homes = [dict(x_m=5, y_m=5), dict(x_m=10, y_m=5)]
    assert_rows_equal(
        run("flyer_zone_homes", flyers=flyers, homes=homes),
        [(1, 1, 5, 100), (2, None, 2, 0)],
    )


def test_cyclic_walk_is_a_trail_until_an_edge_repeats(run):
    adjacency = {"A": ["B", "B", "unlisted"], "B": ["A", "C"], "C": None}
    products = [
        dict(sku=sku, substitutes=substitutes, in_stock=sku != "A")
        for sku, substitutes in adjacency.items()
    ]
    expected = [
        ("A", "B", 1, True, True, 1, True),
        ("A", "A", 2, False, True, 1, False),
        ("A", "C", 2, True, True, 1, True),
        ("A", "B", 3, False, False, 1, True),
    ]
    assert_rows_equal(run("substitute_walks", products=products), expected)


def test_scorecard_includes_null_barcode_products_in_averages_but_not_counts(run):
    products = [
        dict(sku="A", barcode="1", nutri_grade="a", health_score=80, organic=True),
        dict(
            sku="B",
            barcode="2",
            nutri_grade="c",
            health_score=45,
            organic=False,
            high_risk_additives=1,
        ),
        dict(sku="C", nutri_grade="a", health_score=60, organic=False),
    ]
    assert_rows_equal(
        run("category_scorecard", products=products),
        [(None, 2, 1, 1, Decimal("61.7"), 80, Decimal("52.5"))],
    )


def test_concordance_is_share_of_concordant_minus_discordant_pairs(run):
    temperatures = {1: 10.0, 2: 30.0, 3: 20.0}
    rows = [
        dict(
            sale_date=november_date(day), units=day, price_cents=100, max_temp_c=temp_c
        )
        for day, temp_c in temperatures.items()
    ]
    expected = [("S1", "max_temp_c", 3, 1 / 3), ("S1", "promo_share", 3, None)]
    assert_rows_equal(run("revenue_concordance", shelf_days=rows), expected)
