import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, read_raw_rows, table, collect_tuples
from tillhouse.demand import (
    backtests,
    jobs,
    learned,
    new_items,
    patterns,
    stockouts,
    windows,
)
from tillhouse.sources.tables import read_table, read_tables

NEW_PRODUCT_CUTOFF = date(2026, 10, 1)


def _series(spark, units):
    rows = [
        dict(sale_date=date(2026, 1, 5) + timedelta(days=n), units=units_sold)
        for n, units_sold in enumerate(units)
    ]
    return table(spark, "shelf_days", rows)


def test_detects_level_shift_on_correct_date(spark):
    change_points = patterns.detect_change_points(
        _series(spark, [9, 11] * 5 + [19, 21] * 4)
    )
    assert collect_tuples(
        change_points, "change_date", "avg_before", "avg_after", "shift_pct"
    ) == [(date(2026, 1, 15), 10, 20, 100)]
    assert patterns.detect_change_points(_series(spark, [10] * 30)).isEmpty()


def test_separates_weekly_seasonality_from_trend(spark):
    shelf_days = _series(
        spark, [day + (14 if day % 7 == 5 else 0) for day in range(28)]
    )
    assert_rows_equal(
        patterns.classify_trends(shelf_days).select("slope_per_week", "trend"),
        [(7, "growing")],
    )
    effects = patterns.compute_weekday_effects(shelf_days).select(
        "weekday", "effect", "peak_day", "trough_day"
    )
    assert_rows_equal(
        effects,
        [(weekday, 12 if weekday == 6 else -2, 6, 1) for weekday in range(1, 8)],
    )


@pytest.mark.parametrize(
    "forecast, errors, scope, condition",
    [
        (
            jobs.multi_target_forecast,
            jobs.multi_target_forecast_errors,
            "units",
            "target = 'units'",
        ),
        (
            jobs.promo_aware_forecast,
            jobs.promo_aware_forecast_errors,
            "promotion",
            "on_promo",
        ),
        (jobs.holiday_forecast, jobs.holiday_forecast_errors, "all", "true"),
        (
            jobs.holiday_forecast,
            jobs.holiday_forecast_errors,
            "holiday week",
            "day(sale_date) BETWEEN 19 AND 26",
        ),
    ],
)
def test_error_reports_match_metrics_recomputed_from_forecasts(
    spark, sample, forecast, errors, scope, condition
):
    pairs = (
        forecast(spark, sample)
        .where(condition)
        .select("forecast", "actual")
        .toPandas()
        .dropna()
    )
    abs_errors = (pairs.forecast - pairs.actual).abs()
    expected = (
        scope,
        len(pairs),
        abs_errors.mean(),
        100 * abs_errors.sum() / pairs.actual.sum(),
    )
    assert_rows_equal(errors(spark, sample).where(F.col("scope") == scope), [expected])


def test_learned_forecast_beats_baseline_with_expected_interval_coverage(spark, sample):
    scores = jobs.learned_demand_forecast_scores(spark, sample).first()
    assert (
        scores.days >= 1000
        and scores.mae < 0.9 * scores.baseline_mae
        and 0.8 <= scores.coverage <= 0.97
    )


def test_every_series_with_enough_history_gets_ordered_finite_bounds(spark, folder):
    keys = {
        (row["store_id"], row["sku"], row["sale_date"])
        for row in read_raw_rows(folder, "shelf_days")
    }
    history_days = Counter(key[:2] for key in keys if key[2] < jobs.FIRST_DAY)
    rows = collect_tuples(jobs.learned_demand_forecast(spark, folder))
    expected = [
        key
        for key in keys
        if jobs.FIRST_DAY <= key[2] <= jobs.LAST_DAY and history_days[key[:2]] >= 28
    ]
    assert [row[:3] for row in rows] == sorted(expected)
    assert all(
        0 <= lower <= forecast <= upper < math.inf
        for *_, forecast, lower, upper, _ in rows
    )


def test_learned_forecast_has_no_target_leakage(spark, awkward):
    def run_forecast(df):
        forecasts = learned.forecast_demand(df, jobs.FIRST_DAY, jobs.LAST_DAY)
        return forecasts.select("store_id", "sku", "sale_date", "forecast")

    shelf_days = read_table(spark, awkward, "shelf_days")
    masked = shelf_days.withColumn(
        "units",
        F.when(F.col("sale_date") < jobs.FIRST_DAY, F.col("units")).otherwise(999),
    )
    assert_rows_equal(run_forecast(masked), collect_tuples(run_forecast(shelf_days)))


def test_new_item_predictions_match_one_hot_least_squares(spark, folder):
    products = pd.DataFrame(read_raw_rows(folder, "products")).dropna(
        subset=["category", "shelf_level", "organic"]
    )
    products = products[products.price_cents > 0]
    one_hot = pd.get_dummies(products[["category", "shelf_level"]].astype(str))
    design = np.column_stack(
        [
            one_hot,
            np.log(products.price_cents),
            products.organic,
            products.promo_cents.notna(),
        ]
    )
    design = design.astype(float)
    is_new = (products.listed_on >= NEW_PRODUCT_CUTOFF).to_numpy()
    train_mask = ~is_new & (products.weekly_units > 0).to_numpy()
    pseudoinverse = np.linalg.pinv(design[train_mask], rcond=1e-10)
    fitted = np.exp(design @ pseudoinverse @ np.log(products.weekly_units[train_mask]))
    is_estimable = np.isclose(
        design @ pseudoinverse @ design[train_mask], design, atol=1e-8
    ).all(axis=1)

    predictions = jobs.new_item_forecast(spark, folder).toPandas().set_index("sku")
    assert (
        set(predictions.index) == set(products.sku[is_new])
        and (is_new & is_estimable).any()
    )
    eval_mask = is_new & is_estimable
    np.testing.assert_allclose(
        predictions.predicted_units[products.sku[eval_mask]],
        fitted[eval_mask],
        rtol=1e-5,
    )
    np.testing.assert_allclose(
        predictions.naive_units, products.weekly_units[train_mask].mean()
    )


def test_new_item_predictions_handle_collinear_features_and_unseen_categories(spark):
    def make_product(sku, category, level, **fields):
        return dict(
            sku=sku,
            category=category,
            shelf_level=level,
            organic=level == 2,
            price_cents=110,
            **fields
        )

    existing_products = [
        make_product(str(n), "milk", 1 + n % 2, weekly_units=10.0 * (1 + n % 2))
        for n in range(7)
    ]
    new_products = [
        make_product("known", "milk", 2, listed_on=NEW_PRODUCT_CUTOFF),
        make_product("unseen", "tea", 9, listed_on=NEW_PRODUCT_CUTOFF),
    ]
    predictions = new_items.predict_new_items(
        table(spark, "products", existing_products + new_products), NEW_PRODUCT_CUTOFF
    )
    units_by_sku = dict(collect_tuples(predictions, "sku", "predicted_units"))
    assert (
        units_by_sku["known"] == pytest.approx(20)
        and 0 < units_by_sku["unseen"] < math.inf
    )
    untrained = new_items.predict_new_items(
        table(spark, "products", new_products), NEW_PRODUCT_CUTOFF
    )
    assert (
        collect_tuples(untrained, "predicted_units", "naive_units")
        == [(None, None)] * 2
    )


def test_saved_stockout_model_beats_rule_baseline(spark, sample, tmp_path):
    model_dir = str(tmp_path / "model")
    scored = jobs.stockout_classifier(spark, sample, model_dir=model_dir)
    accuracy = dict(
        collect_tuples(stockouts.compare_with_rule(scored), "method", "accuracy")
    )
    assert accuracy["model"] >= max(0.85, accuracy["rule"] + 0.1)

    examples = stockouts.shelf_cases(
        *read_tables(spark, sample, "shelf_days", "products")
    )
    scored_unseen = stockouts.score(
        examples.withColumn("department", F.lit("toys")), model_dir
    )
    assert (
        scored_unseen.where(
            "probability BETWEEN 0 AND 1 AND predicted = (probability > 0.5)"
        ).count()
        == examples.count()
    )


def test_new_item_model_fits_high_cardinality_shelf_levels(spark):
    def make_product(level, **fields):
        return dict(
            sku=str(level), category="milk", shelf_level=level, organic=False, **fields
        )

    rows = [
        *(make_product(level, weekly_units=float(level)) for level in range(1, 121)),
        make_product(117, listed_on=NEW_PRODUCT_CUTOFF),
    ]
    prediction = new_items.predict_new_items(
        table(spark, "products", rows), NEW_PRODUCT_CUTOFF
    ).first()
    assert prediction.predicted_units == pytest.approx(117)


def _make_sales_history(last_day, units, **fields):
    return [
        dict(sale_date=last_day - timedelta(days=days_ago), units=units_sold, **fields)
        for days_ago, units_sold in enumerate(units[::-1])
    ]


def test_learned_forecast_uses_uplift_from_old_promotions(spark):
    day = date(2026, 11, 17)
    units_by_sku = {
        sku: ([10] * 13 + [promo_units]) * 5 + [10] * 200
        for sku, promo_units in (("A", 80), ("B", 20))
    }
    rows = [
        row
        for sku, units in units_by_sku.items()
        for row in _make_sales_history(day, units, sku=sku)
    ]
    rows = [
        row | dict(on_promo=row["units"] > 10 or row["sale_date"] == day)
        for row in rows
    ]
    forecasts = learned.forecast_demand(
        table(spark, "shelf_days", rows), day, day + timedelta(days=13)
    )
    assert [
        forecast for _, forecast in collect_tuples(forecasts, "sku", "forecast")
    ] == pytest.approx([80, 20], rel=0.1)


def test_selects_model_with_lowest_error(spark):
    day = date(2026, 11, 17)
    rows = [
        *_make_sales_history(day, [2] * 7 + [6] * 7 + [3]),
        *_make_sales_history(day, [0] * 15, sku="B"),
    ]
    assert_rows_equal(
        backtests.select_weekday_model(table(spark, "shelf_days", rows), day, day).drop(
            "store_id"
        ),
        [
            ("A", "last_week", 1, 3.0, 9.0, 200 / 3, 0.75, False),
            ("A", "four_weeks", 1, 1.0, 1.0, 200 / 7, 0.25, True),
            ("B", "last_week", 1, 0.0, 0.0, 0.0, None, True),
            ("B", "four_weeks", 1, 0.0, 0.0, 0.0, None, False),
        ],
    )


def test_promotion_spans_date_gaps_and_empty_window_has_null_metrics(spark):
    rows = [
        dict(sale_date=date(2026, 11, day), units=day, on_promo=day > 1)
        for day in (1, 3, 7)
    ]
    assert_rows_equal(
        windows.compute_promotion_metrics(table(spark, "shelf_days", rows), 2).drop(
            "store_id", "sku", "promo_start"
        ),
        [
            ("before", date(2026, 11, 1), date(2026, 11, 2), 1, 1, 1, 1.0, 0.0, 0.0),
            (
                "during",
                date(2026, 11, 3),
                date(2026, 11, 7),
                2,
                3,
                7,
                5.0,
                math.sqrt(8),
                2.0,
            ),
            (
                "after",
                date(2026, 11, 8),
                date(2026, 11, 9),
                0,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )
