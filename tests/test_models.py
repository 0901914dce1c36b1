"""Test that every ML job recovers the known patterns in synthetic tables, evaluated on held-out rows."""

import pytest

from tests.planted import NEW, generate_synthetic_tables
from tests.support import assert_rows_equal, collect_tuples, write_tables
from tillhouse.catalog import jobs as catalog
from tillhouse.demand import jobs as demand
from tillhouse.demand import stockouts
from tillhouse.reviews import jobs as reviews
from tillhouse.search import jobs as search


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), generate_synthetic_tables())


def _accuracy(pairs):
    matches = [predicted == actual for predicted, actual in pairs if actual is not None]
    return sum(matches) / len(matches)


@pytest.mark.parametrize(
    "classify, list_mistakes, labels",
    [
        (catalog.allergen_flag_classifier, catalog.allergen_flag_mistakes, 6),
        (catalog.shelf_badge_classifier, catalog.shelf_badge_mistakes, 5),
    ],
)
def test_classifiers_infer_labels_from_ingredients_and_flag_mislabelled_product(
    spark, planted, classify, list_mistakes, labels
):
    new_skus = [
        p["sku"]
        for p in generate_synthetic_tables()["products"]
        if p["listed_on"] == NEW and "ingredients" in p
    ]
    flags = collect_tuples(classify(spark, planted), "sku", "predicted", "actual")
    assert [sku for sku, predicted, _ in flags if predicted is not None] == sorted(
        new_skus * labels
    )
    assert _accuracy(row[1:] for row in flags if row[0].startswith("P")) >= 0.98
    assert (f"X3-{NEW}",) in collect_tuples(
        list_mistakes(spark, planted).filter("size(extra) > 0"), "sku"
    )


@pytest.mark.parametrize(
    "classify, predicted, actual",
    [
        (reviews.review_problem_classifier, "predicted", "actual"),
        (reviews.store_feedback_themes, "predicted_issue", "actual_issue"),
    ],
)
def test_complaint_classifiers_meet_accuracy_threshold(
    spark, planted, classify, predicted, actual
):
    assert (
        _accuracy(collect_tuples(classify(spark, planted), predicted, actual)) >= 0.95
    )


def test_reranker_learns_preference_for_queried_brand(spark, planted):
    scores = search.search_rerank_scores(spark, planted).first()
    assert (scores.searches, scores.labelled, scores.answer_among_candidates) == (
        61,
        60,
        60,
    )
    assert scores.retrieved_accuracy < 0.5 and scores.reranked_accuracy == 1


def test_new_item_forecast_recovers_noiseless_sales_function(spark, planted):
    errors = demand.new_item_forecast_errors(spark, planted).first()
    assert errors.products == 35 and errors.model_mae < 1e-4 and errors.naive_mae > 5


def test_demand_forecast_learns_weekend_and_promotion_effects(spark, planted):
    scores = demand.learned_demand_forecast_scores(spark, planted).first()
    assert (
        scores.days == 16 * 14
        and scores.wape < 7 < 20 < scores.baseline_wape
        and 0.8 <= scores.coverage <= 0.97
    )


def test_stockout_classifier_learns_planner_bias_and_reuses_saved_model(
    spark, planted, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    scored = demand.stockout_classifier(spark, planted, model_dir=model_dir).toArrow()
    model_accuracy, rule_accuracy = (
        _accuracy(collect_tuples(scored, column, "actual"))
        for column in ("predicted", "rule_flag")
    )
    assert (
        len(scored) == 16 * 14 + 1 and model_accuracy >= 0.95 and rule_accuracy <= 0.8
    )

    monkeypatch.delattr(stockouts, "train")
    scores = demand.stockout_classifier_scores(spark, planted, model_dir=model_dir)
    assert_rows_equal(
        scores.select("method", "accuracy"),
        [("model", model_accuracy), ("rule", rule_accuracy)],
    )


def test_shelf_tag_translations_match_held_out_references(spark, tmp_path):
    products = generate_synthetic_tables()["products"]
    held_out = {
        p["sku"]: p.pop("tag_es")
        for p in products
        if p["listed_on"] == NEW and p["sku"].startswith("P")
    }
    translated = catalog.shelf_tag_translation(
        spark, write_tables(tmp_path, {"products": products})
    )
    assert held_out.items() <= dict(collect_tuples(translated, "sku", "tag_es")).items()
