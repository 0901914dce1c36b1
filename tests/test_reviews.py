from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_rows_equal,
    read_raw_rows,
    table,
    collect_tuples,
    write_tables,
)
from tillhouse.reviews import digests, jobs, triage
from tillhouse.sources.tables import read_tables


def test_keyword_scores_match_confusion_matrix(spark, awkward):
    rows = collect_tuples(jobs.review_keyword_triage(spark, awkward))
    flag_counts = Counter(row[1] for row in rows)
    confusion = Counter(row[2] for row in rows)
    accuracy = (confusion["tp"] + confusion["tn"]) / (len(rows) - confusion[None])
    precision = confusion["tp"] / (confusion["tp"] + confusion["fp"])
    recall = confusion["tp"] / (confusion["tp"] + confusion["fn"])
    expected = (
        len(rows),
        flag_counts[True],
        flag_counts[None],
        accuracy,
        precision,
        recall,
    )
    assert_rows_equal(jobs.review_keyword_triage_scores(spark, awkward), [expected])


def test_problem_classifier_is_accurate_on_holdout_reviews(spark, sample):
    scores = jobs.review_problem_classifier_scores(spark, sample).first()
    assert (
        scores.labelled >= 50
        and min(scores.accuracy, scores.precision, scores.recall) >= 0.9
    )
    assert jobs.misjudged_reviews(spark, sample).count() == scores.misjudged


def test_predicted_issues_are_accurate_and_store_theme_is_most_frequent_issue(
    spark, sample
):
    rows = jobs.store_feedback_themes(spark, sample).collect()
    labelled = [row for row in rows if row.actual_issue]
    assert (
        sum(row.predicted_issue == row.actual_issue for row in labelled)
        >= 0.9 * len(labelled)
        >= 45
    )
    issues_by_store = defaultdict(list)
    for row in rows:
        issues_by_store[row.store_id] += (
            [row.predicted_issue] if row.predicted_issue != "none" else []
        )
    for row in rows:
        issues = issues_by_store[row.store_id]
        assert row.store_theme == max(sorted(issues), key=issues.count, default="none")


@pytest.mark.parametrize(
    "job, column",
    [
        (jobs.review_problem_classifier, "predicted"),
        (jobs.store_feedback_themes, "predicted_issue"),
    ],
)
def test_predictions_cover_all_new_reviews_and_depend_only_on_text(
    spark, awkward, job, column
):
    new_reviews = {
        text["text_id"]: " ".join(text["body"].lower().split())
        for text in read_raw_rows(awkward, "shopper_texts")
        if text["kind"] == "review"
        and text["body"] is not None
        and text["written_at"].date() >= jobs.FIRST_NEW_DAY
    }
    predictions = dict(collect_tuples(job(spark, awkward), "text_id", column))
    assert predictions.keys() == new_reviews.keys() and None not in predictions.values()
    assert len(
        {(new_reviews[text_id], predictions[text_id]) for text_id in new_reviews}
    ) == len(set(new_reviews.values()))


def test_single_class_training_data_predicts_that_class(spark):
    # Synthetic reviews.
    train_df = table(spark, "shopper_texts", [dict(body="it leaked", problem=True)])
    test_df = table(spark, "shopper_texts", [dict(body="lovely")])
    assert collect_tuples(
        triage.flag_faulty_products(train_df, test_df), "predicted"
    ) == [(True,)]


def test_headlines_summarize_reviews_by_department(spark):
    products = [
        dict(sku=sku, name=name, department="dairy")
        for sku, name in (("A", "Oat  milk "), ("B", "Kefir"))
    ]
    complaints = [dict(sku=sku, issue="price", sentiment="negative") for sku in "AAB"]
    reviews = [*complaints, dict(sku="B"), dict(issue="staff")]
    headlines = digests.build_headlines(
        table(spark, "shopper_texts", reviews), table(spark, "products", products)
    )
    assert [
        headline for _, headline in collect_tuples(headlines, "department", "headline")
    ] == [
        "Unassigned products: 1 review unrated, and no complaint recurs.",
        "Dairy: 3 of 4 reviews negative, and the top complaint is prices (3 mentions), most often about Oat milk.",
    ]


def test_headline_metrics_match_department_digest(spark, awkward):
    metric_cols = ["comments", "sentiment", "top_issue", "mentions"]
    digest = jobs.feedback_digest(spark, awkward).filter("level = 'department'")
    texts, products = read_tables(spark, awkward, "shopper_texts", "products")
    headlines = digests.build_headlines(
        texts.filter("kind = 'review'"), products
    ).toArrow()
    assert collect_tuples(headlines, "department", *metric_cols) == collect_tuples(
        digest, "group_key", *metric_cols
    )
    assert all(
        f" {review_count} review" in headline
        for review_count, headline in collect_tuples(headlines, "comments", "headline")
    )


def test_headlines_use_predictions_for_unlabelled_reviews(spark, tmp_path):
    price_complaint = dict(body="far too dear", issue="price", sentiment="negative")
    positive_review = dict(body="lovely and fresh", issue="none", sentiment="positive")
    reviews = [
        *[price_complaint] * 2,
        *[positive_review] * 3,
        *[dict(body="too dear by far")] * 4,
        dict(),
    ]
    headlines = jobs.feedback_headlines(
        spark, write_tables(tmp_path, {"shopper_texts": reviews})
    )
    assert collect_tuples(
        headlines, "sentiment", "sentiment_share", "top_issue", "mentions"
    ) == [("negative", 0.6, "price", 6)]
