"""Review jobs that read the chain's tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import start_of_day
from tillhouse.reviews import digests, triage
from tillhouse.sources.tables import read_table

FIRST_NEW_DAY = date(2026, 11, 24)


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shopper_texts").filter(
        F.col("kind") == "review"
    )


def _split_reviews_by_date(
    spark: SparkSession, data_dir: str, first_day: date
) -> tuple[DataFrame, DataFrame]:
    reviews = _read_reviews(spark, data_dir).dropna(subset="body")
    is_before_cutoff = F.col("written_at") < start_of_day(first_day)
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)


def review_keyword_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews by complaint keywords and compare each flag with the service desk label."""
    return triage.flag_by_keywords(_read_reviews(spark, data_dir))


def review_keyword_triage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall for the complaint keyword rule."""
    return triage.evaluate_keyword_flags(review_keyword_triage(spark, data_dir))


def review_problem_classifier(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Predict whether each new review reports a faulty product, using a model trained on earlier reviews."""
    return triage.flag_faulty_products(
        *_split_reviews_by_date(spark, data_dir, first_day)
    )


def review_problem_classifier_scores(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Compute accuracy, precision and recall for the faulty-product model on the new reviews."""
    return triage.evaluate_faulty_product_flags(
        review_problem_classifier(spark, data_dir, first_day=first_day)
    )


def misjudged_reviews(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Return the new reviews, with their text, whose faulty-product prediction differs from the service desk label."""
    misclassified = review_problem_classifier(
        spark, data_dir, first_day=first_day
    ).filter("predicted <> actual")
    return misclassified.join(
        _read_reviews(spark, data_dir).select("text_id", "body"), "text_id"
    )


def store_feedback_themes(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Predict the issue in each new review and find each store's most frequent predicted issue."""
    return triage.predict_store_themes(
        *_split_reviews_by_date(spark, data_dir, first_day)
    )


def feedback_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent issue and sentiment for each store and each department."""
    return digests.summarize_by_level(
        _read_reviews(spark, data_dir), read_table(spark, data_dir, "products")
    )


def feedback_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shopper feedback for store managers in one sentence per department."""
    labelled = triage.impute_missing_labels(_read_reviews(spark, data_dir))
    return digests.build_headlines(labelled, read_table(spark, data_dir, "products"))
