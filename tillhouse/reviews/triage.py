"""Classify review text using keywords or models trained on service desk labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import unigrams_and_bigrams
from tillhouse.operators.joins import with_group_aggregates
from tillhouse.operators.learning import classify_terms
from tillhouse.operators.scoring import binary_scores, alias_metrics
from tillhouse.plans.scratch import materialize

# Complaint keywords: one matched as a whole word, and stems matched as word prefixes.
COMPLAINT_WORD = "bad"
COMPLAINT_STEMS = (
    "broken damage spoil rotten expire mold leak wrong missing stale late rude refund pricey smell"
).split()
# Issue labels assigned by the service desk.
NO_ISSUE = "none"
ISSUES = [NO_ISSUE, "out_of_stock", "price", "wait_time", "quality", "staff"]
SENTIMENTS = ("mixed", "positive", "negative")


def flag_by_keywords(reviews: DataFrame) -> DataFrame:
    """Flag reviews that contain a complaint keyword and compare each flag with the service desk label.

    Negation is not handled: "not bad" is flagged.
    """
    has_keyword = F.lower("body").rlike(
        f"(?<![a-z])(?:{COMPLAINT_WORD}(?![a-z])|{'|'.join(COMPLAINT_STEMS)})"
    )
    outcome_sql = """
        CASE WHEN problem THEN IF(flagged, 'tp', 'fn')
             WHEN NOT problem THEN CASE WHEN flagged THEN 'fp' WHEN NOT flagged THEN 'tn' ELSE 'unanswered' END END"""
    return reviews.withColumn("flagged", has_keyword).select(
        "text_id", "flagged", F.expr(outcome_sql).alias("outcome")
    )


def evaluate_keyword_flags(predictions: DataFrame) -> DataFrame:
    """Evaluate :func:`flag_by_keywords` on the labelled reviews. A null prediction counts as incorrect."""

    def count_outcomes(*outcomes: str) -> Column:
        return F.count_if(F.col("outcome").isin(*outcomes))

    return predictions.agg(
        F.count("*").alias("reviews"),
        F.count_if("flagged").alias("flagged"),
        F.count_if(F.col("flagged").isNull()).alias("without_text"),
        F.try_divide(count_outcomes("tp", "tn"), F.count("outcome")).alias("accuracy"),
        F.try_divide(count_outcomes("tp"), count_outcomes("tp", "fp")).alias(
            "precision"
        ),
        F.try_divide(count_outcomes("tp"), count_outcomes("tp", "fn")).alias("recall"),
    )


def flag_faulty_products(train_reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Train on ``train_reviews`` and predict whether each of ``new_reviews`` reports a faulty product."""
    predictions = classify_terms(
        train_reviews,
        new_reviews,
        unigrams_and_bigrams("body"),
        F.col("problem"),
        [False, True],
    )
    return predictions.select("text_id", "predicted", F.col("problem").alias("actual"))


def evaluate_faulty_product_flags(predictions: DataFrame) -> DataFrame:
    """Evaluate :func:`flag_faulty_products` on the reviews that the service desk labelled."""
    predicted = F.col("predicted")
    actual = F.col("actual")
    return predictions.agg(
        F.count(actual).alias("labelled"),
        F.count_if(predicted != actual).alias("misjudged"),
        *alias_metrics(
            binary_scores(predicted, actual), "accuracy", "precision", "recall"
        ),
    )


def impute_missing_labels(reviews: DataFrame) -> DataFrame:
    """Impute missing ``issue`` and ``sentiment`` values using classifiers trained on the service desk labels.

    Reviews without text are not imputed, and a label column with no training examples is left unchanged.
    """
    text_reviews = reviews.filter(F.col("body").rlike(r"\S"))
    for label_col, classes in (("issue", ISSUES), ("sentiment", SENTIMENTS)):
        if not text_reviews.filter(F.col(label_col).isin(*classes)).isEmpty():
            unlabelled = text_reviews.filter(F.col(label_col).isNull())
            predictions = classify_terms(
                text_reviews,
                unlabelled,
                unigrams_and_bigrams("body"),
                F.col(label_col),
                classes,
            )
            joined = reviews.join(
                predictions.select("text_id", "predicted"), "text_id", "left"
            )
            reviews = joined.withColumn(
                label_col, F.coalesce(label_col, "predicted")
            ).drop("predicted")
    return materialize(
        reviews.select("text_id", "sku", "issue", "sentiment"), "labelled-reviews"
    )


def predict_store_themes(train_reviews: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Predict each new review's issue and add its store's most frequent predicted issue as ``store_theme``."""
    predictions = classify_terms(
        train_reviews, new_reviews, unigrams_and_bigrams("body"), F.col("issue"), ISSUES
    ).select(
        "text_id",
        "store_id",
        F.col("predicted").alias("predicted_issue"),
        F.col("issue").alias("actual_issue"),
    )
    issue = F.nullif("predicted_issue", F.lit(NO_ISSUE))
    store_theme = F.coalesce(F.mode(issue, deterministic=True), F.lit(NO_ISSUE)).alias(
        "store_theme"
    )
    return with_group_aggregates(
        materialize(predictions, "review-issues"), ["store_id"], store_theme
    )
