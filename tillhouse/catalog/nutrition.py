"""Product health score metrics, and dietary badge and allergen prediction."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.checkout.lanes import HEALTHY_SCORE
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.functions.text import map_literal, words
from tillhouse.operators.learning import classify_label_sets
from tillhouse.operators.scoring import (
    binary_scores,
    macro_scores,
    alias_metrics,
    regression_scores,
)
from tillhouse.plans.partitions import spread

# Predicted health score for each nutrition grade, and the default for any other grade.
GRADE_SCORES = {"a": 90, "b": 75, "c": 55, "d": 38}
OTHER_GRADE_SCORE = 22
# Dietary badges and allergens that a product can declare.
BADGES = ("contains_nuts", "dairy_free", "gluten_free", "vegan", "vegetarian")
ALLERGENS = ("egg", "milk", "peanuts", "soy", "tree_nuts", "wheat")


def compute_category_scores(products: DataFrame) -> DataFrame:
    """Per category, count barcoded products by grade and additives, and average health scores over all products."""
    has_barcode = F.col("barcode").isNotNull()
    is_organic = F.col("organic")

    def mean_score(condition: Column) -> Column:
        score = F.when(condition, F.col("health_score"))
        return rounded_ratio(F.sum(score), F.count(score), 12, 1)

    return products.groupBy("category").agg(
        F.count_if(has_barcode).alias("products"),
        F.count_if(has_barcode & F.col("nutri_grade").isin("a", "b")).alias(
            "grade_a_or_b"
        ),
        F.count_if(has_barcode & (F.col("high_risk_additives") > 0)).alias(
            "with_high_risk_additives"
        ),
        mean_score(F.lit(True)).alias("avg_score"),
        mean_score(is_organic).alias("avg_score_organic"),
        mean_score(~is_organic).alias("avg_score_conventional"),
    )


def evaluate_health_predictors(products: DataFrame) -> DataFrame:
    """Evaluate two shopper heuristics: organic predicts healthy, and nutrition grade predicts health score."""
    score = F.col("health_score")
    scored_products = products.filter(score >= 0)
    is_organic = F.col("organic")
    is_healthy = score >= HEALTHY_SCORE
    predicted_score = F.coalesce(
        map_literal(GRADE_SCORES)[F.col("nutri_grade")], F.lit(OTHER_GRADE_SCORE)
    )
    task_metrics = {
        "binary": scored_products.agg(
            *alias_metrics(binary_scores(is_organic, is_healthy))
        ),
        "macro": macro_scores(scored_products, is_organic, is_healthy),
        "regression": regression_scores(scored_products, predicted_score, score),
    }
    reports = (
        df.withColumn("task", F.lit(task)).unpivot("task", None, "metric", "value")
        for task, df in task_metrics.items()
    )
    return reduce(DataFrame.unionByName, reports)


def predict_labels_from_ingredients(
    products: DataFrame,
    cutoff_date: date,
    target_col: str,
    labels: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Train on products listed before ``cutoff_date`` to predict an array column such as ``allergens`` for the rest.

    Features include whole ingredients as well as their words, so the model can learn that whey implies milk and coconut
    milk does not. Predictions are a check on declared labels, not a substitute for them.
    """
    ingredients = F.transform(
        F.split("ingredients", ","),
        lambda entry: F.concat_ws(" ", F.lit("="), words(entry)),
    )
    dataset = spread(
        products.dropna(subset="ingredients").select(
            "sku", "listed_on", "ingredients", target_col
        )
    )
    is_train = F.col("listed_on") < cutoff_date
    terms = F.array_union(ingredients, words("ingredients"))
    predictions = classify_label_sets(
        dataset.filter(is_train),
        dataset.filter(~is_train),
        terms,
        target_col,
        labels,
        output_col,
    )
    return predictions.select("sku", output_col, "predicted", "actual")
