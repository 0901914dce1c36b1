"""Cold-start demand prediction for products with no sales history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.learning import regress_with_classes

# Exponents are clipped to this magnitude so that exp() returns a positive, finite double.
_MAX_EXPONENT = 700.0


def predict_new_items(products: DataFrame, new_from: date) -> DataFrame:
    """Predict weekly units for products listed on or after ``new_from`` with a log-linear fit on established products.

    The model has an intercept per category, and effects for shelf level, log price, organic and promotion status.
    """
    valid_products = products.filter("price_cents > 0").dropna(
        subset=["category", "shelf_level", "organic"]
    )
    weekly_units = F.col("weekly_units")
    train_df = valid_products.filter(
        (F.col("listed_on") < new_from) & (weekly_units > 0) & is_finite(weekly_units)
    )
    features = [
        F.log("price_cents"),
        F.col("organic"),
        F.col("promo_cents").isNotNull(),
    ]
    new_products = valid_products.filter(F.col("listed_on") >= new_from)
    predicted = F.exp(
        F.greatest(F.least("fitted", F.lit(_MAX_EXPONENT)), F.lit(-_MAX_EXPONENT))
    )
    return regress_with_classes(
        train_df,
        new_products,
        ["category", "shelf_level"],
        features,
        F.log(weekly_units),
    ).select(
        "sku",
        F.when(F.col("fitted").isNotNull(), predicted).alias("predicted_units"),
        train_df.agg(F.avg(weekly_units)).scalar().alias("naive_units"),
        weekly_units.alias("actual_units"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the mean baseline, over new products with known actuals."""
    actual = F.col("actual_units")
    return predictions.filter(is_finite(actual)).agg(
        F.count("*").alias("products"),
        F.avg(F.abs(F.col("predicted_units") - actual)).alias("model_mae"),
        F.avg(F.abs(F.col("naive_units") - actual)).alias("naive_mae"),
    )
