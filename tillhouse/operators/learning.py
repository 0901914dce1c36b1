"""Spark ML linear models and text classifiers that handle empty or single-class training data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.scratch import staged

# Keeps the normal equations solvable when features are collinear, with negligible effect on predictions.
_RIDGE = 1e-10
# Number of feature hashing buckets. Bounds the size of a text model without dropping any terms.
TERM_SLOTS = 1 << 20


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into the ``features`` vector that Spark ML expects."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (feature.cast("double") * float(w) for feature, w in zip(features, weights)),
        F.lit(float(intercept)),
    )


def fit_least_squares(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a linear model with an intercept and return its prediction expression, or 0 if ``train_df`` is empty."""
    examples = train_df.select(
        feature_vector(features), target.cast("double").alias("label")
    )
    if examples.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(examples)
    return _weighted_sum(features, model.coefficients.toArray(), model.intercept)


def regress_with_classes(
    train_df: DataFrame,
    df: DataFrame,
    categorical_cols: Sequence[str],
    features: Sequence[Column],
    target: Column,
) -> DataFrame:
    """Fit least squares on numeric and categorical features, and add the prediction to ``df`` as ``fitted``.

    Categorical columns use sparse one-hot encoding, so they can have any cardinality. An unseen category adds nothing
    to the intercept. Predictions are null if ``train_df`` is empty.
    """
    with staged(
        train_df.select(
            *categorical_cols, feature_vector(features), target.alias("label")
        ),
        "examples",
    ) as examples:
        if examples.isEmpty():
            return df.withColumn("fitted", F.lit(None).cast("double"))
        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in categorical_cols]
            for suffix in ("number", "flags")
        )
        stages = [
            StringIndexer(
                inputCols=categorical_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(inputCols=["features", *one_hot_cols], outputCol="_design"),
            LinearRegression(
                featuresCol="_design",
                predictionCol="fitted",
                regParam=_RIDGE,
                maxIter=1000,
                tol=1e-12,
            ),
        ]
        model = Pipeline(stages=stages).fit(examples)
    return model.transform(df.select("*", feature_vector(features))).select(
        *df.columns, "fitted"
    )


def fit_log_odds(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Fit a logistic regression and return its log-odds expression, or None unless both classes are present."""
    if train_df.select(label).distinct().count() < 2:
        return None
    examples = train_df.select(
        feature_vector(features), label.cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30).fit(examples)
    return _weighted_sum(features, model.coefficients.toArray(), model.intercept)


def classify_terms(
    train_df: DataFrame, df: DataFrame, terms: Column, label: Column, classes: Sequence
) -> DataFrame:
    """Train a classifier for ``label`` on an array of terms, and add ``predicted``, one of ``classes``, to ``df``.

    The model is a logistic regression on binary term features, with an elastic-net penalty for feature selection.
    Duplicate training rows are combined into one weighted example. Rows with a label outside ``classes`` are ignored;
    if no examples remain, the first class is predicted.
    """
    class_array = F.lit(list(classes))
    terms = F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), F.lit(TERM_SLOTS)).cast("string")
    )
    examples = train_df.groupBy(
        F.sort_array(F.array_distinct(terms)).alias("_terms"),
        (F.array_position(class_array, label) - 1).alias("label"),
    ).count()
    with staged(examples.filter("label >= 0"), "examples") as examples:
        min_label, max_label, max_terms = examples.agg(
            F.min("label"), F.max("label"), F.max(F.size("_terms"))
        ).first()
        if min_label == max_label or not max_terms:
            return df.withColumn("predicted", class_array[min_label or 0])
        # The vocabulary can hold every hash bucket. Indexing only those in use avoids fitting weights for empty ones.
        vectorizer = CountVectorizer(
            inputCol="_terms", outputCol="_vector", binary=True, vocabSize=TERM_SLOTS
        )
        vectorizer_model = vectorizer.fit(examples)
        classifier = LogisticRegression(
            featuresCol="_vector",
            weightCol="count",
            regParam=0.01,
            elasticNetParam=0.5,
            maxIter=40,
            tol=1e-4,
        )
        model = classifier.fit(vectorizer_model.transform(examples))
    predictions = model.transform(
        vectorizer_model.transform(df.withColumn("_terms", terms))
    )
    return predictions.select(
        *df.columns, class_array[F.col("prediction").cast("int")].alias("predicted")
    )


def classify_label_sets(
    train_df: DataFrame,
    df: DataFrame,
    terms: Column,
    labels_col: str,
    labels: Sequence[str],
    name: str,
) -> DataFrame:
    """Train a multi-label classifier on the array column ``labels_col`` and score ``df``.

    Returns one row per input row and label (in column ``name``), with ``predicted`` and ``actual``. Each term is
    crossed with the candidate label, so a single fit learns a separate model for every label.
    """

    def explode_labels(input_df: DataFrame) -> DataFrame:
        has_label = F.array_contains(F.array_compact(labels_col), F.col(name))
        return input_df.withColumn(name, F.explode(F.lit(list(labels)))).withColumn(
            "actual", has_label
        )

    crossed_terms = F.transform(
        F.array_append(terms, ""), lambda term: F.concat_ws(":", name, term)
    )
    return classify_terms(
        explode_labels(train_df),
        explode_labels(df),
        crossed_terms,
        F.col("actual"),
        [False, True],
    )
