"""Predict same-day stockouts.

The planner's rule-based baseline (stock below forecast) ignores that forecasts are biased by department and don't
account for promotions or weekends. Gradient-boosted trees learn those corrections.
"""

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import (
    Bucketizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import EPSILON, is_finite
from tillhouse.functions.times import is_weekend
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.scratch import materialize, staged
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.tables import distinct_shelf_days

NUMERIC_FEATURES = ["on_hand", "forecast_units", "cover"]
_BINS = 32


def shelf_cases(shelf_days: DataFrame, products: DataFrame) -> DataFrame:
    """Build model features for shelf-days with a stockout label, an on-hand count and a positive, finite forecast."""
    forecast = F.col("forecast_units")
    valid_df = shelf_days.dropna(subset=["stockout", "on_hand"]).filter(
        (forecast > 0) & is_finite(forecast)
    )
    deduplicated_df = distinct_shelf_days(
        valid_df, "on_promo", "on_hand", "forecast_units", "stockout"
    )
    return (
        lookup_join(deduplicated_df, products.select("sku", "department"), "sku")
        .fillna({"department": "(unknown)"})
        .withColumn("weekend", is_weekend("sale_date"))
        .withColumn("cover", F.col("on_hand") / F.greatest(forecast, F.lit(EPSILON)))
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Train the classifier and save the pipeline to ``model_dir``, which must not exist yet.

    Trees only split at quantile boundaries, so shelf-days are pre-aggregated into counts per combination of bins. The
    160 boosting passes then run over those weighted rows, whose number doesn't grow with the number of stores.
    """
    department_indexer = StringIndexer(
        inputCol="department",
        outputCol="department_no",
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    ).fit(examples)
    quantiles = examples.approxQuantile(
        NUMERIC_FEATURES, [step / _BINS for step in range(1, _BINS)], 0.001
    )
    bin_cols = [f"{name}_bin" for name in NUMERIC_FEATURES]
    stages = [
        department_indexer,
        Bucketizer(
            inputCols=NUMERIC_FEATURES,
            outputCols=bin_cols,
            splitsArray=[
                [-math.inf, *sorted(set(edges)), math.inf] for edges in quantiles
            ],
        ),
        # Copy the bin columns to drop their metadata, which would make the trees treat them as unordered categories.
        SQLTransformer(
            statement=f"SELECT *, {', '.join(f'{name} + 0 AS {name}_no' for name in bin_cols)} FROM __THIS__"
        ),
    ]
    features = [
        "department_no",
        "on_promo",
        "weekend",
        *(f"{name}_no" for name in bin_cols),
    ]
    counts = (
        PipelineModel(stages)
        .transform(examples)
        .groupBy(*features, F.expr("double(stockout) AS label"))
        .count()
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    classifier = GBTClassifier(
        maxIter=40,
        maxDepth=4,
        stepSize=0.3,
        maxBins=max(_BINS, len(department_indexer.labels)) + 1,
        weightCol="count",
        seed=1,
    )
    model = classifier.fit(assembler.transform(materialize(counts, "binned-cases")))
    PipelineModel([*stages, assembler, model]).save(model_dir)


def score(examples: DataFrame, model_dir: str | None) -> DataFrame:
    """Predict each shelf-day's stockout probability with the saved model, or the rule-based baseline if none is given."""
    rule_flag = F.col("on_hand") < F.col("forecast_units")
    probability = rule_flag.cast("double")
    if model_dir:
        examples = PipelineModel.load(model_dir).transform(examples)
        probability = vector_to_array("probability")[1]
    return examples.select(
        "store_id",
        "sku",
        "sale_date",
        probability.alias("probability"),
        (probability > 0.5).alias("predicted"),
        rule_flag.alias("rule_flag"),
        F.col("stockout").alias("actual"),
    )


def predict(examples: DataFrame, first_day: date, model_dir: str) -> DataFrame:
    """Score shelf-days on or after ``first_day``, first training on earlier days if ``model_dir`` doesn't exist."""
    scoring_df = examples.filter(F.col("sale_date") >= first_day)
    if not SharedPath(examples.sparkSession, model_dir).exists():
        with staged(
            examples.filter(F.col("sale_date") < first_day), "shelf-cases"
        ) as train_df:
            if train_df.isEmpty():
                return score(scoring_df, None)
            train(train_df, model_dir)
    return score(scoring_df, model_dir)


def compare_with_rule(predictions: DataFrame) -> DataFrame:
    """Report accuracy and missed stockouts (false negatives) for the model and the rule-based baseline."""
    flag, actual = F.col("flag"), F.col("actual")
    return (
        predictions.selectExpr(
            "actual",
            "stack(2, 'model', predicted, 'rule', rule_flag) AS (method, flag)",
        )
        .groupBy("method")
        .agg(
            F.count("*").alias("shelf_days"),
            F.avg((flag == actual).cast("double")).alias("accuracy"),
            F.count_if(actual).alias("stockouts"),
            F.count_if(actual & ~flag).alias("missed_stockouts"),
        )
    )
