"""Semantic search: retrieve the nearest products by embedding, then rerank them using shoppers' past choices."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite
from tillhouse.functions.text import words
from tillhouse.functions.times import start_of_day
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.learning import fit_log_odds
from tillhouse.operators.nearest import TILE_ITEMS, nearest
from tillhouse.operators.similarity import Cosine
from tillhouse.plans.scratch import materialize

DIMENSIONS = 16
# Gives about 98% recall, even on vectors with no cluster structure.
APPROXIMATE_EFFORT = 0.2


def _is_valid_embedding() -> Column:
    all_finite = F.forall("embedding", lambda x: is_finite(x).eqNullSafe(True))
    return (
        (F.array_size("embedding") == DIMENSIONS)
        & all_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def audit_embeddings(df: DataFrame, source: str) -> DataFrame:
    """Count valid, missing and invalid (wrong dimension, non-finite or all-zero) embeddings."""
    return df.agg(
        F.lit(source).alias("source"),
        F.count("*").alias("n_rows"),
        F.count_if(_is_valid_embedding()).alias("usable"),
        F.count_if(F.col("embedding").isNull()).alias("missing"),
        F.count_if(~_is_valid_embedding()).alias("faulty"),
        F.min(F.array_size("embedding")).alias("min_dimension"),
        F.max(F.array_size("embedding")).alias("max_dimension"),
    )


def find_nearest_products(
    searches: DataFrame,
    products: DataFrame,
    k: int,
    effort: float = 1.0,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return each search's ``k`` nearest products by cosine distance, ignoring rows without a valid embedding."""

    def select_vectors(df: DataFrame, id_col: str, alias: str) -> DataFrame:
        return df.filter(_is_valid_embedding()).select(
            F.col(id_col).alias(alias), F.col("embedding").alias("vector")
        )

    queries = select_vectors(searches, "text_id", "query")
    items = select_vectors(products, "sku", "item")
    hits = nearest(queries, items, Cosine(), k, effort, tile_items)
    return hits.select(
        F.col("query").alias("text_id"),
        "position",
        F.col("item").alias("sku"),
        "distance",
    )


def _ranking_features() -> dict[str, Column]:
    """Build the reranking features: embedding similarity, stock status and query overlap with each text field."""
    query_tokens = words(F.concat_ws("", "body"))

    def token_overlap(column: str) -> Column:
        field_tokens = F.array_distinct(words(F.concat_ws("", column)))
        return F.zeroifnull(
            F.try_divide(
                F.size(F.array_intersect(field_tokens, query_tokens)),
                F.size(field_tokens),
            )
        )

    overlaps = {
        f"typed_{name}": token_overlap(name)
        for name in ("name", "brand", "variant", "kind", "description")
    }
    return {
        "nearness": -F.col("distance"),
        "stocked": F.col("in_stock").eqNullSafe(True).cast("double"),
        **overlaps,
    }


def rerank(
    searches: DataFrame, products: DataFrame, split_date: date, num_candidates: int = 5
) -> DataFrame:
    """Rerank the candidates of each search from ``split_date`` onward, using a model trained on earlier searches.

    Only the order within a search matters, so each feature is mean-centred over that search's candidates.
    If there is no training data, the retrieval order is kept.
    """
    queries = searches.select(
        "text_id", "body", "written_at", F.col("sku").alias("choice")
    )
    product_attributes = products.select(
        "sku", "name", "brand", "variant", "kind", "description", "in_stock"
    )
    features = _ranking_features()
    search_window = Window.partitionBy("text_id")
    pairs = (
        lookup_join(
            find_nearest_products(searches, products, num_candidates),
            product_attributes,
            "sku",
        )
        .join(queries, "text_id")
        .withColumns(features | {"chosen": F.col("sku") == F.col("choice")})
        .select(
            "text_id",
            "sku",
            F.col("position").alias("retrieved_rank"),
            "chosen",
            (F.col("written_at") < start_of_day(split_date)).alias("earlier"),
            F.bool_or("chosen").over(search_window).alias("answered"),
            *(
                (F.col(name) - F.avg(name).over(search_window)).alias(name)
                for name in features
            ),
        )
    )
    pairs = materialize(pairs, "candidates")
    log_odds = fit_log_odds(
        pairs.filter("earlier AND answered"),
        [F.col(name) for name in features],
        F.col("chosen"),
    )
    return (
        pairs.filter("NOT earlier")
        .withColumn("score", F.col("nearness") if log_odds is None else log_odds)
        .withColumn(
            "final_rank",
            F.row_number().over(search_window.orderBy(F.desc("score"), "sku")),
        )
        .select("text_id", "sku", "retrieved_rank", "score", "final_rank", "chosen")
    )


def evaluate_reranking(ranked: DataFrame) -> DataFrame:
    """Report how often the chosen product was retrieved, and top-1 accuracy before and after reranking."""
    chosen = F.col("chosen")
    final_top = F.col("final_rank") == 1
    retrieved_top = F.col("retrieved_rank") == 1
    labelled_count = F.count_if(final_top & chosen.isNotNull())
    return ranked.agg(
        F.count_if(final_top).alias("searches"),
        labelled_count.alias("labelled"),
        F.count_if(chosen).alias("answer_among_candidates"),
        F.count_if(final_top & ~retrieved_top).alias("changed_top_picks"),
        F.try_divide(F.count_if(retrieved_top & chosen), labelled_count).alias(
            "retrieved_accuracy"
        ),
        F.try_divide(F.count_if(final_top & chosen), labelled_count).alias(
            "reranked_accuracy"
        ),
    )
