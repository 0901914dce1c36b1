"""Lexical matching of shopper texts to the catalog using character trigrams, keywords and substrings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.text import find_all, pieces
from tillhouse.operators.containment import (
    SPECIAL,
    as_regex,
    find_candidate_pairs,
    required_literals,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.term_search import TILE_ROWS, find_top_k_matches
from tillhouse.plans.expressions import with_columns_once

# Words too common to help identify a product.
STOP_WORDS = "a an for the my to of in on and after one each from that".split()


def _normalize_text(text: str) -> Column:
    normalized = F.trim(
        F.regexp_replace(F.lower(F.concat_ws("", text)), "[^a-z0-9]+", " ")
    )
    return F.concat(F.lit(" "), normalized, F.lit(" "))


def match_by_trigrams(
    texts: DataFrame, products: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Match each text to a product name by character trigram similarity, which is robust to abbreviations.

    ``score`` is the cosine similarity of the best match and ``runner_up`` is that of the second best, so a small margin
    indicates an ambiguous match. Normalized texts are deduplicated before searching.
    """
    normalized_texts = texts.select("text_id", _normalize_text("body").alias("query"))
    queries = (
        normalized_texts.select("query")
        .distinct()
        .select("query", pieces("query", 3).alias("terms"))
    )
    product_trigrams = products.select(
        F.col("sku").alias("item"), pieces(_normalize_text("name"), 3).alias("terms")
    )

    def get_value_at_rank(rank: int, value: Column) -> Column:
        return F.max(F.when(F.col("position") == rank, value))

    best_matches = (
        find_top_k_matches(
            queries, product_trigrams, 2, cosine=True, tile_rows=tile_rows
        )
        .groupBy("query")
        .agg(
            get_value_at_rank(1, F.col("item")).alias("match_sku"),
            get_value_at_rank(1, F.col("score")).alias("score"),
            get_value_at_rank(2, F.col("score")).alias("runner_up"),
        )
    )
    return (
        lookup_join(normalized_texts, best_matches, "query")
        .drop("query")
        .fillna(0.0, ["score", "runner_up"])
    )


def evaluate_matches(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the mean score margin over the runner-up and the match accuracy for each text ``kind``."""
    return (
        matches.join(texts, "text_id")
        .groupBy("kind")
        .agg(
            F.count("*").alias("texts"),
            F.avg(F.col("score") - F.col("runner_up")).alias("mean_margin"),
            F.count("sku").alias("labelled"),
            F.try_divide(
                F.count_if(F.col("match_sku") == F.col("sku")), F.count("sku")
            ).alias("accuracy"),
        )
    )


def _extract_keywords(*columns: str) -> Column:
    return F.array_except(
        find_all(F.lower(F.concat_ws(" ", *columns)), "[a-z0-9'-]+"), F.lit(STOP_WORDS)
    )


def match_by_keywords(
    searches: DataFrame, products: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each search's best product and its aisle, by distinct keyword overlap with the name and description."""
    normalized_searches = searches.select(
        "text_id",
        F.array_join(F.sort_array(_extract_keywords("body")), " ").alias("query"),
    )
    queries = (
        normalized_searches.select("query")
        .distinct()
        .select("query", _extract_keywords("query").alias("terms"))
    )
    product_keywords = products.select(
        F.col("sku").alias("item"),
        _extract_keywords("name", "description").alias("terms"),
    )
    best_matches = find_top_k_matches(
        queries, product_keywords, 1, cosine=False, tile_rows=tile_rows
    )
    matches_with_aisle = lookup_join(
        best_matches, products.select(F.col("sku").alias("item"), "aisle"), "item"
    )
    return lookup_join(normalized_searches, matches_with_aisle, "query").select(
        "text_id",
        F.col("item").alias("match_sku"),
        "aisle",
        F.zeroifnull("score").cast("int").alias("overlap"),
    )


def count_name_mentions(products: DataFrame, shopper_texts: DataFrame) -> DataFrame:
    """Count the texts that contain each product name, ignoring case.

    ``pattern_hits`` counts matches when the name is used as an unescaped regex, where dots, brackets and plus signs act
    as metacharacters. It is null if the name is not a valid regex.
    """
    distinct_texts = (
        shopper_texts.dropna(subset="body")
        .groupBy(F.lower("body").alias("text"))
        .agg(F.min("text_id").alias("text_id"), F.count("*").alias("copies"))
    )
    search_term = F.col("needle")
    regex = F.col("regex")
    text = F.col("text")
    product_names = products.select("name", F.lower("name").alias("needle")).distinct()
    patterns = with_columns_once(
        product_names.select("needle").distinct(), regex=as_regex(search_term)
    )
    exact_literals = F.array(F.array(search_term))
    literal_sets = F.when(
        regex.isNotNull() & search_term.rlike(SPECIAL),
        F.concat(exact_literals, required_literals(search_term)),
    )
    candidates = find_candidate_pairs(
        patterns.select(
            search_term,
            F.explode(literal_sets.otherwise(exact_literals)).alias("literals"),
        ),
        distinct_texts,
    )
    hit_counts = (
        lookup_join(
            lookup_join(candidates, patterns, "needle", "inner"),
            distinct_texts,
            "text_id",
            "inner",
        )
        # Sort by pattern so that consecutive rows reuse the compiled regex.
        .sortWithinPartitions("needle")
        .transform(
            with_columns_once,
            literal=text.contains(search_term),
            matched=F.regexp_like(text, regex),
        )
        .groupBy("needle")
        .agg(
            total("copies", F.col("literal")).alias("literal"),
            total("copies", F.col("matched")).alias("matched"),
        )
    )
    return (
        product_names.join(patterns, "needle")
        .join(hit_counts, "needle", "left")
        .select(
            "name",
            F.zeroifnull("literal").alias("literal_hits"),
            F.when(regex.isNotNull(), F.zeroifnull("matched")).alias("pattern_hits"),
        )
    )
