"""Summarize labelled reviews for store and department managers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.text import map_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.reviews.triage import NO_ISSUE

# Minimum mentions for a top issue, so that one-off complaints are not reported.
MIN_MENTIONS = 2
# Headline text for each service desk issue label.
ISSUE_PHRASES = {
    "out_of_stock": "empty shelves",
    "price": "prices",
    "wait_time": "waiting times",
    "quality": "product quality",
    "staff": "service from staff",
}


def _group_labels_by_count(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count labels per group and ``field``, then collapse labels with the same count (``votes``) into one row.

    ``votes`` is null for missing labels and for the ``NO_ISSUE`` issue label.
    """
    label = F.col("label")
    is_vote = label.isNotNull() & ((F.col("field") != "issue") | (label != NO_ISSUE))
    return (
        reviews.unpivot(list(keys), ["issue", "sentiment"], "field", "label")
        .groupBy(*keys, "field", label)
        .count()
        .groupBy(*keys, "field", F.when(is_vote, F.col("count")).alias("votes"))
        .agg(
            F.min(label).alias("first_label"),
            (F.count("*") > 1).alias("tied"),
            F.sum("count").alias("reviews"),
            F.bool_or(label.eqNullSafe("out_of_stock")).alias("out_of_stock"),
        )
    )


def _summarize_reviews(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_issue = F.col("field") == "issue"

    def get_top_label(field_filter: Column) -> Column:
        return F.max(
            F.when(
                field_filter & F.col("votes").isNotNull(),
                F.struct("votes", "first_label", "tied"),
            )
        )

    top_issue = get_top_label(is_issue)
    top_sentiment = get_top_label(~is_issue)
    return (
        _group_labels_by_count(reviews, keys)
        .groupBy(*keys)
        .agg(
            total("reviews", is_issue).alias("comments"),
            F.when(top_issue["votes"] >= MIN_MENTIONS, top_issue["first_label"])
            .otherwise(NO_ISSUE)
            .alias("top_issue"),
            F.coalesce(top_issue["votes"], F.lit(0)).alias("mentions"),
            top_issue["tied"].eqNullSafe(True).alias("tied"),
            top_sentiment["first_label"].alias("sentiment"),
            top_sentiment["votes"].alias("sentiment_reviews"),
            F.bool_or(is_issue & F.col("out_of_stock")).alias("any_out_of_stock"),
        )
    )


def summarize_by_level(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the most frequent issue and sentiment for each store and each department."""
    enriched = lookup_join(reviews, products.select("sku", "department"), "sku")
    stack_expr = (
        "stack(2, 'store', store_id, 'department', department) AS (level, group_key)"
    )
    return _summarize_reviews(
        enriched.selectExpr(stack_expr, "issue", "sentiment"), ["level", "group_key"]
    ).drop("sentiment_reviews")


def build_headlines(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Build a headline per department from its top sentiment, its top issue and that issue's most reported product.

    Headlines are built from exact counts, so every figure can be verified against the other output columns.
    """
    keys = ["department"]
    enriched = lookup_join(
        reviews.select("sku", "issue", "sentiment"),
        products.select("sku", "name", *keys),
        "sku",
    )
    issue_keys = [*keys, "top_issue"]
    product_counts = (
        enriched.withColumnRenamed("issue", "top_issue")
        .groupBy(*issue_keys, "name")
        .count()
    )
    top_products = top_k_per_group(
        product_counts.dropna(subset="name"),
        issue_keys,
        [F.desc("count"), "name"],
        1,
        "_place",
    )
    summary = lookup_join(
        _summarize_reviews(enriched, keys), top_products, issue_keys, nulls_match=True
    )

    issue = F.col("top_issue")
    review_count = F.col("comments")
    product = F.when(issue != NO_ISSUE, F.trim(F.regexp_replace("name", r"\s+", " ")))
    department_text = F.coalesce(F.initcap("department"), F.lit("Unassigned products"))
    count_text = F.concat(
        review_count, F.when(review_count == 1, " review").otherwise(" reviews")
    )
    rated_text = F.concat(
        "sentiment_reviews", F.lit(" of "), count_text, F.lit(" "), "sentiment"
    )
    sentiment_text = F.coalesce(rated_text, F.concat(count_text, F.lit(" unrated")))
    issue_text = F.coalesce(map_literal(ISSUE_PHRASES)[issue], issue)
    complaint_text = F.concat_ws(
        ", most often about ",
        F.format_string(
            "the top complaint is %s (%d mentions)", issue_text, "mentions"
        ),
        product,
    )
    suffix = F.when(issue == NO_ISSUE, "no complaint recurs").otherwise(complaint_text)
    return summary.select(
        *keys,
        F.format_string(
            "%s: %s, and %s.", department_text, sentiment_text, suffix
        ).alias("headline"),
        review_count,
        "sentiment",
        (F.col("sentiment_reviews") / review_count).alias("sentiment_share"),
        issue,
        "mentions",
        product.alias("top_product"),
    )
