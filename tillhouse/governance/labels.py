"""Build storage labels from free-text store attributes for cost attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_fold, matches, to_integer
from tillhouse.plans.expressions import with_columns_once

# Maps each label key to its source column in the stores table.
LABEL_SOURCES = {
    "store": "store_id",
    "store_name": "name",
    "region": "region",
    "owner": "owner",
    "cost_center": "cost_center",
    "retention_days": "retention_days",
}
# Label constraints imposed by object stores.
MAX_LENGTH = 63
KEY_PATTERN = "[a-z][a-z0-9_-]{0,62}"
VALUE_PATTERN = "[a-z0-9_-]{0,63}"


def validate_labels(labels: DataFrame) -> DataFrame:
    """Return the labels unchanged, failing the query on the first invalid key or value."""
    key = F.col("label_key")
    value = F.col("label_value")
    error_msg = F.format_string("invalid label %s=%s", key, value)
    return labels.filter(
        F.assert_true(
            matches(key, KEY_PATTERN) & matches(value, VALUE_PATTERN), error_msg
        ).isNull()
    )


def build_store_labels(stores: DataFrame) -> DataFrame:
    """Return one valid label per store and attribute, flagging values that were truncated."""
    string_cols = [
        F.col(name).cast("string").alias(key) for key, name in LABEL_SOURCES.items()
    ]
    attributes = stores.select("store_id", *string_cols)
    raw_labels = attributes.unpivot(
        "store_id", list(LABEL_SOURCES), "label_key", "text"
    ).fillna({"text": ""})
    slug_expr = F.btrim(
        F.regexp_replace(F.lower(ascii_fold("text")), "[^a-z0-9_]+", "-"), F.lit("-")
    )
    slug = F.col("whole")
    too_long = F.length(slug) > MAX_LENGTH
    value = F.when(
        too_long, F.rtrim(F.substring(slug, 1, MAX_LENGTH), F.lit("-_"))
    ).otherwise(slug)
    labels = with_columns_once(raw_labels, whole=slug_expr)
    return validate_labels(
        labels.select(
            "store_id",
            "label_key",
            value.alias("label_value"),
            too_long.alias("was_cut"),
        )
    )


def summarize_by_owner(labels: DataFrame) -> DataFrame:
    """Summarize stores, cost centers and retention by normalized owner, grouping spelling variants of a name."""
    stores = (
        labels.groupBy("store_id")
        .pivot("label_key", list(LABEL_SOURCES))
        .agg(F.max("label_value"))
    )
    retention_days = to_integer(F.col("retention_days"), "int")
    return stores.groupBy("owner").agg(
        F.count("*").alias("stores"),
        F.count_distinct(F.nullif("cost_center", F.lit(""))).alias("cost_centers"),
        F.min(retention_days).alias("min_retention_days"),
        F.max(retention_days).alias("max_retention_days"),
    )
