"""Row- and column-level access control for shelf prices."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import rounded_ratio, total, as_long
from tillhouse.operators.joins import lookup_join, keep_latest_version
from tillhouse.sources.filesystem import SharedPath

BUYER = "buyer"
ROLES = (BUYER, "clerk")
# Row access policies on the price table: each SQL predicate grants access to the rows it matches.
POLICIES = {
    "north_stores": "region = 'north'",
    "south_promos": "region = 'south' AND on_promo",
    "closed_store": "store_id = 'S999999'",
}


def _latest_price_lists(price_files: DataFrame, *extra_cols: str) -> DataFrame:
    prices = price_files.select(
        "store_id", "file_version", "sku", "price_cents", "on_promo", *extra_cols
    )
    return keep_latest_version(prices, ["store_id"], "file_version").drop(
        "file_version"
    )


def _require_non_null(col_name: str) -> Column:
    return F.coalesce(col_name, F.raise_error(f"a request has no {col_name}")).alias(
        col_name
    )


def serve_price_requests(price_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Return current store prices for each (``store_id``, ``role``) request, masking cost and margin for non-buyers.

    A null store or role fails the query rather than returning unauthorized or incomplete results.
    """
    validated = requests.select(
        F.inline(
            F.array(F.struct(_require_non_null("store_id"), _require_non_null("role")))
        )
    )
    masked_cost = F.when(F.col("role") == BUYER, F.col("cost_cents"))
    return lookup_join(
        _latest_price_lists(price_files, "cost_cents"), validated, "store_id", "inner"
    ).select(
        "store_id",
        "role",
        "sku",
        "price_cents",
        "on_promo",
        masked_cost.alias("cost_cents"),
        rounded_ratio(
            100 * (as_long("price_cents") - masked_cost), "price_cents", 14, 1
        ).alias("margin_pct"),
    )


def price_view(price_files: DataFrame, store_id: str, role: str) -> DataFrame:
    """Return prices for one store and role, reading only that store's rows. An unknown store returns no rows."""
    if not store_id or not role:
        raise ValueError("a request needs a store and a role")
    request = price_files.sparkSession.range(1).select(
        F.lit(store_id).alias("store_id"), F.lit(role).alias("role")
    )
    return serve_price_requests(
        price_files.filter(F.col("store_id") == store_id), request
    )


def regional_prices(price_files: DataFrame, stores: DataFrame) -> DataFrame:
    """Join each store's current prices with its region. The access policies apply to this table."""
    return lookup_join(
        _latest_price_lists(price_files),
        stores.select("store_id", "region"),
        "store_id",
    )


def read_policies(spark: SparkSession, path: str | None) -> Mapping[str, str]:
    """Read a JSON mapping of policy names to SQL predicates, or return the defaults if no path is given."""
    return json.loads(SharedPath(spark, path).read_text()) if path else POLICIES


def _allowed_by_any_policy(policies: Mapping[str, str]) -> Column:
    return F.array_max(F.array(F.lit(False), *map(F.expr, policies.values())))


def audit_policies(df: DataFrame, policies: Mapping[str, str] = POLICIES) -> DataFrame:
    """Count the rows and stores matched by each policy, by any policy and by none, in a single pass.

    A policy that matches no rows is flagged as ``dead``. Predicates are evaluated as SQL, so they must come from a
    trusted source.
    """
    visible = _allowed_by_any_policy(policies)
    scopes = {name: F.expr(sql) for name, sql in policies.items()} | {
        "visible": visible,
        "uncovered": ~visible,
    }
    per_store = df.groupBy("store_id").agg(
        F.array(*map(F.count_if, scopes.values())).alias("opened")
    )

    def summarize_scope(index: int, scope: str) -> Column:
        match_count = F.col("opened")[index]
        return F.struct(
            F.lit(scope).alias("scope"),
            total(match_count).alias("n_rows"),
            F.count_if(match_count > 0).alias("n_stores"),
            ((total(match_count) == 0) & (scope in policies)).alias("dead"),
        )

    summary = F.array(
        *(summarize_scope(index, scope) for index, scope in enumerate(scopes))
    )
    return per_store.agg(summary.alias("scopes")).select(F.inline("scopes"))


def find_uncovered_rows(
    df: DataFrame, policies: Mapping[str, str] = POLICIES
) -> DataFrame:
    """Return the rows that match no access policy."""
    return df.filter(~_allowed_by_any_policy(policies))
