"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.partitions import spread

TILE_ROWS = 1024


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` (``left``, ``inner``, ``left_semi`` or ``left_anti``).

    No broadcast hint is applied: Spark broadcasts ``lookup_df`` if its runtime size is below the session threshold.
    Otherwise, adaptive query execution (AQE) splits skewed partitions across tasks, but only if the join has its own
    shuffle on both sides and nothing downstream relies on its partitioning. A plain equi-join next to an aggregation
    on the same key fails both conditions. A null-safe join always meets them, because it is partitioned on derived
    expressions that no aggregation shares.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        lookup_df = _drop_null_keys(lookup_df, keys)
        df = _drop_null_keys(df, keys) if how in ("inner", "left_semi") else df
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int = TILE_ROWS,
    target_tiles: int | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to handle skew.

    A hot key can produce a large Cartesian product from an input too small for AQE to split. Each side of a key is
    salted into buckets of about ``tile_rows`` rows, and the join is partitioned by bucket pair (tile). Both inputs are
    read twice, so they should be materialized or cheap to recompute.

    Each row is replicated to every bucket of the other side, so with a fixed bucket size the shuffle grows with the
    number of pairs. A key that would exceed ``target_tiles`` gets larger buckets, keeping its shuffle linear in its rows.
    """

    def count_by_key(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(f"{side}_rows"))

    def count_buckets(side: str) -> Column:
        bucket_size = F.lit(tile_rows)
        if target_tiles:
            bucket_size = F.greatest(
                bucket_size,
                F.sqrt(F.col("_left_rows") / target_tiles * F.col("_right_rows")),
            )
        return F.ceil(F.col(f"{side}_rows") / bucket_size).alias(f"{side}_parts")

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_parts")).alias(side)
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
        ).alias(other_side)
        return spread(
            lookup_join(df, bucket_counts, key, "inner").select(
                *df.columns, salt, other_salts
            ),
            *tile_keys,
        )

    tile_keys = [key, "_left", "_right"]
    bucket_counts = (
        count_by_key(left, "_left")
        .join(count_by_key(right, "_right"), key)
        .select(key, count_buckets("_left"), count_buckets("_right"))
    )
    return (
        add_salts(left, "_left", "_right")
        .join(add_salts(right, "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group into one task."""
    return lookup_join(
        df, df.groupBy(*keys).agg(*agg_exprs), keys, "inner", nulls_match=True
    )


def _filter_to_version(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Keep each group's distinct rows at the version selected by ``agg_func``.

    Rows that differ only in version are deduplicated before the join, which removes duplicates and unchanged rows.
    """
    deduplicated = df.groupBy(*df.drop(version_col).columns).agg(
        agg_func(version_col).alias(version_col)
    )
    target_versions = df.groupBy(*keys).agg(agg_func(version_col).alias(version_col))
    return lookup_join(
        deduplicated,
        target_versions,
        target_versions.columns,
        "left_semi",
        nulls_match=True,
    ).select(*df.columns)


def keep_latest_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep the distinct rows with the highest ``version_col`` in each group."""
    return _filter_to_version(df, keys, version_col, F.max)


def keep_earliest_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep the distinct rows with the lowest ``version_col`` in each group."""
    return _filter_to_version(df, keys, version_col, F.min)


def flatten_star_schema(
    fact_name: str, facts: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Join facts to each dimension (``name: (table, join key)``) and prefix every column with its table name."""
    flat_df = facts.toDF(*(f"{fact_name}_{column}" for column in facts.columns))
    for dim_name, (dim_df, key) in dimensions.items():
        dim_cols = [
            F.col(column).alias(f"{dim_name}_{column}") for column in dim_df.columns
        ]
        flat_df = lookup_join(
            flat_df,
            dim_df.select(F.col(key).alias(f"{fact_name}_{key}"), *dim_cols),
            f"{fact_name}_{key}",
            "inner",
        )
    return flat_df
