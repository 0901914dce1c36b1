"""Maintain current shelf prices and price history from streams of price files and price changes.

Both are append-only, so the amount a micro-batch writes depends on the batch rather than on the size of the table.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import SIGN, net_rows, signed_changes
from tillhouse.operators.history import bitemporal_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.partitions import collect_partition_values, spread
from tillhouse.plans.scratch import staged
from tillhouse.sources.warehouse import Commit, Snapshot
from tillhouse.streaming.sink import Flow

PRICE_LINES_TABLE = "price_file_lines"
PRICE_LINES_SCHEMA = (
    "store_id string, file_version int, sku string, price_cents int, load string"
)
VERSIONS_TABLE = "current_file_versions"
VERSIONS_SCHEMA = "store_id string, file_version int, load string"
FILE_KEYS = ["store_id", "file_version"]
CHANGES_TABLE = "price_changes"
HISTORY_LOG_TABLE = "price_history_log"
HISTORY_LOG_SCHEMA = f"""
    layer string, sku string, price_cents int, start_date date, end_date date, from_batch int, to_batch int,
    {SIGN} int, bucket int"""
PRICE_KEYS = ["layer", "sku"]
PRICE_BUCKET_EXPR = "int(pmod(xxhash64(layer, sku), 1024))"


def update_shelf_prices(commit: Commit, batch: DataFrame) -> None:
    """Replace all of each store's prices with those from its highest file version.

    A small table tracks each store's current version and the loads containing its lines, so updating that table
    replaces the store's prices atomically. Additional lines for the current version are appended, late-arriving older
    files are ignored, and a load's partition is dropped once it no longer contains a current version.
    """
    commit.create(PRICE_LINES_TABLE, PRICE_LINES_SCHEMA, partition_by="load")
    lines = batch.select(
        *FILE_KEYS, "sku", "price_cents", F.lit(uuid.uuid4().hex).alias("load")
    )
    all_versions = commit.read(VERSIONS_TABLE, VERSIONS_SCHEMA).unionByName(
        lines.select(*FILE_KEYS, "load").distinct()
    )
    latest = top_k_per_group(
        all_versions, ["store_id"], [F.desc("file_version")], 1, "_place", ties=True
    ).drop("_place")
    current_versions = commit.overwrite(VERSIONS_TABLE, latest)
    commit.append(
        PRICE_LINES_TABLE,
        lookup_join(lines, current_versions.select(*FILE_KEYS), FILE_KEYS, "left_semi"),
    )
    active_loads = collect_partition_values(current_versions, "load")
    commit.take(PRICE_LINES_TABLE, lambda load_id: load_id not in active_loads)


def shelf_prices(tables: Snapshot) -> DataFrame:
    """Return the distinct lines of each store's current price file."""
    versions = tables.read(VERSIONS_TABLE, VERSIONS_SCHEMA).select(*FILE_KEYS)
    return (
        lookup_join(
            tables.read(PRICE_LINES_TABLE, PRICE_LINES_SCHEMA),
            versions,
            FILE_KEYS,
            "left_semi",
        )
        .drop("load")
        .distinct()
    )


def _cluster_by_bucket(df: DataFrame) -> DataFrame:
    """Cluster rows by the hash bucket of their price key, so a scan for a few keys can skip unrelated row groups."""
    bucketed = df.withColumn("bucket", F.expr(PRICE_BUCKET_EXPR))
    return bucketed.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", *PRICE_KEYS
    )


def _filter_new_changes(batch: DataFrame, stored_changes: DataFrame) -> DataFrame:
    """Return the highest price per key, effective date and feed batch, unless it is already stored."""
    is_stored = F.col("known")
    price = F.col("price_cents")
    return (
        batch.withColumn("known", F.lit(False))
        .unionByName(stored_changes.withColumn("known", F.lit(True)))
        .groupBy(*PRICE_KEYS, "effective_date", "feed_batch")
        .agg(
            F.max(price).alias("price_cents"),
            (
                F.bool_or(is_stored)
                & F.max(F.when(is_stored, price)).eqNullSafe(F.max(price))
            ).alias("known"),
        )
        .filter(~is_stored)
        .select(*batch.columns)
    )


def _find_affected_prices(
    new_changes: DataFrame, stored_changes: DataFrame
) -> DataFrame:
    """Return each changed price key with its earliest new feed batch, ``since``, and the ``batches`` to recompute.

    These are ``since - 1`` and every later feed batch that changed the price, regardless of arrival order.
    """
    since = F.col("since")
    later_batches = F.sort_array(
        F.filter("batches", lambda feed_batch: feed_batch >= since)
    )
    return (
        new_changes.withColumn("since", F.col("feed_batch"))
        .unionByName(stored_changes, allowMissingColumns=True)
        .groupBy(*PRICE_KEYS)
        .agg(F.min(since).alias("since"), F.collect_set("feed_batch").alias("batches"))
        .filter(since.isNotNull())
        .withColumn("batches", F.array_prepend(later_batches, since - 1))
    )


def update_price_history(commit: Commit, batch: DataFrame) -> None:
    """Close the history records that the batch supersedes and open new ones. Redelivered changes are ignored.

    Each affected price is recomputed only from its earliest new feed batch, ``since``. Earlier changes are collapsed
    into one baseline version, whose spans get their original ``from_batch`` from the stored history. The history is an
    append-only changelog: closing a row appends a retraction and the closed version of the row.
    """
    buckets = collect_partition_values(batch, F.expr(PRICE_BUCKET_EXPR))
    if not buckets:
        return
    commit.create(CHANGES_TABLE, _cluster_by_bucket(batch).schema)
    commit.create(HISTORY_LOG_TABLE, HISTORY_LOG_SCHEMA)

    def read_buckets(table: str) -> DataFrame:
        return (
            commit.read(table)
            .filter(f"bucket IN ({', '.join(map(str, buckets))})")
            .drop("bucket")
        )

    # The scans can skip changes sent, and history rows closed, before this micro-batch's earliest feed batch.
    min_batch = F.lit(batch.agg(F.min("feed_batch")).first()[0])
    recent_changes = read_buckets(CHANGES_TABLE).filter(
        F.col("feed_batch").isNull() | (F.col("feed_batch") >= min_batch)
    )
    recent_log = read_buckets(HISTORY_LOG_TABLE).filter(
        F.col("to_batch").isNull() | (F.col("to_batch") >= min_batch)
    )

    new_changes = commit.append(
        CHANGES_TABLE, _cluster_by_bucket(_filter_new_changes(batch, recent_changes))
    )
    affected = _find_affected_prices(new_changes, recent_changes)
    baseline_batch = F.col("since") - 1
    changes = (
        spread(
            lookup_join(read_buckets(CHANGES_TABLE), affected, PRICE_KEYS, "inner"),
            *PRICE_KEYS,
            "effective_date",
        )
        .groupBy(
            *PRICE_KEYS,
            "effective_date",
            F.greatest("feed_batch", baseline_batch).alias("batch"),
            "batches",
        )
        .agg(
            F.max(F.struct("feed_batch", "price_cents"))["price_cents"].alias(
                "price_cents"
            )
        )
    )
    spans = bitemporal_spans(
        changes, PRICE_KEYS, "batch", "effective_date", "price_cents", "batches"
    )
    log_rows = lookup_join(
        recent_log, affected.drop("batches"), PRICE_KEYS, "inner"
    ).filter("to_batch IS NULL OR to_batch >= since")
    with staged(net_rows(log_rows), "held-spans") as old_spans:
        # Partition the stored spans like the new ones, so combining them needs no additional shuffle.
        old_spans = spread(old_spans, *PRICE_KEYS, "start_date")
        baseline = old_spans.filter(F.col("from_batch") <= baseline_batch).select(
            *PRICE_KEYS, "start_date", "since", F.col("from_batch").alias("origin")
        )
        from_batch = F.when(
            F.col("from_batch") == baseline_batch, F.col("origin")
        ).otherwise(F.col("from_batch"))
        spans = spans.join(baseline, [*PRICE_KEYS, "start_date"], "left").withColumn(
            "from_batch", from_batch
        )
        commit.append(
            HISTORY_LOG_TABLE,
            _cluster_by_bucket(
                signed_changes(old_spans.drop("since"), spans.drop("since", "origin"))
            ),
        )


def price_history(tables: Snapshot) -> DataFrame:
    """Return every date span of every price, with the range of feed batches for which that record was current."""
    return net_rows(tables.read(HISTORY_LOG_TABLE, HISTORY_LOG_SCHEMA).drop("bucket"))


SHELF_PRICE_FLOW = Flow(
    source="price_files",
    arrival="loaded_at",
    columns=("store_id", "file_version", "sku", "price_cents"),
    update=update_shelf_prices,
    result=shelf_prices,
)
HISTORY_FLOW = Flow(
    source="price_feed",
    arrival="feed_batch",
    columns=("feed_batch", "layer", "sku", "price_cents", "effective_date"),
    update=update_price_history,
    result=price_history,
)
