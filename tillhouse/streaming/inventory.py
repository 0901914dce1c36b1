"""SCD Type 2 history of on-hand inventory, maintained from a stream of full nightly store snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.history import extend_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.warehouse import Commit
from tillhouse.streaming.sink import Flow

HISTORY_TABLE = "inventory_history"
HISTORY_SCHEMA = (
    "store_id string, sku string, on_hand int, start_date date, end_date date"
)
PROGRESS_TABLE = "snapshot_progress"
PROGRESS_SCHEMA = "store_id string, seen array<date>"
REJECTED_SNAPSHOTS_TABLE = "refused_snapshots"


def _update_snapshot_progress(commit: Commit, batch: DataFrame) -> DataFrame:
    """Record each store's snapshot dates, splitting new dates into in-order (``days``) and out-of-order (``late``)."""
    batch_dates = batch.groupBy("store_id").agg(
        F.collect_set("sale_date").alias("arrived")
    )
    seen = F.coalesce("earlier", F.array())
    unseen = F.sort_array(F.array_except(F.coalesce("arrived", F.array()), seen))
    late = F.filter(unseen, lambda day: day < F.array_max(seen))
    previous_progress = commit.read(PROGRESS_TABLE, PROGRESS_SCHEMA).select(
        "store_id", F.col("seen").alias("earlier")
    )
    progress = previous_progress.join(batch_dates, "store_id", "full")
    columns = (
        F.concat(seen, unseen).alias("seen"),
        F.array_except(unseen, late).alias("days"),
        late.alias("late"),
    )
    return commit.overwrite(PROGRESS_TABLE, progress.select("store_id", *columns))


def update_inventory(commit: Commit, batch: DataFrame) -> None:
    """Apply the snapshots that are newer than the last one applied for their store, in date order.

    A snapshot must arrive in a single micro-batch, since a missing SKU is treated as deleted. Closed rows are written
    once and never read again, so a snapshot that first arrives after a newer one can't be applied. Its rows are
    appended to ``REJECTED_SNAPSHOTS_TABLE``.
    """
    commit.create(
        HISTORY_TABLE,
        HISTORY_SCHEMA,
        partition_by="IF(end_date IS NULL, 'open', 'closed')",
    )
    progress = _update_snapshot_progress(commit, batch)
    new_dates = progress.select("store_id", "days")
    late_dates = progress.select("store_id", F.explode("late").alias("sale_date"))
    if not late_dates.isEmpty():
        commit.append(
            REJECTED_SNAPSHOTS_TABLE,
            lookup_join(batch, late_dates, late_dates.columns, "left_semi"),
        )
    open_spans = commit.take(HISTORY_TABLE, lambda state: state == "open")
    commit.append(
        HISTORY_TABLE,
        extend_spans(
            open_spans, batch, new_dates, "store_id", "sale_date", "sku", "on_hand"
        ),
    )


HISTORY_FLOW = Flow(
    source="shelf_days",
    arrival="sale_date",
    columns=("store_id", "sku", "sale_date", "on_hand"),
    update=update_inventory,
    result=lambda snapshot: snapshot.read(HISTORY_TABLE, HISTORY_SCHEMA),
)
