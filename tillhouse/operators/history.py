"""History tables: SCD Type 2 validity spans from snapshots, and bitemporal spans from change records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.plans.partitions import spread

VERSIONS_PER_BLOCK = 16


def span_contains(start_col: str, end_col: str, point: Column) -> Column:
    """Check whether ``point`` is in the half-open interval ``[start_col, end_col)``. A null end is unbounded."""
    return (F.col(start_col) <= point) & (
        F.col(end_col).isNull() | (point < F.col(end_col))
    )


def _run_boundaries(records_col: str, offset: int) -> Column:
    """Return the first (``offset`` -1) or last (``offset`` 1) record of each run in a sorted array.

    A run is a sequence of records with consecutive ``number`` fields and the same ``value``.
    """

    def is_boundary(record: Column, index: Column) -> Column:
        neighbour = F.get(records_col, index + offset)
        is_same_run = (neighbour["number"] == record["number"] + offset) & (
            neighbour["value"] == record["value"]
        )
        return ~is_same_run.eqNullSafe(True)

    return F.filter(records_col, is_boundary)


def extend_spans(
    open_spans: DataFrame,
    snapshot_rows: DataFrame,
    snapshots: DataFrame,
    group_col: str,
    date_col: str,
    key: str,
    value_col: str,
) -> DataFrame:
    """Apply new full snapshots to the open spans, and return the updated spans along with any new ones.

    ``snapshots`` lists the sorted snapshot dates (``days``) per ``group_col``, and ``snapshot_rows`` holds their data.
    A span (``start_date``, ``end_date``) is a run of consecutive snapshots in which a key has the same non-null value;
    it ends at the next snapshot. The open spans carry all the prior state needed, so closed history is never read and
    each key collects at most one record per snapshot.
    """

    def to_records(df: DataFrame, record_date_col: str, is_open: bool) -> DataFrame:
        record = F.struct(
            F.col(record_date_col).alias("date"),
            F.col(value_col).alias("value"),
            F.lit(is_open).alias("carried"),
        )
        return df.filter(F.col(value_col).isNotNull()).select(
            group_col, key, record.alias("reading")
        )

    def add_snapshot_number(record: Column) -> Column:
        """Add the 1-based snapshot number, using 0 for an open span and null for an unlisted snapshot."""
        number = F.when(record["carried"], 0).otherwise(
            F.nullifzero(F.array_position("days", record["date"]))
        )
        return F.struct(
            number.cast("int").alias("number"),
            *(record[name].alias(name) for name in ("date", "value"))
        )

    def build_span(first: Column, last: Column) -> Column:
        end_date = F.get("days", last["number"])
        return F.struct(
            first["value"].alias(value_col),
            first["date"].alias("start_date"),
            end_date.alias("end_date"),
        )

    records_by_key = (
        to_records(open_spans, "start_date", is_open=True)
        .unionByName(to_records(snapshot_rows, date_col, is_open=False))
        .groupBy(group_col, key)
        .agg(F.collect_set("reading").alias("readings"))
    )
    numbered_records = F.filter(
        F.transform("readings", add_snapshot_number),
        lambda record: record["number"].isNotNull(),
    )
    return (
        lookup_join(records_by_key, snapshots, group_col)
        .withColumn("readings", F.sort_array(numbered_records))
        .select(
            group_col,
            key,
            F.inline(
                F.zip_with(
                    _run_boundaries("readings", -1),
                    _run_boundaries("readings", 1),
                    build_span,
                )
            ),
        )
    )


def _merge_adjacent_spans(spans: DataFrame, span_cols: Sequence[str]) -> DataFrame:
    """Merge rows with the same ``span_cols`` where one row's ``to_batch`` equals the next row's ``from_batch``."""
    window = Window.partitionBy(*span_cols).orderBy("from_batch")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        spans.withColumns(
            {
                "_prior_end": F.lag("to_batch").over(window),
                "_end": F.last("to_batch").over(full_window),
            }
        )
        .filter(~F.col("_prior_end").eqNullSafe(F.col("from_batch")))
        .select(
            *span_cols,
            "from_batch",
            F.coalesce(F.lead("_prior_end").over(window), "_end").alias("to_batch")
        )
    )


def bitemporal_spans(
    changes: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    date_col: str,
    value_col: str,
    batch_list_col: str | None = None,
) -> DataFrame:
    """Build a bitemporal history from changes that are unique per key, ``date_col`` and ``batch_col``.

    As of each batch, a date's latest change is valid until the next date with a different value. Each output row has a
    valid-time span (``start_date``, ``end_date``) and the system-time span (``from_batch``, ``to_batch``) over which
    that exact span was current. Ends are exclusive, and null while open. A key is only evaluated for batches that
    changed it. If a column already lists those batches in order, pass it as ``batch_list_col`` to avoid a join.

    A key can expand to dates times batches row versions, so these are never shuffled or collected in one task. Each
    change is replicated once per block of ``VERSIONS_PER_BLOCK`` batches in which it is current, and each block's
    versions are expanded and merged within their partition. The result is partitioned by key and ``start_date``.
    """
    if batch_list_col is None:
        batch_list_col = "_batches"
        batches_by_key = changes.groupBy(*keys).agg(
            F.sort_array(F.collect_set(batch_col)).alias(batch_list_col)
        )
        changes = lookup_join(changes, batches_by_key, keys, "inner", nulls_match=True)
    # These are 0-based indexes into the key's batch list. A block is identified by its first index.
    first_idx, last_idx, block_start, version_idx = map(
        F.col, ("_first", "_last", "_block", "_belief")
    )
    superseded_idx = F.lead(first_idx).over(
        Window.partitionBy(*keys, date_col).orderBy(batch_col)
    )
    block_changes = (
        spread(changes, *keys, date_col)
        .withColumn(
            "_first", F.array_position(batch_list_col, F.col(batch_col)).cast("int") - 1
        )
        .withColumn("_last", F.coalesce(superseded_idx, F.size(batch_list_col)) - 1)
        .withColumn(
            "_block",
            F.explode(
                F.sequence(
                    first_idx - first_idx % VERSIONS_PER_BLOCK,
                    last_idx,
                    F.lit(VERSIONS_PER_BLOCK),
                )
            ),
        )
        .withColumn(
            "_block_batches",
            F.slice(batch_list_col, block_start + 1, VERSIONS_PER_BLOCK + 1),
        )
        .select(
            *keys,
            value_col,
            F.col(date_col).alias("start_date"),
            first_idx,
            last_idx,
            block_start,
            "_block_batches"
        )
    )
    active_versions = F.sequence(
        F.greatest(first_idx, block_start),
        F.least(last_idx, block_start + VERSIONS_PER_BLOCK - 1),
    )
    versions = (
        spread(block_changes, *keys, "_block")
        .withColumn("_belief", F.explode(active_versions))
        .withColumn("from_batch", F.get("_block_batches", version_idx - block_start))
        .withColumn("to_batch", F.get("_block_batches", version_idx - block_start + 1))
    )
    date_window = Window.partitionBy(*keys, block_start, "from_batch").orderBy(
        "start_date"
    )
    spans = (
        versions.withColumn(
            "_repeats", F.lag(value_col).over(date_window).eqNullSafe(F.col(value_col))
        )
        .filter(~F.col("_repeats"))
        .withColumn("end_date", F.lead("start_date").over(date_window))
    )
    span_cols = [*keys, "start_date", "end_date", value_col]
    block_spans = spread(
        _merge_adjacent_spans(spans, [*span_cols, "_block"]), *keys, "start_date"
    )
    return _merge_adjacent_spans(block_spans, span_cols).select(
        *keys, value_col, "start_date", "end_date", "from_batch", "to_batch"
    )
