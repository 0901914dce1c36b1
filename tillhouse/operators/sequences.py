"""Operators over ordered rows: cumulative counters, sessionization, consecutive runs and pattern matching."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import slot_start
from tillhouse.plans.partitions import BLOCK_ID_COL, assign_range_blocks


def _increase(current: Column, previous: Column) -> Column:
    return F.when(current >= previous, current - previous)


def counter_totals(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str], counter_col: str
) -> DataFrame:
    """Sum the increases of a cumulative counter that may reset.

    Returns ``readings``, ``resets``, ``total_increase``, ``peak_increase``, ``lowest`` and ``highest`` per group.
    Each sorted block is aggregated independently and increases across block boundaries are added afterwards, so a
    hot key, such as a high-volume device, is split across tasks.
    """
    value = F.col(counter_col)
    previous = F.col("_previous")
    window = Window.partitionBy(BLOCK_ID_COL, *keys).orderBy(*order_by)
    block_stats = (
        assign_range_blocks(readings.filter(value.isNotNull()), [*keys, *order_by])
        .withColumns(
            {
                "_previous": F.lag(counter_col).over(window),
                "_next": F.lead(counter_col).over(window),
            }
        )
        .groupBy(BLOCK_ID_COL, *keys)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(value < previous).alias("resets"),
            F.sum(_increase(value, previous)).alias("total"),
            F.max(_increase(value, previous)).alias("peak"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.max(F.when(previous.isNull(), value)).alias("opening"),
            F.max(F.when(F.col("_next").isNull(), value)).alias("closing"),
        )
        .withColumn(
            "_previous",
            F.lag("closing").over(Window.partitionBy(*keys).orderBy(BLOCK_ID_COL)),
        )
    )
    boundary_increase = _increase(F.col("opening"), previous)
    return block_stats.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        (F.sum("resets") + F.count_if(F.col("opening") < previous)).alias("resets"),
        F.sum(
            F.coalesce(F.col("total") + boundary_increase, "total", boundary_increase)
        ).alias("total_increase"),
        F.max(F.greatest("peak", boundary_increase)).alias("peak_increase"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    same_run: Column,
    output_col: str,
) -> DataFrame:
    """Number the consecutive runs in each group from 1. A row starts a new run unless ``same_run`` is true."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_run_starts = df.withColumn(output_col, F.when(same_run, 0).otherwise(1))
    return with_run_starts.withColumn(
        output_col, F.sum(output_col).over(running_window)
    )


def event_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into one span (``first``, ``last``, ``events``) per key and time bucket of length ``gap``.

    Events in the same bucket always belong to the same session, so sessionization stays exact while even a hot key
    is reduced to one row per bucket.
    """
    return (
        events.groupBy(*keys, slot_start(F.col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart into sessions, numbered per key in ``session_no``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = F.col("first") - F.max("last").over(preceding_window) <= F.lit(gap)
    return (
        number_runs(spans, keys, ["first", "last"], same_session, "session_no")
        .groupBy(*keys, "session_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
    )


def match_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    symbol: Column,
    pattern: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Match a pattern over consecutive rows, like SQL's MATCH_RECOGNIZE with AFTER MATCH SKIP PAST LAST ROW.

    ``symbol`` maps each row to one letter, and ``pattern`` is a regular expression over those letters. Matches are
    greedy, leftmost and non-overlapping. Each match has a ``match_no`` and a ``matched`` array of its rows
    (``order_by`` and ``extra_cols``). Each group is collected into one string, so its size must be bounded, as in a
    daily time series.
    """
    series = (
        df.withColumn("_symbol", symbol)
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(order_by, "_symbol", *extra_cols))
            ).alias("_rows")
        )
    )
    symbols = F.array_join("_rows._symbol", "")
    anchored_pattern = F.lit(rf"\G.*?({pattern})")
    matches = F.arrays_zip(
        F.regexp_extract_all(symbols, anchored_pattern, 0).alias("consumed"),
        F.regexp_extract_all(symbols, anchored_pattern, 1).alias("letters"),
    )
    running_window = Window.partitionBy(*keys).orderBy("_number")
    length = F.length("_piece.letters")
    start = F.sum(F.length("_piece.consumed")).over(running_window) - length + 1
    return series.select("*", F.posexplode(matches).alias("_number", "_piece")).select(
        *keys,
        (F.col("_number") + 1).alias("match_no"),
        F.slice("_rows", start.cast("int"), length).alias("matched"),
    )
