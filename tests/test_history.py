import random
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, collect_tuples
from tillhouse.operators.history import bitemporal_spans

CHANGES_SCHEMA = "sku string, batch int, day int, price int"


def spans(spark, changes):
    return bitemporal_spans(
        frame(spark, CHANGES_SCHEMA, changes), ["sku"], "batch", "day", "price"
    )


def replay_price_history(sku, prices):
    """Rebuild the price timeline after each batch and yield each span with the batches that added and superseded it."""
    latest_prices, first_batch_by_span = {}, {}
    for batch, batch_changes in groupby(sorted(prices), key=lambda change: change[0]):
        latest_prices.update({day: prices[batch, day] for _, day in batch_changes})
        starts = [
            next(days)
            for _, days in groupby(sorted(latest_prices), key=latest_prices.get)
        ]
        current_spans = {
            (latest_prices[start], start, end)
            for start, end in zip(starts, [*starts[1:], None])
        }
        yield from (
            (sku, *span, first_batch, batch)
            for span, first_batch in first_batch_by_span.items()
            if span not in current_spans
        )
        first_batch_by_span = {
            span: first_batch_by_span.get(span, batch) for span in current_spans
        }
    yield from (
        (sku, *span, first_batch, None)
        for span, first_batch in first_batch_by_span.items()
    )


def test_spans_match_batch_replay(spark, many_partitions):
    rng = random.Random(5)
    feeds = {
        sku: {
            (3 * rng.randrange(12), rng.randrange(8)): rng.randrange(3)
            for _ in range(count)
        }
        for sku, count in [("a", 60), ("b", 1), (None, 15)]
    }
    changes = [
        (sku, *batch_and_day, price)
        for sku, prices in feeds.items()
        for batch_and_day, price in prices.items()
    ]
    assert_rows_equal(
        spans(spark, changes),
        [span for feed in feeds.items() for span in replay_price_history(*feed)],
    )


def test_long_single_key_history_avoids_partition_skew(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    history = spans(spark, [("a", day, day, day) for day in range(200)])
    partition_sizes = Counter(collect_tuples(history.select(F.spark_partition_id())))
    assert (
        partition_sizes.total() == 399
        and max(partition_sizes.values()) < partition_sizes.total() / 5
    )


def test_long_lived_and_recurring_spans_match_batch_replay(spark, many_partitions):
    rng = random.Random(11)
    feeds = {
        sku: {
            (2 * batch, rng.randrange(num_days)): rng.randrange(2)
            for batch in range(num_batches)
        }
        for sku, num_batches, num_days in [
            ("a", 150, 40),
            ("b", 16, 3),
            ("c", 17, 3),
            (None, 64, 1),
        ]
    }
    changes = [
        (sku, *batch_and_day, price)
        for sku, prices in feeds.items()
        for batch_and_day, price in prices.items()
    ]
    assert_rows_equal(
        spans(spark, changes),
        [span for feed in feeds.items() for span in replay_price_history(*feed)],
    )


def test_long_history_does_not_shuffle_per_batch_snapshots(spark, plans):
    total_snapshot_rows = 200 * 201 // 2
    assert (
        len(collect_tuples(spans(spark, [("a", day, day, day) for day in range(200)])))
        == 399
    )
    assert plans.shuffled_rows() < total_snapshot_rows / 4
