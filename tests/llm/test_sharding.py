import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import frame, read_raw_rows, collect_tuples
from tillhouse.llm.queries import document_shards
from tillhouse.llm.sharding import assign_shards

DOCS_SCHEMA = "doc_id long, size long, x double, y double, copy_of long"


def shard(spark, rows, **options):
    return assign_shards(
        frame(spark, DOCS_SCHEMA, rows), [F.col("x"), F.col("y")], **options
    ).collect()


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in by_shard.values()
    )
    return {
        shard_id: sum(row["size"] or 0 for row in rows)
        for shard_id, rows in by_shard.items()
    }


def test_sample_shards_are_balanced(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_raw_rows(sample, "documents")
    }
    actual = document_shards(spark, sample).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == expected
    sizes = get_shard_sizes(actual)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(
        sizes.values()
    ) < max(map(len, texts.values()))


def test_grid_is_partitioned_into_quadrants(spark, many_partitions, plans):
    actual = shard(
        spark,
        [(n, 5, n // 10 * 1000.0, n % 10 * 1.0, 0) for n in range(100)],
        target_bytes=125,
    )
    assert all(row.shard == 2 * (row.x >= 5000) + (row.y >= 5) for row in actual)
    assert (
        get_shard_sizes(actual) == dict.fromkeys(range(4), 125)
        and not plans.python_steps()
    )


def test_small_groups_are_colocated_and_oversized_group_is_split(
    spark, many_partitions
):
    pairs = [
        (n, 1 + n // 2 % 7, n // 2 % 13 * 1.0, n // 2 % 5 * 1.0, n // 2)
        for n in range(4000)
    ]
    actual = shard(
        spark,
        [*pairs, *((-n, 8, 6.0, 2.0, -1) for n in range(1, 2001))],
        shards=3,
        group="copy_of",
    )
    assert [*get_shard_sizes(actual).values()] == pytest.approx(
        [32_000 / 3] * 3, abs=30
    )
    shards_per_group = Counter(
        group for group, _ in {(row.copy_of, row.shard) for row in actual}
    )
    assert [
        group for group, shard_count in shards_per_group.items() if shard_count > 1
    ] == [-1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None, None),
        (None, 1, float("nan"), 0.0, 1),
        (2, 10**12, float("inf"), 0.0, 2),
    ]
    docs = with_conflicting_columns(
        frame(spark, DOCS_SCHEMA, [*rows, *[(3, 1, 1.0, 0.0, 3)] * 2]),
        "shard",
        "point",
        "row",
    )
    actual = assign_shards(docs, [F.col("x"), F.col("y")], shards=2).collect()
    assert len(actual) == 5 and sum(get_shard_sizes(actual).values()) == 10**12 + 3
    assert {(row.point, row.row) for row in actual} == {("other", "other")} and {
        row.shard for row in actual
    } <= {0, 1}
    assert (
        collect_tuples(
            assign_shards(frame(spark, DOCS_SCHEMA, []), [F.col("x")], shards=2)
        )
        == []
    )
