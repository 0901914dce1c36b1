import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, collect_tuples
from tillhouse.operators import graph
from tillhouse.operators.joins import join_in_tiles

EDGES_SCHEMA = "src int, dst int"


@pytest.mark.parametrize("max_hops", [1, 3, 4])
def test_walk_counts_match_brute_force_enumeration(spark, max_hops):
    rng = random.Random(max_hops)
    edges = {(rng.randrange(7), rng.randrange(7)) for _ in range(24)}
    walks, expected = [(0,), (1,), (2,)], Counter()
    for hops in range(1, max_hops + 1):
        walks = [
            (*walk, dst) for walk in walks for src, dst in edges if src == walk[-1]
        ]
        expected.update(
            (w[0], w[-1], hops, len({*w}) == len(w), len({*pairwise(w)}) == hops)
            for w in walks
        )
    result = graph.count_walks(
        frame(spark, EDGES_SCHEMA, edges),
        frame(spark, "node int", [(0,), (1,), (2,)]),
        max_hops,
        2,
    )
    assert_rows_equal(result, [(*key, count) for key, count in expected.items()])


def test_parallel_walks_are_aggregated_before_next_hop(spark, plans):
    edges = [edge for n in range(100, 200) for edge in ((0, n), (n, 1), (1, n + 100))]
    result = graph.count_walks(
        frame(spark, EDGES_SCHEMA, edges), frame(spark, "node int", [(0,)]), 3
    )
    assert set(collect_tuples(result.filter("hops = 3"), "walks")) == {
        (100,)
    } and plans.most_joined_rows() <= len(edges)


def test_shortest_paths_avoids_partition_skew_at_hub_node(
    spark, configure, monkeypatch
):
    def join_and_record_partition_sizes(*args):
        joined = join_in_tiles(*args)
        partition_sizes.append(
            Counter(collect_tuples(joined.select(F.spark_partition_id())))
        )
        return joined

    partition_sizes = []
    configure({"spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr(graph, "join_in_tiles", join_and_record_partition_sizes)
    edges = frame(
        spark,
        f"{EDGES_SCHEMA}, weight int",
        [edge for n in range(1, 201) for edge in ((n, 0, 1), (0, -n, 1))],
    )
    sources, targets = (
        frame(spark, "node int", [(sign * n,) for n in range(1, 201)])
        for sign in (1, -1)
    )
    assert (
        graph.shortest_paths(edges, sources, targets, 2, tile_rows=16).count()
        == partition_sizes[-1].total()
        == 200 * 200
    )
    assert max(partition_sizes[-1].values()) < partition_sizes[-1].total() / 5
