import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, frame, read_raw_rows, collect_tuples
from tillhouse.llm.neighbours import build_index, nearest_neighbours, search_index
from tillhouse.llm.queries import embedding_neighbours
from tillhouse.llm.small_world import SmallWorld
from tillhouse.plans.scratch import materialize

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(results, vectors, query_ids):
    """Validate scores and ranking, then return recall@5 against the exact nearest neighbours."""
    unit_vectors, hits = unit(vectors), 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / 5 / len(query_ids)


def test_sample_recall(spark, sample):
    vectors = np.array(
        [row["embedding"] for row in read_raw_rows(sample, "embeddings")]
    )
    assert (
        recall(
            collect_tuples(embedding_neighbours(spark, sample)),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.95
    )


def test_merges_results_across_shards_and_query_blocks(spark, many_partitions):
    vectors = np.random.default_rng(1).normal(size=(2000, 32))
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index_df = materialize(build_index(vectors_df, shard_rows=700))
    assert sorted(
        vec_id for (ids,) in collect_tuples(index_df, "ids") for vec_id in ids
    ) == list(range(2000))
    neighbours_df = search_index(
        index_df, vectors_df.filter("vec_id % 20 = 0"), block_rows=40
    )
    assert recall(collect_tuples(neighbours_df), vectors, range(0, 2000, 20)) >= 0.95


@pytest.mark.parametrize("spread", [100, 0.3, 0.001])
def test_full_shard_has_high_recall_across_cluster_spreads(spread):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 64))[rng.integers(12, size=8392)]
    unit_vectors = unit(centres + spread * rng.normal(size=centres.shape))
    queries = unit_vectors[:200]
    nodes = unit_vectors[200:]
    candidates = SmallWorld.build(nodes.astype(np.float32), degree=16, beam=80).search(
        queries.astype(np.float32), beam=96
    )
    ground_truth = np.argsort(-queries @ nodes.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected_ids, candidate_ids)
                for expected_ids, candidate_ids in zip(ground_truth, candidates)
            ]
        )
        >= 0.93
    )


def test_duplicate_vectors_break_ties_by_id_without_hiding_other_rows(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = search_index(
        materialize(build_index(vectors_df, shard_rows=400)),
        vectors_df.filter("vec_id IN (3, 600)"),
    )
    assert [row[2] for row in collect_tuples(neighbours_df)] == [
        0,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (11, [3e-300, 4e-300]),
        (11, [3e-300, 4e-300]),
        (12, [-1.0, 0.0]),
        (13, [1.0] * 5000),
    ]
    vectors_df = with_conflicting_columns(
        frame(
            spark,
            VECTORS_SCHEMA,
            [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows],
        ),
        "shard",
        "score",
    )
    expected = [(10, 1, 11, 0.6), (10, 2, 12, -1), (11, 1, 10, 0.6), (11, 2, 12, -0.6)]
    expected += [(12, 1, 11, -0.6), (12, 2, 10, -1)]
    assert_rows_equal(nearest_neighbours(vectors_df, vectors_df), expected)
    assert nearest_neighbours(frame(spark, VECTORS_SCHEMA, []), vectors_df).count() == 0
