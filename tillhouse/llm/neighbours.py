"""Approximate nearest-neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. The index is a
table with one row per graph node, which can be persisted and reused. Each task searches a shard for a block of queries
and rescores the candidates exactly. Spark then selects the top k per query across all shards.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import list_array, concat_ranges, slice_by_budget
from tillhouse.llm.small_world import SmallWorld, layer_shapes
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.scratch import materialize

_INDEX_SCHEMA = "length int, shard long, degree int, node long, ids array<long>, vector array<double>, neighbours array<int>"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MAX_BATCH_ELEMENTS = 1 << 21


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("length"),
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled by a power of two so that squaring cannot overflow. Cosines are unchanged."""
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _layer_slot_mask(shapes: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of each node's neighbour slots in the horizontally stacked layers."""
    return np.hstack(
        [
            np.repeat(np.arange(shapes[0][0])[:, None] < count, width, axis=1)
            for count, width in shapes
        ]
    )


def _index_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build one shard's index. Duplicate vectors share a node so that they don't fill each other's neighbour lists."""
    table = table.sort_by("draw")
    vectors = _to_scaled_matrix(table)
    _, first_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    unique_idx, node_idx = np.unique(first_idx[inverse_idx], return_inverse=True)
    node_idx, ids = np.unique(np.stack([node_idx, table["vec_id"].to_numpy()]), axis=1)
    layers = SmallWorld.build(_unit_vectors(vectors[unique_idx]), degree, beam).layers
    stacked_layers = np.hstack(
        [np.pad(layer, ((0, len(unique_idx) - len(layer)), (0, 0))) for layer in layers]
    )
    slot_mask = _layer_slot_mask([layer.shape for layer in layers])
    nodes = table.take(unique_idx)
    return pa.table(
        {
            "length": nodes["length"],
            "shard": nodes["shard"],
            "degree": np.full(len(unique_idx), degree, np.int32),
            "node": np.arange(len(unique_idx)),
            "ids": list_array(np.bincount(node_idx), ids),
            "vector": nodes["vector"],
            "neighbours": list_array(slot_mask.sum(axis=1), stacked_layers[slot_mask]),
        }
    )


def _load_layers(nodes: pa.Table) -> list[np.ndarray]:
    shapes = layer_shapes(len(nodes), nodes["degree"][0].as_py())
    slot_mask = _layer_slot_mask(shapes)
    stacked_layers = np.zeros(slot_mask.shape, np.int32)
    stacked_layers[slot_mask] = pc.list_flatten(nodes["neighbours"]).to_numpy()
    layers = np.hsplit(stacked_layers, np.cumsum([width for _, width in shapes]))
    return [
        np.ascontiguousarray(layer[:count]) for layer, (count, _) in zip(layers, shapes)
    ]


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    """Return each query's top ``k`` rows in one shard, reranking the graph's candidates by exact cosine similarity."""
    if not len(nodes) or not len(queries):
        return _HIT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_scaled_matrix(nodes)
    query_vecs = _to_scaled_matrix(queries)
    query_ids = queries["vec_id"].to_numpy()
    graph = SmallWorld(_unit_vectors(vectors), _load_layers(nodes))
    norms = _norms(vectors)
    tables = []
    ids = pc.list_flatten(nodes["ids"]).to_numpy()
    id_counts = pc.list_value_length(nodes["ids"]).to_numpy()
    for batch in slice_by_budget(
        np.full(len(query_vecs), max(beam * query_vecs.shape[1], len(nodes))),
        _MAX_BATCH_ELEMENTS,
    ):
        candidates = graph.search(_unit_vectors(query_vecs[batch]), beam)
        query = np.nonzero(candidates >= 0)[0]
        node = candidates[candidates >= 0]
        score = (query_vecs[batch][query] * vectors[node]).sum(axis=1) / (
            _norms(query_vecs[batch])[query] * norms[node]
        )
        hit_counts = np.minimum(id_counts[node], k)
        query = np.repeat(query, hit_counts)
        score = np.repeat(score, hit_counts)
        hit_ids = ids[
            concat_ranges((np.cumsum(id_counts) - id_counts)[node], hit_counts)
        ]
        top_k = np.lexsort((hit_ids, -score, query))[
            np.arange(len(query)) - np.searchsorted(query, query) < k
        ]
        tables.append(
            pa.table(
                [query_ids[batch][query[top_k]], hit_ids[top_k], score[top_k]],
                _HIT_SCHEMA,
            )
        )
    return pa.concat_tables(tables)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, degree: int = 16, beam: int = 80
) -> DataFrame:
    """Index the valid rows of ``vectors`` (vec_id, embedding) in shards of up to roughly ``shard_rows`` rows.

    Each node stores its ``vector``, the ``ids`` of the shard's rows with that vector, and its ``neighbours`` on all
    layers as one flat array: ``2 * degree`` slots for the bottom layer, then ``degree`` for each layer above.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros or contains a null or non-finite value.
    Vectors of different lengths go into separate graphs. Duplicate rows are indexed once and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if degree < 2:
        raise ValueError("the degree must be at least 2")
    valid_df = _filter_valid_vectors(vectors)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(valid_df.count() // shard_rows + 1))
    sharded_df = valid_df.withColumns({"shard": shard, "draw": F.xxhash64("vector")})
    return sharded_df.groupBy("length", "shard").applyInArrow(
        lambda table: _index_shard(table, degree, beam), _INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 96,
    block_rows: int = 16384,
) -> DataFrame:
    """Find the ``k`` nearest neighbours in a materialized index for each row of ``queries`` (vec_id, embedding).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in double precision. Ties
    are broken by ascending vec_id, and a query never matches its own id. Only vectors of the same length are searched,
    so a query gets fewer than ``k`` results if too few exist. Invalid queries (see :func:`build_index`) return no rows,
    and queries with the same id are ranked together. A larger ``beam`` improves recall.
    """
    query_df = _filter_valid_vectors(queries)
    n_shards = index.agg(F.zeroifnull(F.max("shard")) + 1).first()[0]
    n_blocks = query_df.count() // block_rows + 1
    query_df = query_df.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block"),
        _explode_range(n_shards).alias("shard"),
    )
    group_keys = ["length", "shard", "block"]
    cogrouped = (
        index.withColumn("block", _explode_range(n_blocks))
        .groupBy(*group_keys)
        .cogroup(query_df.groupBy(*group_keys))
    )
    hits = cogrouped.applyInArrow(
        lambda nodes, block: _search_shard(nodes, block, k + 1, max(beam, k + 1)),
        "query_id long, vec_id long, score double",
    )
    candidates = (
        hits.filter("query_id != vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k_df = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Index ``vectors`` and run a single search. See :func:`search_index` for the output and edge cases."""
    return search_index(
        materialize(build_index(vectors), "small-world-index"), queries, k
    )
