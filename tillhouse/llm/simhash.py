"""Near-duplicate detection with 64-bit SimHash fingerprints, an inverted index and a count filter.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index has one posting list
per (position, byte), and a pair's collision count is the number of posting lists that contain both fingerprints. The
exact distance is computed only for pairs with at least ``8 - d`` collisions.

A global index would have posting lists of about 1/256 of the corpus. It is therefore sharded by a *prefix*, the first
few bytes that a pair shares: a fingerprint is replicated to one shard per combination of prefix positions, and each
shard indexes the positions after its prefix. Every near-duplicate pair collides in the shard for its own prefix, so
there are no false negatives.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import (
    map_column,
    concat_ranges,
    run_starts,
    slice_by_budget,
    encode_utf8,
)
from tillhouse.llm.components import connected_components, union_edges
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.scratch import materialize

FINGERPRINT_BYTES = 8
SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_COLLISION_BATCH_SIZE = 1 << 20
_TILES_PER_GROUP = 4
_EDGE_SCHEMA = "node long, other long"


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the 64-bit SimHash of the text as a long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles, including duplicates. Text shorter than a shingle is treated as one shingle. Null or blank
    text has a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[_fingerprint(text, shingle_words) for text in encode_utf8(texts)]]

    return map_column(
        docs, F.col("text"), fingerprint_batch, "fingerprint long", keep=["doc_id"]
    )


def _shard_keys(prefix_bytes: int, max_distance: int) -> Column:
    """Return an array of a fingerprint's shard keys.

    From high bits to low, each key packs the index of the position combination, its bytes and its last position.
    """

    def pack_key(combination_idx: int, positions: tuple[int, ...]) -> Column:
        prefix = (
            F.shiftright("fingerprint", 8 * position).bitwiseAND(255)
            for position in positions
        )
        packed = reduce(
            lambda acc, byte: acc * 256 + byte,
            prefix,
            F.lit(combination_idx).cast("long"),
        )
        return packed * FINGERPRINT_BYTES + positions[-1]

    prefix_positions = combinations(range(prefix_bytes + max_distance), prefix_bytes)
    return F.array(
        *(pack_key(i, positions) for i, positions in enumerate(prefix_positions))
    )


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("shard", "fingerprint"), n_tiles)


def _open_cells(crowds: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate the entries of skewed shards to each ``cell`` (pair of tiles) that still needs to be searched.

    ``crowds`` must be materialized, with ``node`` set to each entry's current component id. A shard's largest component
    is tiled separately from its other entries. Every pair of tiles forms a cell unless both belong to that component,
    since such pairs are already connected.
    """
    component_sizes = crowds.groupBy("shard", "node").count()
    layout = component_sizes.groupBy("shard").agg(
        F.max(F.struct("count", "node"))["node"].alias("largest"),
        F.ceil(F.max("count") / tile_rows).alias("inner"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("outer"),
    )
    in_largest = F.col("node") == F.col("largest")
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    tile = F.col("own")
    tiled_df = lookup_join(
        crowds,
        materialize(layout.filter(n_outer > 0), "crowd-layout"),
        "shard",
        "inner",
    )
    tiled_df = tiled_df.withColumn(
        "own",
        F.when(in_largest, n_outer + _tile_id(n_inner)).otherwise(_tile_id(n_outer)),
    )
    partner_tiles = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1,
    )
    paired_df = tiled_df.withColumn(
        "partner", F.explode(F.array_remove(partner_tiles, tile))
    )
    return paired_df.withColumn(
        "cell", F.greatest(tile, "partner") * n_outer + F.least(tile, "partner")
    )


def _count_collisions(
    cell: np.ndarray, last_prefix_pos: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of row pairs that share a posting list within their cell, with their collision counts."""
    row, position = np.nonzero(np.arange(FINGERPRINT_BYTES) > last_prefix_pos[:, None])
    posting_keys = (cell[row] * FINGERPRINT_BYTES + position) * 256 + (
        (hashes[row] >> 8 * position) & 255
    )
    order = np.argsort(posting_keys, kind="stable")
    postings, rank = row[order], np.argsort(order)
    n_after = (
        np.searchsorted(posting_keys[order], posting_keys, side="right") - rank - 1
    )
    for probes in slice_by_budget(np.bincount(row, n_after), _COLLISION_BATCH_SIZE):
        batch = slice(*np.searchsorted(row, [probes.start, probes.stop]))
        collisions = (
            np.repeat(row[batch], n_after[batch]) * len(hashes)
            + postings[concat_ranges(rank[batch] + 1, n_after[batch])]
        )
        pairs, counts = np.unique(collisions, return_counts=True)
        yield *np.divmod(pairs, len(hashes)), counts


def _build_spanning_forest(
    cells: pa.Table, min_collisions: int, max_distance: int
) -> pa.Table:
    """Connect the near-duplicates in ``cells``, emitting at most one edge per node however many pairs match."""
    cells = cells.sort_by([("shard", "ascending"), ("cell", "ascending")])
    shard, cell, hashes = (
        cells[name].to_numpy() for name in ("shard", "cell", "fingerprint")
    )
    nodes, node_idx = np.unique(cells["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right, counts in _count_collisions(
        np.cumsum(run_starts(shard, cell)), shard % FINGERPRINT_BYTES, hashes
    ):
        left = left[counts >= min_collisions]
        right = right[counts >= min_collisions]
        is_match = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        union_edges(roots, node_idx[left[is_match]], node_idx[right[is_match]])
    has_parent = nodes != nodes[roots]
    return pa.table({"node": nodes[has_parent], "other": nodes[roots[has_parent]]})


def find_spanning_edges(
    nodes: DataFrame, max_distance: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Return edges ``(node, other)`` that span exactly the near-duplicate components of ``nodes`` (node, fingerprint).

    The prefix length is chosen to keep the average shard under ``tile_rows``, so the collisions per fingerprint stay
    stable as the corpus grows. Skewed shards are first searched tile by tile. That connects most of a large
    near-duplicate group, so only the entries outside it need to be compared with the other tiles. Neither the prefix
    length nor the tiling affects which nodes are connected.
    """
    if not 0 <= max_distance <= FINGERPRINT_BYTES - 2:
        raise ValueError(
            "max_distance must be 0 to 6, so that close fingerprints share at least two bytes"
        )
    shared_bytes = FINGERPRINT_BYTES - max_distance
    n_nodes = nodes.count()
    prefix_bytes = min(
        math.ceil(math.log(max(n_nodes / tile_rows, 2), 256)), shared_bytes - 1
    )
    entries = nodes.select(
        "node",
        "fingerprint",
        F.explode(_shard_keys(prefix_bytes, max_distance)).alias("shard"),
    )
    # Batch small cells together, because the overhead of a Python call exceeds the cost of searching one.
    n_groups = (
        n_nodes
        * math.comb(prefix_bytes + max_distance, prefix_bytes)
        // (tile_rows * _TILES_PER_GROUP)
        + 1024
    )

    def search_cells(cells: DataFrame) -> DataFrame:
        group = F.pmod(F.xxhash64("shard", "cell"), F.lit(n_groups)).alias("group")
        grouped = cells.select(*entries.columns, "cell", group).groupBy("group")
        return grouped.applyInArrow(
            lambda table: _build_spanning_forest(
                table, shared_bytes - prefix_bytes, max_distance
            ),
            _EDGE_SCHEMA,
        )

    tile_counts = entries.groupBy("shard").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_shards = materialize(tile_counts.filter("tiles > 2"), "crowded-shards")
    edges = search_cells(
        lookup_join(entries, skewed_shards, "shard").withColumn(
            "cell", F.zeroifnull(_tile_id(F.col("tiles")))
        )
    )
    if skewed_shards.count() == 0:
        return edges
    components = connected_components(edges)
    skewed_entries = lookup_join(entries, skewed_shards, "shard", "left_semi").join(
        components, "node", "left"
    )
    skewed_entries = materialize(
        skewed_entries.withColumn("node", F.coalesce("component", "node")).drop(
            "component"
        ),
        "crowds",
    )
    return search_cells(_open_cells(skewed_entries, tile_rows)).union(components)


def group_fingerprints(
    fingerprint_df: DataFrame, max_distance: int = 4, tile_rows: int = 1024
) -> DataFrame:
    """Add ``component_id``, the minimum doc_id of each near-duplicate component, to ``(doc_id, fingerprint)`` rows.

    The input should be materialized. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    fingerprint_df = fingerprint_df.select("doc_id", "fingerprint")
    distinct_df = (
        fingerprint_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"))
    )
    nodes = materialize(distinct_df, "distinct-fingerprints")
    components = connected_components(
        find_spanning_edges(nodes, max_distance, tile_rows)
    )
    labelled_df = nodes.join(components, "node", "left")
    labels = labelled_df.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return lookup_join(fingerprint_df, labels, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and each component is
    identified by its minimum doc_id. Null and blank texts have a fingerprint of zero and are matched like any other.
    Text is never truncated, and duplicate rows are preserved. A row with a null doc_id adds no edges: it gets the
    component of another row with the same fingerprint, or null if there is none. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum doc_id in each group from :func:`near_duplicate_groups`, with all its columns.

    Ties on doc_id are broken by ascending text. Rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    return (
        top_k_per_group(docs, ["doc_id"], ["text"], 1, "_copy")
        .drop("_copy")
        .join(canonical_ids, "doc_id", "left_semi")
    )
