import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, read_raw_rows, collect_tuples
from tillhouse.llm import simhash
from tillhouse.llm.components import connected_components
from tillhouse.llm.queries import near_duplicates
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_duplicate_groups(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_sample_groups_match_all_pairs_reference(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_raw_rows(sample, "documents")
    }
    groups = reference_duplicate_groups(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert_rows_equal(
        near_duplicates(spark, sample),
        [
            (doc_id, f"{bits:016x}", groups[doc_id])
            for doc_id, bits in fingerprints.items()
        ],
    )


@pytest.mark.parametrize(
    "distance, tile_rows", [(4, 1024), (4, 8), (4, 2), (1, 8), (6, 64)]
)
def test_spanning_edges_preserve_components_across_distances_and_tile_sizes(
    spark, distance, tile_rows
):
    rng, generated = random.Random(distance), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(12):
            generated.add(bits)
            for byte in rng.sample(range(8), distance + rng.choice([0, 0, 1])):
                bits ^= 1 << 8 * byte + rng.randrange(8)
    fingerprints = dict(
        enumerate(generated | {bits ^ 1 << bit_index for bit_index in range(40)})
    )
    nodes = frame(
        spark,
        "node long, fingerprint long",
        [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()],
    )
    assert reference_connected_components(
        fingerprints, collect_tuples(find_spanning_edges(nodes, distance, tile_rows))
    ) == reference_duplicate_groups(fingerprints, distance)


def test_dense_fingerprint_cluster_produces_few_edges(spark):
    cluster = [to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = collect_tuples(
        find_spanning_edges(
            frame(spark, "node long, fingerprint long", enumerate(cluster))
        )
    )
    assert set(reference_connected_components(range(len(cluster)), edges).values()) == {
        0
    } and len(edges) < 6 * len(cluster)


def test_skips_cross_tile_comparisons_within_connected_cluster(spark, monkeypatch):
    def open_cells_spy(bucket_entries, tile_rows):
        cells = original_open_cells(bucket_entries, tile_rows)
        cells_per_entry.append(cells.count() / bucket_entries.count())
        return cells

    cells_per_entry = []
    original_open_cells = simhash._open_cells
    monkeypatch.setattr(simhash, "_open_cells", open_cells_spy)
    cluster = [bits << 40 for bits in range(4096)]
    outliers = [0x7F << 56, 0x7E << 56]
    nodes = frame(spark, "node long, fingerprint long", enumerate(cluster + outliers))
    components = connected_components(find_spanning_edges(nodes, tile_rows=64))
    assert_rows_equal(
        components, [*((node, 0) for node in range(1, 4096)), (4097, 4096)]
    )
    assert 0 < max(cells_per_entry) < 2


def test_connected_components_of_chain_and_star_graphs(spark, many_partitions):
    edges = [(node + 1, node) for node in range(20)] + [
        (900, node) for node in range(100, 140)
    ]
    actual = connected_components(frame(spark, "node long, other long", edges * 2))
    assert_rows_equal(
        actual,
        [(node, 0) for node in range(1, 21)]
        + [(node, 100) for node in [*range(101, 140), 900]],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "ONE", long_text, long_text + " more"], -2)
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), group_id)
        for doc_id, group_id in reference_duplicate_groups(fingerprints).items()
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (1, "one"), (None, "one")]),
        "fingerprint",
        "node",
    )
    assert_rows_equal(
        near_duplicate_groups(docs),
        [
            *expected,
            *((doc_id, to_signed_int64(fingerprints[1]), 1) for doc_id in (1, None)),
        ],
    )
    assert collect_tuples(drop_near_duplicates(docs), "doc_id", "node") == [
        (doc_id, "other") for doc_id in (-2, 1, 2, 3, 4, 6)
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
