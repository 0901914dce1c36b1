import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, read_raw_rows, collect_tuples
from tillhouse.llm.decontamination import decontaminate, find_contamination
from tillhouse.llm.queries import benchmark_contamination

ITEMS_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def split(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination_report(docs, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in docs):
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        hit_positions = {position for span in spans for position in range(*span)}
        matched_ids = {
            str(item_id)
            for start, end in spans
            for item_id in ngram_index[words[start:end]]
            if item_id is not None
        }
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_sample_matches_brute_force_ngram_lookup(spark, sample):
    docs, items = (
        [tuple(row.values())[:2] for row in read_raw_rows(sample, name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *id_and_counts,
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, matched_ids, is_contaminated in reference_contamination_report(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, sample), expected)


@pytest.mark.parametrize("part_bytes", [1 << 20, 500])
def test_matches_items_of_any_length_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    rng = random.Random(1)
    texts = [
        ", ".join(rng.choices(["a", "B", "ab", "é"], k=rng.randrange(300)))
        for _ in range(60)
    ]
    items = [
        (n, " ".join(split(text)[3 : 4 + n % 20])) for n, text in enumerate(texts[:40])
    ]
    report_df = find_contamination(
        documents(spark, enumerate(texts)),
        frame(spark, ITEMS_SCHEMA, items),
        part_bytes=part_bytes,
    )
    assert collect_tuples(report_df, *REPORT_COLUMNS) == [
        *reference_contamination_report(enumerate(texts), items)
    ]


def test_five_percent_threshold_is_inclusive(spark):
    rows = [(1, "x " * 19 + "Needle!"), (2, "x " * 20 + "needle"), (3, "needles")]
    report_df = find_contamination(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, [(7, "needle")])
    )
    expected = [
        (1, [{"start": 19, "end": 20}], True),
        (2, [{"start": 20, "end": 21}], False),
        (3, [], False),
    ]
    assert collect_tuples(report_df, "doc_id", "spans", "contaminated") == expected


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 30, "bb")
    rows = [
        (None, passage),
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{generate_text(2, 400_000)} {passage}",
                "end of",
                "one text",
            ]
        ),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage),
        (10, passage),
        (9, passage),
        (None, "text"),
        (11, "of one"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[4]]), "items", "n_hit"
    )
    report_df = find_contamination(
        docs,
        with_conflicting_columns(frame(spark, ITEMS_SCHEMA, items), "part", "doc_id"),
    )
    assert collect_tuples(report_df, *REPORT_COLUMNS) == [
        *reference_contamination_report(rows, items)
    ]


def test_handles_empty_tables(spark):
    report_df = find_contamination(
        documents(spark, [(1, "a b")]), frame(spark, ITEMS_SCHEMA, [])
    )
    assert collect_tuples(report_df, *REPORT_COLUMNS) == [(1, 2, 0, [], False)]
    assert (
        find_contamination(
            documents(spark, []), frame(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_keeps_clean_text_sharing_id_with_contaminated_text(spark, many_partitions):
    item_text = generate_text(31, 13)
    clean_text = generate_text(32, 40)
    benchmark = frame(spark, "item_id long, text string", [(1, item_text)])
    rows = [
        (1, item_text),
        (1, clean_text),
        (1, clean_text),
        (None, item_text),
        (None, clean_text),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "text_hash", "row")
    report = collect_tuples(
        find_contamination(docs, benchmark), "doc_id", "n_words", "n_hit"
    )
    assert report == [(None, 13, 13), (None, 40, 0), (1, 13, 13), (1, 40, 0), (2, 0, 0)]
    assert_rows_equal(
        decontaminate(docs, benchmark),
        [(*row, "other", "other") for row in rows if row[1] != item_text],
    )


def test_merges_spans_across_benchmark_partitions(spark):
    items = enumerate(["a b c d", "b c", "d e", "f", "h", "j k"])
    docs = documents(spark, [(1, "a b c d e f g h i j k")])
    report_df = find_contamination(
        docs, frame(spark, ITEMS_SCHEMA, items), part_bytes=8
    )
    spans = [{"start": start, "end": end} for start, end in [(0, 6), (7, 8), (9, 11)]]
    assert collect_tuples(report_df, "spans", "n_hit") == [(spans, 9)]


def test_handles_long_text_with_match_at_every_other_word(spark):
    report_df = find_contamination(
        documents(spark, [(1, "needle hay " * 100_000)]),
        frame(spark, ITEMS_SCHEMA, [(7, "needle")]),
    )
    assert collect_tuples(report_df.selectExpr("n_words", "n_hit", "size(spans)")) == [
        (200_000, 100_000, 100_000)
    ]
