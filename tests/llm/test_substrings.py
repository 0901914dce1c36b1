import hashlib
import random
import re
from itertools import product

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_raw_rows, collect_tuples
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.substrings import difference_cover, remove_repeated_passages


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(rows, length=13):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split(text)
        windows = [
            " ".join(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


def collect_summary(result):
    return [
        (*counts, split(text))
        for *counts, text in collect_tuples(
            result, "doc_id", "n_words", "n_removed", "text"
        )
    ]


@pytest.mark.parametrize("period", range(1, 14))
def test_difference_cover_has_common_shift_for_any_two_positions(period):
    cover = difference_cover(period)
    residues = range(period)
    for a, b in product(residues, repeat=2):
        assert any(
            (a + shift) % period in cover and (b + shift) % period in cover
            for shift in residues
        )


def test_sample_matches_sliding_window_reference(spark, sample):
    reference_rows = reference_substring_dedup(
        (row["doc_id"], row["text"]) for row in read_raw_rows(sample, "documents")
    )
    expected = [
        (*counts, hashlib.sha256(" ".join(retained_words).encode()).hexdigest())
        for *counts, retained_words in reference_rows
    ]
    assert_rows_equal(repeated_passages(spark, sample).drop("spans"), expected)


@pytest.mark.parametrize("length, period", [(13, 7), (13, 13), (9, 3)])
def test_two_word_vocabulary_matches_reference_at_every_alignment(
    spark, many_partitions, length, period
):
    rng = random.Random(period)
    rows = [
        (n - 30, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(120)
    ]
    assert collect_summary(
        remove_repeated_passages(documents(spark, rows), length, period)
    ) == [*reference_substring_dedup(rows, length)]


def test_removes_duplicate_spans_and_preserves_whitespace(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, passage),
        (2, f"Head\n\nline {passage}\ntail\tend"),
        (3, passage.split(" ", 1)[1] + " other"),
    ]
    assert collect_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "spans", "text"
    ) == [
        (1, [], passage),
        (2, [{"start": 2, "end": 15}], "Head\n\nline tail\tend"),
        (3, [], rows[2][1]),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(2, 800_000)
    short_text = generate_text(3, 20)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{short_text} {short_text}",
                long_text,
                long_text[-5000:],
                "la " * 500,
                "la " * 13,
            ]
        )
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[7], (None, short_text)]), "positions", "n_words"
    )
    expected = [*reference_substring_dedup(rows)]
    assert collect_summary(remove_repeated_passages(docs)) == [
        (None, 20, 0, split(short_text)),
        *sorted([*expected, expected[7]]),
    ]


def test_spans_are_removed_per_text_when_doc_ids_are_duplicated(spark, many_partitions):
    passage = generate_text(4, 20)
    unique_passage = generate_text(5, 30)
    other_passage = generate_text(6, 15)
    rows = [
        (1, passage),
        *[(2, f"{passage} {unique_passage}")] * 50,
        (2, unique_passage),
        (2, f"{other_passage} {passage}"),
        (3, other_passage),
    ]
    actual = collect_tuples(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "n_removed", "text"
    )
    assert actual == sorted(
        [
            (1, 0, passage),
            *[(2, 20, unique_passage)] * 50,
            (2, 0, unique_passage),
            (2, 20, f"{other_passage} "),
            (3, 15, ""),
        ]
    )


def test_handles_null_text_and_empty_input(spark):
    assert collect_tuples(remove_repeated_passages(documents(spark, [(1, None)]))) == [
        (1, 0, 0, [], None)
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0
