import hashlib
import math
import random
import statistics
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, collect_tuples
from tillhouse.functions import numbers
from tillhouse.operators import learning
from tillhouse.operators.as_of import neighbours_by_value
from tillhouse.operators.digests import count_distinct_ids, fingerprint, ordered_sha256
from tillhouse.operators.ranking import medians, number_rows
from tillhouse.operators.schemas import require_schema
from tillhouse.operators.scoring import (
    find_label_errors,
    macro_scores,
    multi_label_scores,
)
from tillhouse.operators.sequences import match_rows

INTEGERS = st.integers(-(2**61), 2**61) | st.integers(-20, 20)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(INTEGERS, INTEGERS.map(abs).filter(bool)), min_size=30, max_size=60
    )
)
def test_integer_division_is_exact(spark, pairs):
    divisions = (
        numbers.divide_toward_zero,
        numbers.divide_down,
        numbers.divide_up,
        numbers.divide_half_up,
    )
    result_df = frame(spark, "a bigint, b bigint", pairs).select(
        "a", "b", *(divide("a", "b") for divide in divisions)
    )
    expected = []
    for a, b in pairs:
        quotient = Fraction(a, b)
        half = Fraction(1 if a >= 0 else -1, 2)
        roundings = (
            math.trunc(quotient),
            math.floor(quotient),
            math.ceil(quotient),
            math.trunc(quotient + half),
        )
        expected.append((a, b, *roundings))
    assert_rows_equal(result_df, expected)


def test_two_tailed_normal_p_matches_erfc(spark):
    values = [0.0, 1e-9, -0.5, 1.959963984540054, 3.0, -6.0, 8.99, 9.5, 1e9]
    result_df = frame(spark, "z double", [(z,) for z in values]).select(
        "z", numbers.two_tailed_normal_p(F.col("z"))
    )
    assert dict(collect_tuples(result_df)) == pytest.approx(
        {z: math.erfc(abs(z) / math.sqrt(2)) for z in values}, abs=1e-13
    )


@pytest.fixture
def lopsided(spark):
    """Return skewed data with many tied values: about half the rows share one key and a sixth have a null key."""
    rng = random.Random(2)
    rows = [
        (n, rng.choice(["hot"] * 3 + [None, "a", f"k{n % 40}"]), rng.randrange(-20, 20))
        for n in range(3000)
    ]
    return frame(spark, "id int, key string, value int", rows)


def test_row_numbers_across_blocks_match_single_window(lopsided, many_partitions):
    expected_df = lopsided.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert collect_tuples(
        number_rows(lopsided, ["key"], ["value", "id"], "n")
    ) == collect_tuples(expected_df)


def test_medians_across_blocks_are_exact(lopsided, many_partitions):
    rows = collect_tuples(lopsided, "key", "value")
    expected = [
        (key, statistics.median(v for k, v in rows if k == key))
        for key in {key for key, _ in rows}
    ]
    assert_rows_equal(medians(lopsided, ["key"], "value", "median"), expected)


@pytest.mark.parametrize("count", [0, 1, 2000])
def test_ordered_sha256_matches_hash_of_full_text(spark, many_partitions, count):
    lines = [f"{'éz🙂～'[n % 4]}{n}\n" for n in range(count)]
    digest = ordered_sha256(
        frame(spark, "line string", [(line,) for line in lines]),
        ["line"],
        F.col("line"),
    )
    assert digest == hashlib.sha256("".join(sorted(lines)).encode()).hexdigest()


@pytest.mark.parametrize(
    "ids", [[], [*range(-130, 130), 5, 63, -64, 2**63 - 1, -(2**63), 2**32 + 5, None]]
)
def test_distinct_ids_are_counted_exactly(spark, ids):
    assert count_distinct_ids(
        frame(spark, "id bigint", [(n,) for n in ids]), "id"
    ) == len(set(ids) - {None})


def test_fingerprint_ignores_row_order_but_detects_swapped_values_and_duplicate_pairs(
    spark,
):
    def compute_fingerprint(*rows):
        df = frame(spark, "a string, b string", rows)
        return df.agg(fingerprint(df)).first()

    x, y = ("x", None), (None, "x")
    assert compute_fingerprint(x, y) == compute_fingerprint(y, x)
    assert compute_fingerprint(x) != compute_fingerprint(y) and compute_fingerprint(
        x, x
    ) != compute_fingerprint(y, y)


def test_row_patterns_are_greedy_leftmost_and_do_not_overlap(spark):
    df = frame(
        spark,
        "key int, n int, letter string",
        [(1, n, letter) for n, letter in enumerate("ABBCACABCB")],
    )
    matches_df = match_rows(df, ["key"], "n", F.col("letter"), "A(B|C)+?C?").select(
        "match_no", "matched.n"
    )
    assert collect_tuples(matches_df) == [(1, [0, 1]), (2, [4, 5]), (3, [6, 7, 8])]


def test_macro_scores_average_over_any_number_of_classes(spark):
    df = frame(
        spark,
        "predicted string, actual string",
        [tuple(pair) for pair in ("aa", "ab", "bb", "bc")],
    )
    assert_rows_equal(
        macro_scores(df, F.col("predicted"), F.col("actual")),
        [(1 / 3, 1 / 2, 2 / 3, (2 / 3 + 1 / 2) / 3)],
    )


def test_multi_label_scores(spark):
    labelled = [
        (1, "x", True, True),
        (1, "y", False, False),
        (2, "x", True, False),
        (2, "y", False, True),
    ]
    unlabelled = (3, "x", True, None)
    df = frame(
        spark,
        "key int, label string, predicted boolean, actual boolean",
        [*labelled, unlabelled],
    )
    errors_df = find_label_errors(df, "key", "label")
    assert collect_tuples(errors_df, "key", "missed", "extra") == [
        (1, [], []),
        (2, ["y"], ["x"]),
    ]
    assert_rows_equal(multi_label_scores(errors_df), [(2, 1, 4, 2, 0.5, 0.5, 0.5)])


def test_require_schema_rejects_schema_drift(spark):
    with pytest.raises(ValueError, match="expected"):
        require_schema(spark.range(1), "id int")


def test_classifier_uses_rare_terms_when_vocabulary_exceeds_feature_size(
    spark, monkeypatch
):
    monkeypatch.setattr(learning, "TERM_SLOTS", 64)
    common_terms = [f"word{n}" for n in range(70)]
    rare_terms = ["tahini", "marzipan", "praline", "satay", "nougat", "pesto"]
    df = frame(
        spark,
        "terms array<string>, nuts boolean",
        [(common_terms, False), (common_terms + rare_terms, True)],
    )
    predictions_df = learning.classify_terms(
        df, df, F.col("terms"), F.col("nuts"), [False, True]
    )
    assert collect_tuples(predictions_df, "nuts", "predicted") == [
        (False, False),
        (True, True),
    ]


def test_nearest_values_are_found_across_blocks_without_candidates(
    spark, many_partitions
):
    facts = [
        ("hub", 20, "b"),
        ("hub", 20, "a"),
        ("hub", 30, "c"),
        ("hub", 980, "d"),
        ("leaf", 5, "e"),
    ]
    probes = [*(("hub", price) for price in range(1000)), ("leaf", 9), ("bare", 1)]
    expected = []
    for key, price in probes:
        candidates = sorted(
            (value, sku) for fact_key, value, sku in facts if fact_key == key
        )
        for side in (
            [fact for fact in candidates if fact[0] <= price],
            [fact for fact in candidates if fact[0] >= price],
        ):
            expected += (
                [(key, price, *min(side, key=lambda fact: abs(fact[0] - price)))]
                if side
                else []
            )
    probes_df = frame(spark, "key string, price int", probes)
    facts_df = frame(spark, "key string, price int, sku string", facts)
    result_df = neighbours_by_value(probes_df, facts_df, ["key"], "price", "sku")
    assert_rows_equal(result_df.select("key", "price", "neighbour.*"), expected)
