"""Test search on synthetic catalogs where every term is frequent, so many query-item pairs share a term."""

import itertools
import random

from tests.support import (
    PhysicalPlanRecorder,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    write_tables,
)
from tillhouse.operators.term_search import find_top_k_matches
from tillhouse.registry import get_job_sql_statements
from tillhouse.search import jobs, lexical
from tillhouse.sources.tables import read_tables


def _names(words_per_position, num_positions):
    rng = random.Random(1)
    words = [
        [
            "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=4))
            for _ in range(words_per_position)
        ]
        for _ in range(num_positions)
    ]
    return [" ".join(name) for name in itertools.product(*words)]


def _folder(path, names, queries):
    products = [
        dict(sku=f"P{n:04}", name=name, aisle=f"A{n % 7}")
        for n, name in enumerate(names)
    ]
    texts = [
        dict(kind="search", body=query, sku=f"P{n:04}")
        for n, query in enumerate(queries)
    ]
    return write_tables(path, {"products": products, "shopper_texts": texts})


def test_matcher_scoring_shuffles_bounded_rows_per_text(spark, tmp_path):
    names = _names(7, 4)
    plans = PhysicalPlanRecorder(spark)
    scores = jobs.catalog_text_matcher_scores(spark, _folder(tmp_path, names, names))
    assert_rows_equal(
        scores.drop("mean_margin"), [("search", len(names), len(names), 1.0)]
    )
    assert plans.shuffled_rows() < 500 * len(names)


def test_trigram_matching_is_exact_with_repeated_terms_duplicates_and_more_trigrams_than_bits(
    spark, tmp_path, many_partitions
):
    rng = random.Random(2)

    def generate_text():
        words = (
            "".join(rng.choices("abcdefghijklm", k=rng.randint(1, 5)))
            for _ in range(rng.randint(0, 9))
        )
        return " ".join(word * rng.choice([1, 1, 2, 4]) for word in words)

    names = [generate_text() for _ in range(600)]
    folder = _folder(
        tmp_path,
        names + names[:50] * 2,
        [generate_text() for _ in range(400)] + names[:80],
    )
    assert_matches_sql(
        jobs.catalog_text_matcher(spark, folder),
        get_job_sql_statements()["catalog_text_matcher"],
        folder,
    )


def test_top_k_breaks_ties_by_item_across_groups_of_equivalent_items(spark):
    queries = frame(spark, "query string, terms array<string>", [("q", ["x", "y"])])
    items = frame(
        spark,
        "item string, terms array<string>",
        [("a", ["x", "u"]), ("b", ["y", "v"]), ("c", ["x", "w"])],
    )
    assert_rows_equal(
        find_top_k_matches(queries, items, 2, cosine=True),
        [("q", "a", 0.5, 1), ("q", "b", 0.5, 2)],
    )


def test_keyword_search_resolves_many_ties_without_shuffling_them(spark, tmp_path):
    names = _names(7, 4)
    plans = PhysicalPlanRecorder(spark)
    folder = _folder(
        tmp_path,
        random.Random(3).sample(names, 2000),
        names + [name[:9] for name in names[::49]],
    )
    assert_matches_sql(
        jobs.keyword_product_search(spark, folder),
        get_job_sql_statements()["keyword_product_search"],
        folder,
    )
    assert plans.shuffled_rows() < 300 * len(names)


def _search_for_organic(spark, path, num_products, step):
    """Search a catalog where every name contains "organic". Queries numbered past its range match only that term."""
    names = [f"organic w{n} w{n + 1}" for n in range(num_products)]
    folder = _folder(path, names, [f"organic w{step * n}" for n in range(num_products)])
    plans = PhysicalPlanRecorder(spark)
    matches = lexical.match_by_keywords(
        *read_tables(spark, folder, "shopper_texts", "products"), tile_rows=8
    )
    assert_matches_sql(
        matches, get_job_sql_statements()["keyword_product_search"], folder
    )
    return plans


def test_common_term_lookup_is_skipped_when_rarer_terms_determine_ranking(
    spark, tmp_path
):
    assert (
        _search_for_organic(spark, tmp_path, 400, step=1).most_joined_rows() < 10 * 400
    )


def test_common_term_shuffle_scales_linearly_with_input_size(spark, tmp_path_factory):
    small_shuffle_rows, large_shuffle_rows = (
        _search_for_organic(
            spark, tmp_path_factory.mktemp("organic"), num_products, step=2
        ).shuffled_rows()
        for num_products in (400, 1600)
    )
    assert large_shuffle_rows < 4.4 * small_shuffle_rows
