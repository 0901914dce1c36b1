import random
import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    PhysicalPlanRecorder,
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    frame,
    read_raw_rows,
    run_sql,
    table,
    collect_tuples,
)
from tillhouse.operators.containment import find_candidate_pairs, required_literals
from tillhouse.registry import get_job_sql_statements
from tillhouse.search import indexing, jobs, lexical, semantic
from tillhouse.search.chunks import audit_chunks, audit_terms, chunk_documents
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import open_warehouse


def test_trigram_search_with_small_tiles_matches_brute_force(spark, folder):
    texts, products = read_tables(spark, folder, "shopper_texts", "products")
    matches_df = lexical.match_by_trigrams(
        texts.where("kind IN ('receipt', 'search')"), products, tile_rows=12
    )
    assert_matches_sql(
        matches_df, get_job_sql_statements()["catalog_text_matcher"], folder
    )


def test_keyword_search_with_small_tiles_matches_brute_force(spark, folder):
    texts, products = read_tables(spark, folder, "shopper_texts", "products")
    matches_df = lexical.match_by_keywords(
        texts.where("kind = 'search'"), products, tile_rows=12
    )
    assert_matches_sql(
        matches_df, get_job_sql_statements()["keyword_product_search"], folder
    )


def test_cell_partitioned_vector_search_matches_brute_force(spark, folder):
    texts, products = read_tables(spark, folder, "shopper_texts", "products")
    matches_df = semantic.find_nearest_products(
        texts.where("kind = 'search'"), products, 3, tile_items=8
    )
    assert_matches_sql(
        matches_df,
        f"SELECT * EXCLUDE (aisle) FROM ({get_job_sql_statements()['vector_product_search']})",
        folder,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approximate_search_job_has_high_recall(spark, scale):
    approx_pdf = jobs.vector_product_search_approx(
        spark, get_data_dir(scale)
    ).toPandas()
    exact_pdf = run_sql(
        get_job_sql_statements()["vector_product_search"], get_data_dir(scale)
    ).to_pandas()
    kth_distance = exact_pdf.groupby("text_id").distance.max()
    assert (
        len(approx_pdf) == len(exact_pdf)
        and (approx_pdf.distance <= approx_pdf.text_id.map(kth_distance) + 1e-6).mean()
        >= 0.95
    )


def test_trigram_search_scales_subquadratically_without_python_udfs(spark):
    def measure_max_joined_rows(count):
        rng = random.Random(count)
        plans = PhysicalPlanRecorder(spark)
        names = [
            "".join(rng.choices("bcdfghjklmnpqrstvwxyz0123456789", k=12))
            for _ in range(count)
        ]
        products = [
            (name + size, f"fresh {name} {size}") for name in names for size in "sl"
        ]
        texts = frame(
            spark,
            "text_id long, body string",
            enumerate(f"fresh {name[:-1]}" for name in names),
        )
        matches_df = lexical.match_by_trigrams(
            texts, frame(spark, "sku string, name string", products)
        )
        assert [
            sku[:-1] for _, sku in collect_tuples(matches_df, "text_id", "match_sku")
        ] == names and not plans.python_steps()
        return plans.most_joined_rows()

    assert measure_max_joined_rows(1600) < 5 * measure_max_joined_rows(400)


def test_matcher_scores_are_consistent_with_matches(spark, awkward):
    scores_sql = f"""
        SELECT kind, count(*) AS texts, avg(score - runner_up) AS mean_margin, count(sku) AS labelled,
               count(*) FILTER (match_sku = sku) / nullif(count(sku), 0) AS accuracy
        FROM ({get_job_sql_statements()["catalog_text_matcher"]}) JOIN shopper_texts USING (text_id) GROUP BY kind"""
    assert_matches_sql(
        jobs.catalog_text_matcher_scores(spark, awkward), scores_sql, awkward
    )


@pytest.mark.parametrize(
    "effort, least_recall", [(1.0, 1.0), (semantic.APPROXIMATE_EFFORT, 0.95)]
)
def test_recall_on_unclustered_vectors(spark, effort, least_recall):
    vectors = np.random.default_rng(1).normal(size=(21_000, 16)).astype(np.float32)
    query_vectors = vectors[:1000]
    product_vectors = vectors[1000:]
    queries = frame(
        spark, "text_id bigint, embedding array<float>", enumerate(query_vectors)
    )
    products = frame(
        spark,
        "sku string, embedding array<float>",
        ((str(n), v) for n, v in enumerate(product_vectors)),
    )
    matches_pdf = semantic.find_nearest_products(
        queries, products, 3, effort, tile_items=512
    ).toPandas()

    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    distances = 1 - unit_vectors[:1000] @ unit_vectors[1000:].T
    np.testing.assert_allclose(
        matches_pdf.distance,
        distances[matches_pdf.text_id, matches_pdf.sku.astype(int)],
        atol=1e-12,
    )
    kth_distance = np.partition(distances, 2, axis=1)[:, 2]
    assert (
        len(matches_pdf.drop_duplicates(["text_id", "sku"])) == len(matches_pdf) == 3000
    )
    assert (
        matches_pdf.distance <= kth_distance[matches_pdf.text_id] + 1e-9
    ).mean() >= least_recall


def _mentions(names, bodies):
    lowercase_bodies = [body.lower() for body in bodies if body is not None]
    for name in set(names):
        try:
            pattern_hits = sum(
                bool(match)
                for match in map(re.compile(name.lower()).search, lowercase_bodies)
            )
        except re.error:
            pattern_hits = None
        yield name, sum(name.lower() in body for body in lowercase_bodies), pattern_hits


def test_mention_counts_match_brute_force(spark, folder):
    names = [product["name"] for product in read_raw_rows(folder, "products")]
    bodies = [text["body"] for text in read_raw_rows(folder, "shopper_texts")]
    assert_rows_equal(
        jobs.catalog_name_mentions(spark, folder), _mentions(names, bodies)
    )


def test_mention_counts_match_brute_force_for_random_regexes(spark):
    rng = random.Random(3)

    def generate_pattern(depth):
        atoms = [*"aabbc .", "abc", "[ab]", "[^a]", "[|(]", r"\.", r"\(", r"\w", "é"]
        groups = (
            [f"({generate_pattern(depth - 1)})", f"(?:{generate_pattern(depth - 1)})"]
            if depth
            else []
        )
        quantifiers = [""] * 9 + ["?", "*", "+", "{2}", "{0,2}", "+?"]
        branches = (
            "".join(
                rng.choice(atoms + groups * 2) + rng.choice(quantifiers)
                for _ in range(rng.randint(1, 4))
            )
            for _ in range(rng.choice([1, 1, 1, 2]))
        )
        return "|".join(branches)

    names = ["", *(generate_pattern(depth) for depth in (0, 1, 2) for _ in range(300))]
    bodies = [
        "".join(rng.choices([*"aabbc .(é\n", "abc"], k=rng.randint(0, 7)))
        for _ in range(300)
    ]
    products = frame(spark, "name string", [(name,) for name in names])
    texts = frame(spark, "text_id bigint, body string", enumerate(bodies))
    assert_rows_equal(
        lexical.count_name_mentions(products, texts), _mentions(names, bodies)
    )


def test_candidates_for_character_class_patterns_are_pruned_by_required_literals(spark):
    names = frame(
        spark,
        "needle string",
        [("[new] oat milk",), (r"\d+% oat milk (a(b)?)",), ("[a-z]",)],
    )
    patterns = names.select(
        "needle", F.explode(required_literals(F.col("needle"))).alias("literals")
    )
    bodies = ["new oat milk", *(f"rye loaf {n}" for n in range(50))]
    texts = frame(spark, "text_id long, text string", enumerate(bodies))
    pair_counts = (
        find_candidate_pairs(patterns, texts, tile_rows=8).groupBy("needle").count()
    )
    assert [count for _, count in collect_tuples(pair_counts)] == [51, 1, 1]


def test_reranking_improves_top_1_accuracy(spark):
    scores = jobs.search_rerank_scores(spark, get_data_dir("sf0.1")).first()
    assert (
        scores.labelled >= 200
        and scores.reranked_accuracy > scores.retrieved_accuracy + 0.05
    )


def test_reranking_preserves_candidates_and_has_no_label_leakage(spark, folder):
    texts, products = read_tables(spark, folder, "shopper_texts", "products")
    queries = texts.where("kind = 'search'")
    is_holdout = F.expr("written_at >= TIMESTAMP_NTZ '2026-11-24'")
    reranked = jobs.search_rerank(spark, folder).toArrow()
    retrieved_df = semantic.find_nearest_products(
        queries.where(is_holdout), products, 5
    )
    assert collect_tuples(
        reranked, "text_id", "retrieved_rank", "sku"
    ) == collect_tuples(retrieved_df, "text_id", "position", "sku")
    rows = collect_tuples(reranked, "text_id", "final_rank", "score", "sku")
    assert rows == sorted(rows, key=lambda row: (row[0], -row[2], row[3]))

    masked_result_df = semantic.rerank(
        queries.withColumn("sku", F.when(~is_holdout, F.col("sku"))),
        products,
        date(2026, 11, 24),
    )
    assert_rows_equal(
        masked_result_df.select("text_id", "sku", "score"),
        collect_tuples(reranked, "text_id", "sku", "score"),
    )


def test_refresh_embeds_only_new_changed_and_failed_products(spark):
    def refresh(descriptions, embed=indexing.hashed_embedding):
        products = table(
            spark,
            "products",
            [dict(sku=sku, description=text) for sku, text in descriptions.items()],
        )
        return collect_tuples(
            indexing.refresh_embeddings(warehouse, products, embed),
            "sku",
            "status",
            "refresh_no",
        )

    def embed_with_failures(text):
        return F.when(~text.contains("tea"), indexing.hashed_embedding(text))

    warehouse = open_warehouse(spark)
    initial_catalog = dict(
        same="oat milk", edited="rye loaf", flaky="green tea", bare=None, gone="plums"
    )
    assert [row[1] for row in refresh(initial_catalog, embed_with_failures)] == [
        "no description",
        "ok",
        "failed",
        "ok",
        "ok",
    ]
    updated_catalog = dict(
        same="oat milk",
        edited="seeded loaf",
        flaky="green tea",
        bare=None,
        added="pears",
    )
    refreshed_rows = [("added", "ok", 2), ("edited", "ok", 2), ("flaky", "ok", 2)]
    expected = sorted(
        [*refreshed_rows, ("bare", "no description", 1), ("same", "ok", 1)]
    )
    assert refresh(updated_catalog) == refresh(updated_catalog) == expected


def test_texts_that_share_words_get_similar_embeddings(spark):
    milk_descriptions = [
        "Creamy oat milk for coffee",
        "creamy  OAT milk, for coffee",
        "Creamy oat milk for tea",
    ]
    texts = frame(
        spark, "n int, text string", enumerate([*milk_descriptions, "Dish soap", "..."])
    )
    embeddings_df = texts.select("n", indexing.hashed_embedding(F.col("text")))
    *vectors, no_token_vector = [vector for _, vector in collect_tuples(embeddings_df)]
    reference, reformatted, similar, unrelated = (
        np.array(vector) / np.linalg.norm(vector) for vector in vectors
    )
    assert no_token_vector is None and reference @ reformatted == pytest.approx(1)
    assert reference @ similar > 0.6 > 0.4 > reference @ unrelated


def test_chunk_audit_passes_intact_documents_and_detects_missing_chunk(spark, folder):
    documents = read_table(spark, folder, "documents")
    assert collect_tuples(
        jobs.document_chunk_audit(spark, folder), "empty_chunks", "damaged_documents"
    ) == [(0, 0), (0, 0)]
    chunks = chunk_documents(documents, [100])
    audit = audit_chunks(chunks.where("chunk_no <> 2"), documents, [100]).first()
    assert audit.damaged_documents == chunks.where("chunk_no = 2").count() > 0


def test_embedding_refresh_is_incremental_and_search_uses_updated_catalog(
    spark, sample, tmp_path
):
    initial_catalog, updated_catalog = (
        {p["sku"]: p for p in read_raw_rows(sample, name)}
        for name in ("products", "products_next")
    )
    results = jobs.refreshed_catalog_search(
        spark, sample, warehouse_dir=str(tmp_path)
    ).toArrow()
    embeddings_df = open_warehouse(spark, str(tmp_path)).read(indexing.EMBEDDINGS_TABLE)
    valid_descriptions = {
        sku: p["description"]
        for sku, p in updated_catalog.items()
        if re.search(r"[^\W_]", p["description"] or "")
    }
    expected = [
        (sku, 1 if initial_catalog.get(sku, {}).get("description") == text else 2)
        for sku, text in valid_descriptions.items()
    ]
    assert collect_tuples(
        embeddings_df.where("status = 'ok'"), "sku", "refresh_no"
    ) == sorted(expected)
    result_skus = set(results["sku"].to_pylist())
    assert result_skus <= set(valid_descriptions) and result_skus - set(initial_catalog)
    texts, products = read_tables(spark, sample, "shopper_texts", "products_next")
    scores = indexing.evaluate_top_results(
        spark.createDataFrame(results), texts, products
    ).first()
    assert (
        scores.searches * 3 == len(results)
        and scores.labelled > 100
        and scores.aisle_accuracy > 2 / 3
    )


def test_query_matching_description_returns_that_product(spark):
    warehouse = open_warehouse(spark)
    descriptions = dict(B="the", A="The!", C="鮮奶", D="...")
    indexing.refresh_embeddings(
        warehouse, frame(spark, "sku string, description string", descriptions.items())
    )
    queries = frame(
        spark, "text_id long, body string", enumerate(["the", "the", "鮮奶", "?", None])
    )
    assert_rows_equal(
        indexing.search_stored_embeddings(warehouse, queries, 1),
        [(0, 1, "A", 0), (1, 1, "A", 0), (2, 1, "C", 0)],
    )


def test_term_audit_classifies_terms_as_whole_split_or_missing(spark):
    documents = table(
        spark,
        "documents",
        [dict(text=" Pay\tin thirty\n days or pay in full"), dict(text=None)],
    )
    terms = table(
        spark,
        "benchmark",
        [dict(text=text) for text in ("IRTY  da", "y in", "in full", "never", " ")],
    )
    assert collect_tuples(audit_terms(documents, terms, [3])) == [
        (3, 1, 1, "split", 1, 2),
        (3, 2, 1, "whole", 1, 1),
        (3, 3, 1, "whole", 3, 3),
        (3, 4, None, "missing", None, None),
    ]
