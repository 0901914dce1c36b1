"""Search jobs that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.search import chunks, indexing, lexical, semantic
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse, open_warehouse

CHUNK_SIZES = (100, 500)
FIRST_NEW_DAY = date(2026, 11, 24)


def _read_texts_and_products(
    spark: SparkSession, data_dir: str, *kinds: str
) -> tuple[DataFrame, DataFrame]:
    texts, products = read_tables(spark, data_dir, "shopper_texts", "products")
    return texts.filter(F.col("kind").isin(*kinds)), products


def catalog_text_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each abbreviated receipt name or search query to a catalog product."""
    return lexical.match_by_trigrams(
        *_read_texts_and_products(spark, data_dir, "receipt", "search")
    )


def catalog_text_matcher_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fuzzy matcher's mean score margin and its accuracy against shoppers' choices."""
    texts, products = _read_texts_and_products(spark, data_dir, "receipt", "search")
    return lexical.evaluate_matches(lexical.match_by_trigrams(texts, products), texts)


def keyword_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest keyword overlap for each search, along with its aisle."""
    return lexical.match_by_keywords(
        *_read_texts_and_products(spark, data_dir, "search")
    )


def catalog_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shopper texts matching each product name, both as a literal and as an unescaped regex."""
    return lexical.count_name_mentions(
        *read_tables(spark, data_dir, "products", "shopper_texts")
    )


def vector_product_search(
    spark: SparkSession, data_dir: str, *, results: int = 3
) -> DataFrame:
    """Run an exact nearest-neighbor search for each query and return the products with their aisles."""
    searches, products = _read_texts_and_products(spark, data_dir, "search")
    hits_with_aisle = lookup_join(
        semantic.find_nearest_products(searches, products, results),
        products.select("sku", "aisle"),
        "sku",
    )
    return hits_with_aisle.select("text_id", "position", "sku", "aisle", "distance")


def vector_product_search_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    results: int = 3,
    effort: float = semantic.APPROXIMATE_EFFORT
) -> DataFrame:
    """Run an approximate nearest-neighbor search that scans only the likeliest candidates in a large catalog."""
    return semantic.find_nearest_products(
        *_read_texts_and_products(spark, data_dir, "search"), results, effort
    )


def embedding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and invalid embeddings for products and searches."""
    searches, products = _read_texts_and_products(spark, data_dir, "search")
    return semantic.audit_embeddings(products, "products").unionByName(
        semantic.audit_embeddings(searches, "searches")
    )


def search_rerank(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Rerank each search's five nearest products with a model trained on earlier shoppers' choices."""
    return semantic.rerank(
        *_read_texts_and_products(spark, data_dir, "search"), first_day
    )


def search_rerank_scores(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Compute top-1 accuracy against shoppers' choices, before and after reranking."""
    return semantic.evaluate_reranking(
        search_rerank(spark, data_dir, first_day=first_day)
    )


def _refresh_embedding_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Refresh the embeddings from the latest catalog and return the warehouse.

    If the embeddings table doesn't exist yet, it is first initialized from the previous catalog.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if indexing.EMBEDDINGS_TABLE not in warehouse.snapshot():
        indexing.refresh_embeddings(warehouse, read_table(spark, data_dir, "products"))
    indexing.refresh_embeddings(warehouse, read_table(spark, data_dir, "products_next"))
    return warehouse


def catalog_embedding_refresh(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh and return the latest catalog's text embeddings, recording any failures."""
    return _refresh_embedding_warehouse(spark, data_dir, warehouse_dir).read(
        indexing.EMBEDDINGS_TABLE
    )


def refreshed_catalog_search(
    spark: SparkSession,
    data_dir: str,
    *,
    results: int = 3,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Run a vector search on the refreshed embeddings, which include new products and exclude removed ones."""
    texts, latest_products = read_tables(
        spark, data_dir, "shopper_texts", "products_next"
    )
    hits = indexing.search_stored_embeddings(
        _refresh_embedding_warehouse(spark, data_dir, warehouse_dir),
        texts.filter("kind = 'search'"),
        results,
    )
    return lookup_join(hits, latest_products.select("sku", "aisle"), "sku").select(
        "text_id", "position", "sku", "aisle", "distance"
    )


def refreshed_catalog_search_scores(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute top-1 SKU and aisle accuracy for searches on the refreshed embeddings."""
    top_results = refreshed_catalog_search(
        spark, data_dir, results=1, warehouse_dir=warehouse_dir
    )
    return indexing.evaluate_top_results(
        top_results, *read_tables(spark, data_dir, "shopper_texts", "products_next")
    )


def document_chunks(
    spark: SparkSession, data_dir: str, *, sizes: tuple[int, ...] = CHUNK_SIZES
) -> DataFrame:
    """Split long documents into chunks for search, flagging chunks that end mid-line."""
    return chunks.chunk_documents(read_table(spark, data_dir, "documents"), sizes)


def document_chunk_audit(
    spark: SparkSession, data_dir: str, *, sizes: tuple[int, ...] = CHUNK_SIZES
) -> DataFrame:
    """Audit each chunk size for empty chunks and documents that can't be reconstructed."""
    documents = read_table(spark, data_dir, "documents")
    return chunks.audit_chunks(
        chunks.chunk_documents(documents, sizes), documents, sizes
    )


def chunk_term_audit(
    spark: SparkSession, data_dir: str, *, sizes: tuple[int, ...] = CHUNK_SIZES
) -> DataFrame:
    """Check whether each benchmark passage falls within a single chunk, so that search can quote it in full."""
    return chunks.audit_terms(
        *read_tables(spark, data_dir, "documents", "benchmark"), sizes
    )


def chunk_term_totals(
    spark: SparkSession, data_dir: str, *, sizes: tuple[int, ...] = CHUNK_SIZES
) -> DataFrame:
    """How many quotable passages each chunk size keeps whole or splits, and how many are in no document."""
    return chunks.summarize_term_audit(chunk_term_audit(spark, data_dir, sizes=sizes))
