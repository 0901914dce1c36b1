"""Incrementally refresh product description embeddings and run vector searches against them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import words
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.nearest import nearest
from tillhouse.operators.similarity import Cosine
from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import spread
from tillhouse.plans.scratch import materialize
from tillhouse.search.lexical import STOP_WORDS
from tillhouse.sources.warehouse import Warehouse

Embedder = Callable[[Column], Column]

EMBEDDINGS_TABLE = "product_embeddings"
EMBEDDINGS_SCHEMA = "sku string, text_sha256 string, embedding array<float>, status string, refresh_no int"


def hashed_embedding(text: Column) -> Column:
    """Compute a 128-dimensional text embedding without a model, or null if the text has no words.

    Each word is hashed to a vector of +1/-1 values and the vectors are summed. This random projection gives texts with
    shared words a high cosine similarity. Stop words are removed unless the text contains no other words.
    """

    def remove_stop_words(tokens: Column) -> Column:
        keywords = F.array_except(tokens, F.lit(STOP_WORDS))
        return F.when(F.size(keywords) > 0, keywords).when(F.size(tokens) > 0, tokens)

    def sum_sign_vectors(hashes: Column) -> Column:
        def sum_signs_at_bit(bit: Column) -> Column:
            return F.aggregate(
                hashes,
                -F.size(hashes),
                lambda acc, token_hash: acc + 2 * F.bit_get(token_hash, bit),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(63)), sum_signs_at_bit)

    def project_tokens(tokens: Column) -> Column:
        hashes = F.transform(
            F.lit([1, 2]),
            lambda salt: F.transform(tokens, lambda token: F.xxhash64(salt, token)),
        )
        return F.when(
            tokens.isNotNull(), F.flatten(F.transform(hashes, sum_sign_vectors))
        )

    # Wrap the tokens in a single-element array so the text is tokenized once instead of on every reference.
    return F.transform(
        F.transform(F.array(words(text)), remove_stop_words), project_tokens
    )[0].cast("array<float>")


def _valid_text_or_null(text: str) -> Column:
    return F.when(F.col(text).rlike(r"[\p{L}\p{N}]"), F.col(text))


def refresh_embeddings(
    warehouse: Warehouse, products: DataFrame, embed: Embedder = hashed_embedding
) -> DataFrame:
    """Sync the embeddings table with a full catalog snapshot and return the updated table.

    Only products that are new, have a changed description or previously failed are embedded and upserted. Products no
    longer in the catalog are deleted. ``embed`` maps a text column to vectors, returning null on failure; it can be a
    pandas UDF wrapping a model. Each row's ``status`` is ``ok``, ``no description`` or ``failed``, and ``refresh_no``
    identifies the refresh that last wrote it.
    """
    text = _valid_text_or_null("description")
    catalog = products.select(
        "sku",
        text.alias("text"),
        F.sha2(F.concat_ws("", text), 256).alias("text_sha256"),
    )
    refresh_no = warehouse.version + 1
    with warehouse.commit() as commit:
        commit.create(EMBEDDINGS_TABLE, EMBEDDINGS_SCHEMA)
        existing = commit.read(EMBEDDINGS_TABLE)
        pending = spread(catalog).join(
            existing.where("status <> 'failed'"), ["sku", "text_sha256"], "left_anti"
        )
        embedded = with_columns_once(
            pending.where("text IS NOT NULL"),
            embedding=embed(F.col("text")).cast("array<float>"),
        )
        status = (
            F.when(F.isnull("text"), "no description")
            .when(F.isnull("embedding"), "failed")
            .otherwise("ok")
        )
        updates = embedded.unionByName(
            pending.where("text IS NULL"), allowMissingColumns=True
        )
        commit.delete(
            EMBEDDINGS_TABLE, existing.select("sku").join(products, "sku", "left_anti")
        )
        updates_with_metadata = updates.withColumns(
            {"status": status, "refresh_no": F.lit(refresh_no)}
        )
        commit.replace(EMBEDDINGS_TABLE, updates_with_metadata.drop("text"), ["sku"])
    return warehouse.read(EMBEDDINGS_TABLE)


def search_stored_embeddings(
    warehouse: Warehouse,
    searches: DataFrame,
    k: int,
    embed: Embedder = hashed_embedding,
) -> DataFrame:
    """Return the ``k`` nearest products for each search, using the stored embeddings.

    ``embed`` must be the function that produced those embeddings. Queries are deduplicated before embedding and
    searching. A query with no letters or digits returns no rows.
    """
    valid_searches = (
        searches.select("text_id", _valid_text_or_null("body").alias("body"))
        .dropna()
        .withColumn("query", F.md5("body"))
    )
    distinct_queries = spread(valid_searches.select("query", "body").distinct())
    query_vectors = materialize(
        distinct_queries.select("query", embed(F.col("body")).alias("vector")),
        "embedded-searches",
    )
    product_vectors = (
        warehouse.read(EMBEDDINGS_TABLE)
        .where("status = 'ok'")
        .selectExpr("sku AS item", "embedding AS vector")
    )
    hits = nearest(query_vectors.dropna(), product_vectors, Cosine(), k)
    distance = F.least(F.greatest("distance", F.lit(0.0)), F.lit(2.0)).alias("distance")
    return lookup_join(valid_searches, hits, "query", "inner").select(
        "text_id", "position", F.col("item").alias("sku"), distance
    )


def evaluate_top_results(
    results: DataFrame, searches: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute top-1 SKU and aisle accuracy, using the product the shopper chose as the label."""
    labels = lookup_join(
        searches.select("text_id", "sku"),
        products.select("sku", "aisle"),
        "sku",
        "inner",
    )
    top_results = results.where("position = 1").join(
        labels.toDF("text_id", "chosen_sku", "chosen_aisle"), "text_id", "left"
    )

    def compute_accuracy(col_name: str) -> Column:
        correct_count = F.count_if(F.col(col_name) == F.col(f"chosen_{col_name}"))
        return F.try_divide(correct_count, F.count(f"chosen_{col_name}")).alias(
            f"{col_name}_accuracy"
        )

    counts = F.count("*").alias("searches"), F.count("chosen_sku").alias("labelled")
    return top_results.agg(*counts, compute_accuracy("sku"), compute_accuracy("aisle"))
