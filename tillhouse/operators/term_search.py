"""Exact top-k term search using joins on an inverted index (MaxScore pruning; Turtle and Flood, 1995).

The first probe uses a query's rarest terms to find a few candidates, whose scores set a threshold for the result.
Later probes take terms from rarest to most frequent, stopping once the remaining terms combined can't reach that
threshold. A frequent term is therefore looked up if and only if it can affect the result.

When even the rarest terms are common, a probe matches a constant fraction of all query-item pairs, so those pairs are
never shuffled or materialized. Both sides encode their terms as a bounded-size bitmask, and pairs are evaluated inside
the join. The second probe keeps a few top candidates per term to raise the threshold. The final probe keeps every pair
whose bitmask upper bound reaches that threshold.
"""

import math
import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_in_tiles, lookup_join
from tillhouse.operators.nearest import top_k_hits, drop_excess_duplicates
from tillhouse.operators.ranking import number_rows, top_k_per_group
from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import get_shuffle_partitions
from tillhouse.plans.scratch import materialize

# Evaluating a pair takes a few CPU instructions and no memory, so tiles can be large, which limits row replication.
TILE_ROWS = 8192
# These settings affect only performance. The most frequent terms get a dedicated bit; all others share the rest.
_DEDICATED_BITS = 768
_SHARED_BITS = 256
_FIRST_TERMS = 3
_FIRST_ITEMS = 8
# Subtracted from the score threshold so that rounding errors can't prune a tie.
_TOLERANCE = 1e-9


def _count_terms(df: DataFrame, id_col: str, cosine: bool) -> DataFrame:
    """Return ``id_col``, term ``counts`` keyed by 64-bit hash, and ``length`` (the L2 norm if ``cosine``, else 1)."""
    hashes = F.transform("terms", lambda term: F.xxhash64(term))
    terms = F.col("sorted")
    distinct = F.col("distinct")
    run_starts = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i)
    )
    frequencies = F.transform(
        distinct, lambda _, i: (F.get("edges", i + 1) - F.get("edges", i)).cast("long")
    )
    norm = F.sqrt(
        F.aggregate(
            F.map_values("counts"), F.lit(0.0), lambda acc, count: acc + count * count
        )
    )
    return (
        with_columns_once(df.filter(F.size("terms") > 0), sorted=F.sort_array(hashes))
        .transform(
            with_columns_once,
            distinct=F.array_distinct(terms),
            edges=F.array_append(F.array_compact(run_starts), F.size(terms)),
        )
        .select(id_col, F.map_from_arrays(distinct, frequencies).alias("counts"))
        .withColumn("length", norm if cosine else F.lit(1.0))
    )


def _explode_term_counts(df: DataFrame) -> DataFrame:
    return df.select("*", F.explode("counts").alias("term", "count")).drop("counts")


def _term_weight() -> Column:
    return F.col("count") / F.col("length")


def _build_vocabulary(queries: DataFrame, items: DataFrame) -> DataFrame:
    """Return the terms that occur in both queries and items.

    Each term has its document frequency (``holders``), maximum weight (``greatest``) and bitmask position (``bit``).
    """
    stats = (
        _explode_term_counts(items)
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.max(_term_weight()).alias("greatest"))
    )
    terms = stats.join(_explode_term_counts(queries).select("term").distinct(), "term")
    top_terms = (
        terms.orderBy(F.desc("holders"), "term")
        .limit(_DEDICATED_BITS)
        .agg(F.collect_list("term").alias("terms"))
    )
    dedicated_bits = top_terms.select(
        F.posexplode(F.sort_array("terms")).alias("bit", "term")
    )
    shared_bit = _DEDICATED_BITS + F.pmod("term", _SHARED_BITS).cast("int")
    return terms.join(F.broadcast(dedicated_bits), "term", "left").withColumn(
        "bit", F.coalesce("bit", shared_bit)
    )


def _add_term_bitmasks(
    df: DataFrame,
    vocabulary: DataFrame,
    num_words: int,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Restrict ``counts`` to vocabulary terms and add their ``mask``, an array of ``num_words`` 64-bit words.

    ``surplus`` holds ``(bit, count - 1)`` for each bit with a count above 1. Counts of terms that share a bit are
    combined with ``agg_func``. Using sum on one side and max on the other ensures that the dot product over bits never
    underestimates the dot product over terms.
    """
    group_cols = df.drop("counts").columns
    bit = F.col("bit")
    count = F.col("count")
    bit_flag = F.expr("shiftleft(1L, bit % 64)")
    mask = [
        F.bit_or(F.when(F.shiftright(bit, 6) == word, bit_flag).otherwise(0))
        for word in range(num_words)
    ]
    surplus = F.when(count > 1, F.struct(bit.alias("key"), (count - 1).alias("value")))
    return (
        lookup_join(
            _explode_term_counts(df), vocabulary.select("term", bit), "term", "inner"
        )
        .repartition(*group_cols)
        .groupBy(*group_cols, bit)
        .agg(
            F.collect_list(F.struct("term", count)).alias("counts"),
            agg_func("count").alias("count"),
        )
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.sort_array(F.flatten(F.collect_list("counts")))).alias(
                "counts"
            ),
            F.array(*mask).alias("mask"),
            F.sort_array(F.collect_list(surplus)).alias("surplus"),
        )
    )


def _deduplicate_items(items: DataFrame, k: int) -> DataFrame:
    """Deduplicate items by term counts and norm, keeping the lowest ID and listing the ``k`` lowest in ``twins``."""
    dedup_keys = ["entries", "length"]
    capped_items = drop_excess_duplicates(
        items.withColumn("entries", F.map_entries("counts")), dedup_keys, k
    )
    capped_items = capped_items.withColumn(
        "twins", F.collect_list("item").over(Window.partitionBy(*dedup_keys))
    )
    return capped_items.filter(F.col("item") == F.array_min("twins")).drop("entries")


def _rank_query_terms(
    queries: DataFrame, vocabulary: DataFrame, cosine: bool
) -> DataFrame:
    """Rank each query's indexed terms by ascending document frequency (``rarity``).

    ``most_from`` is an upper bound on the score an item can get from that term and all later ones.
    """
    rarest_first = Window.partitionBy("query").orderBy("holders", "term")
    weight = _term_weight()
    most_frequent_first = Window.partitionBy("query").orderBy(
        F.desc("holders"), F.desc("term")
    )
    suffix_window = most_frequent_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight_bound = F.sum(weight * F.col("greatest")).over(suffix_window)
    # By Cauchy-Schwarz, a unit-norm item can't score more than the norm of the query terms that it matches.
    max_score = (
        F.least(weight_bound, F.sqrt(F.sum(weight * weight).over(suffix_window)))
        if cosine
        else weight_bound
    )
    return lookup_join(
        _explode_term_counts(queries), vocabulary, "term", "inner"
    ).select(
        "query",
        "term",
        "holders",
        F.col("count").alias("asked_count"),
        F.row_number().over(rarest_first).alias("rarity"),
        max_score.alias("most_from"),
    )


def _weighted_sum(entries: Column, weight_func: Callable[[Column], Column]) -> Column:
    """Sum the values of map entries, weighting each by ``weight_func(key)``."""
    return F.aggregate(
        entries,
        F.lit(0.0),
        lambda acc, entry: acc + entry["value"] * weight_func(entry["key"]),
    )


def _similarity_score(dot_product: Column) -> Column:
    return dot_product / (F.col("asked_length") * F.col("held_length"))


def _best(pairs: DataFrame, queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Compute exact scores for candidate pairs and return the top ``k`` hits per query.

    Large groups of tied scores are trimmed before hits are grouped by query. Each pair expands to all duplicates of
    its item (``twins``), and ``indexed`` holds the representative item's ID.
    """

    def build_vector_columns(side: str) -> list[Column]:
        repeats = F.transform_values(
            F.map_filter("counts", lambda _, count: count > 1),
            lambda _, count: count - 1,
        )
        return [
            F.col("counts").alias(side),
            F.col("length").alias(f"{side}_length"),
            F.map_entries(repeats).alias(f"{side}_repeats"),
        ]

    # Most terms occur once, so a set intersection gives nearly all of the dot product.
    query_vectors = queries.select("query", *build_vector_columns("asked"))
    item_vectors = items.select("item", "twins", *build_vector_columns("held"))
    dot_product = (
        F.size(F.array_intersect(F.map_keys("asked"), F.map_keys("held")))
        + _weighted_sum(
            F.col("asked_repeats"),
            lambda term: F.coalesce(F.try_element_at("held", term), F.lit(0)),
        )
        + _weighted_sum(
            F.col("held_repeats"),
            lambda term: F.map_contains_key("asked", term).cast("int"),
        )
    )
    hits = (
        lookup_join(
            lookup_join(
                pairs.select("query", "item").distinct(),
                query_vectors,
                "query",
                "inner",
            ),
            item_vectors,
            "item",
            "inner",
        )
        .select(
            "query",
            "twins",
            F.col("item").alias("indexed"),
            (-_similarity_score(dot_product)).alias("distance"),
        )
        .select("query", F.explode("twins").alias("item"), "indexed", "distance")
    )
    return top_k_hits(drop_excess_duplicates(hits, ["query", "distance"], k), k)


def _signature_columns(side: str, num_words: int) -> list[Column]:
    """Return the signature columns for one side of a probe. Their size is bounded regardless of the term count."""
    return [
        *(F.col("mask")[word].alias(f"{side}_{word}") for word in range(num_words)),
        F.col("length").alias(f"{side}_length"),
        F.col("surplus").alias(f"{side}_surplus"),
        _weighted_sum(F.col("surplus"), lambda _: F.lit(1)).alias(f"{side}_excess"),
    ]


def _count_common_bits(num_words: int) -> Column:
    return reduce(
        operator.add,
        (F.expr(f"bit_count(asked_{word} & held_{word})") for word in range(num_words)),
    )


def _loose_upper_bound(num_words: int) -> Column:
    """Bound the dot product by assuming all surplus counts are on common bits. Cheap enough to run on every pair."""
    query_excess = F.col("asked_excess")
    item_excess = F.col("held_excess")
    return (
        _count_common_bits(num_words)
        + query_excess
        + item_excess
        + query_excess * item_excess
    )


def _tight_upper_bound(num_words: int) -> Column:
    """Compute the dot product over bits, which exceeds the exact value only when different terms collide on a bit."""

    def get_bit(side: str, bit: Column) -> Column:
        return F.getbit(
            F.get(
                F.array(*(f"{side}_{word}" for word in range(num_words))),
                F.shiftright(bit, 6),
            ),
            bit % 64,
        )

    def get_item_frequency(bit: Column) -> Column:
        return get_bit("held", bit) + F.coalesce(
            F.try_element_at(F.map_from_entries("held_surplus"), bit), F.lit(0)
        )

    return (
        _count_common_bits(num_words)
        + _weighted_sum(F.col("asked_surplus"), get_item_frequency)
        + _weighted_sum(F.col("held_surplus"), lambda bit: get_bit("asked", bit))
    )


def _meets_score_threshold(dot_product: Column) -> Column:
    """Check the score against the threshold. IDs above the k-th hit's (``last``) lose ties, so must score higher."""
    return _similarity_score(dot_product) > F.col("floor") - F.when(
        F.col("item") <= F.col("last"), _TOLERANCE
    ).otherwise(0.0)


def _filter_essential_terms(terms: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add the k-th hit's score (``floor``) and item (``last``), and keep the terms essential to reaching that score."""
    kth_hit = hits.filter(F.col("position") == k).select(
        "query", "distance", F.col("item").alias("last")
    )
    with_threshold = terms.join(kth_hit, "query", "left").withColumn(
        "floor", F.zeroifnull(-F.col("distance"))
    )
    return with_threshold.filter(
        F.col("most_from") >= F.col("floor") - _TOLERANCE
    ).drop("distance")


def _select_top_candidates(pairs: DataFrame, num_words: int, k: int) -> DataFrame:
    """Select each query's top candidates by estimated score.

    Each term's items are split into a few buckets, and only the best item per bucket is shuffled.
    """
    items_per_term = max(_FIRST_ITEMS, k)
    # Vary the bucket count so that two high-scoring items rarely collide for every term.
    bucket = F.col("item") % (items_per_term + 1 + F.col("rarity") % _FIRST_TERMS)
    estimated_score = (
        _count_common_bits(num_words) + F.col("asked_count") * F.col("held_count") - 1
    ) * F.col("merit")
    best_per_bucket = (
        pairs.withColumn("guess", estimated_score)
        .groupBy("query", "rarity", bucket)
        .agg(F.max_by("item", "guess").alias("item"), F.max("guess").alias("guess"))
    )
    return top_k_per_group(
        best_per_bucket,
        ["query"],
        [F.desc("guess"), "item"],
        items_per_term * _FIRST_TERMS,
        "place",
    )


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    cosine: bool,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find the top ``k`` items for each query among those that share at least one term with it.

    Both inputs need a unique ID (``query``, ``item``) and an array of ``terms``. Returns ``query``, ``item``, ``score``
    and a 1-based ``position``. The score is the dot product of the term counts, or their cosine similarity if
    ``cosine`` is set. Ties are broken by the lower item ID.
    """
    # Use numeric surrogate keys, preserving item order, so that pairs can be aggregated without a sort.
    items = _count_terms(
        drop_excess_duplicates(items, ["terms"], k), "item", cosine
    ).withColumnRenamed("item", "item_id")
    items = number_rows(items, [], ["item_id"], "item")
    queries = _count_terms(queries, "query", cosine).withColumnRenamed(
        "query", "query_id"
    )
    queries = materialize(
        queries.withColumn("query", F.monotonically_increasing_id()), "queries"
    )

    vocabulary = materialize(_build_vocabulary(queries, items), "vocabulary")
    vocab_size = vocabulary.count()
    num_words = math.ceil(
        (
            _DEDICATED_BITS + _SHARED_BITS
            if vocab_size > _DEDICATED_BITS
            else max(vocab_size, 1)
        )
        / 64
    )
    masked_queries = materialize(
        _add_term_bitmasks(queries.drop("query_id"), vocabulary, num_words, F.sum),
        "masked-queries",
    )
    indexed_items = materialize(
        _deduplicate_items(
            _add_term_bitmasks(items.drop("item_id"), vocabulary, num_words, F.max), k
        ),
        "indexed-items",
    )
    query_terms = materialize(
        _rank_query_terms(masked_queries, vocabulary, cosine), "query-terms"
    )
    # Break ties between estimated scores in favour of the lower item ID.
    score_factor = (1 - _TOLERANCE * F.log("item")) / F.col("length")
    postings = _explode_term_counts(
        indexed_items.select(
            "item",
            "counts",
            score_factor.alias("merit"),
            *_signature_columns("held", num_words),
        )
    )

    def probe_index(terms: DataFrame) -> DataFrame:
        signatures = masked_queries.select(
            "query", *_signature_columns("asked", num_words)
        )
        probes = lookup_join(
            terms.drop("most_from", "holders"), signatures, "query", "inner"
        )
        index = postings.withColumnRenamed("count", "held_count")
        # Cap tiles per term at the partition count; more would only replicate its rows and top candidates.
        return join_in_tiles(
            materialize(probes, "probes"),
            index,
            "term",
            tile_rows,
            get_shuffle_partitions(index),
        )

    # Defer terms whose postings exceed one tile until a rarer term has set a threshold, which usually prunes them.
    is_seed_term = (F.col("rarity") == 1) | (
        (F.col("rarity") <= _FIRST_TERMS) & (F.col("holders") <= tile_rows)
    )
    first_candidates = _select_top_candidates(
        probe_index(query_terms.filter(is_seed_term)), num_words, k
    )
    hits = materialize(
        _best(first_candidates, masked_queries, indexed_items, k), "first-hits"
    )

    second_pairs = probe_index(
        _filter_essential_terms(query_terms, hits, k).filter(~is_seed_term)
    )
    second_candidates = _select_top_candidates(
        second_pairs.filter(_meets_score_threshold(_loose_upper_bound(num_words))),
        num_words,
        k,
    ).select("query", "item")
    hits = materialize(
        _best(
            second_candidates.union(hits.select("query", "indexed")),
            masked_queries,
            indexed_items,
            k,
        ),
        "second-hits",
    )

    final_pairs = probe_index(_filter_essential_terms(query_terms, hits, k)).filter(
        _meets_score_threshold(_loose_upper_bound(num_words))
    )
    final_candidates = with_columns_once(
        final_pairs, reaches=_meets_score_threshold(_tight_upper_bound(num_words))
    ).filter("reaches")
    hits = lookup_join(
        _best(final_candidates, masked_queries, indexed_items, k),
        items.select("item", "item_id"),
        "item",
        "inner",
    )
    return hits.join(queries.select("query", "query_id"), "query").select(
        F.col("query_id").alias("query"),
        F.col("item_id").alias("item"),
        (-F.col("distance")).alias("score"),
        "position",
    )
