"""Split long documents into chunks for search and audit the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.containment import find_candidate_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.scratch import materialize

_WHITESPACE_CHARS = r" \t\n\r"


def _normalize_whitespace(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(text, rf"[{_WHITESPACE_CHARS}]{{2,}}|[\t\n\r]", " "))


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _split_into_chunks(text: str) -> Column:
    """Split a text column into chunks of up to ``chunk_size`` words, preserving the whitespace after each word."""
    chunk_pattern = F.concat(
        F.lit(f"(?:[^{_WHITESPACE_CHARS}]++[{_WHITESPACE_CHARS}]*+){{1,"),
        "chunk_size",
        F.lit("}+"),
    )
    return F.regexp_extract_all(text, chunk_pattern, 0)


def chunk_documents(documents: DataFrame, chunk_sizes: Sequence[int]) -> DataFrame:
    """Split each document into consecutive, non-overlapping chunks for each chunk size (in words).

    ``splits_line`` flags chunks that end mid-line, where a clause may span two chunks.
    """
    chunk_size = F.col("chunk_size")
    raw_chunk = F.col("raw")
    ends_with_newline = F.rtrim(raw_chunk, F.lit(" \t\r")).endswith("\n")
    return (
        documents.select("doc_id", "text")
        .withColumn("chunk_size", F.explode(F.lit(list(chunk_sizes))))
        .transform(with_columns_once, chunks=_split_into_chunks("text"))
        .select("doc_id", chunk_size, F.size("chunks").alias("count"), "chunks")
        .select(
            "doc_id", chunk_size, "count", F.posexplode("chunks").alias("index", "raw")
        )
        .withColumns(
            {
                "chunk_no": F.col("index") + 1,
                "content": _normalize_whitespace(raw_chunk),
            }
        )
        .select(
            "doc_id",
            chunk_size,
            "chunk_no",
            "content",
            (_count_spaces(F.col("content")) + 1).alias("n_words"),
            ((F.col("chunk_no") < F.col("count")) & ~ends_with_newline).alias(
                "splits_line"
            ),
        )
    )


def audit_chunks(
    chunks: DataFrame, documents: DataFrame, chunk_sizes: Sequence[int]
) -> DataFrame:
    """Count empty chunks, split lines and documents that can't be reconstructed, for each chunk size."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_no", "content")))[
        "content"
    ]
    reconstructed = chunks.groupBy("doc_id", "chunk_size").agg(
        F.sha2(F.array_join(sorted_chunks, " "), 256).alias("rebuilt"),
        F.count("*").alias("chunks"),
        F.count_if(F.col("content") == "").alias("empty_chunks"),
        F.count_if("splits_line").alias("split_lines"),
    )
    originals = (
        documents.filter(F.col("text").rlike(f"[^{_WHITESPACE_CHARS}]"))
        .select("doc_id", F.sha2(_normalize_whitespace("text"), 256).alias("original"))
        .withColumn("chunk_size", F.explode(F.lit(list(chunk_sizes))))
    )
    return (
        originals.join(reconstructed, ["doc_id", "chunk_size"], "full")
        .fillna(0)
        .groupBy("chunk_size")
        .agg(
            F.count("*").alias("documents"),
            *(
                F.sum(name).alias(name)
                for name in ("chunks", "empty_chunks", "split_lines")
            ),
            F.count_if(~F.col("original").eqNullSafe(F.col("rebuilt"))).alias(
                "damaged_documents"
            ),
        )
    )


def audit_terms(
    documents: DataFrame, terms: DataFrame, chunk_sizes: Sequence[int]
) -> DataFrame:
    """Check whether each passage in ``terms`` (item_id, text) falls within a single chunk of each matching document.

    Matching is case-insensitive and normalizes whitespace. ``status`` is ``whole`` (reported with the first chunk
    containing the passage), ``split`` (with the start and end chunks of its first occurrence) or ``missing`` (not found
    in any document).
    """
    normalized_text = F.lower(_normalize_whitespace("text"))
    term = F.col("term")
    chunk_size = F.col("chunk_size")
    terms = (
        terms.select("item_id", normalized_text.alias("term"))
        .filter(term != "")
        .distinct()
        .withColumn("needle", F.md5(term))
    )
    texts = documents.select(
        F.col("doc_id").alias("text_id"), normalized_text.alias("text")
    )
    candidates = find_candidate_pairs(
        terms.select("needle", F.array(term).alias("literals")).distinct(), texts
    )
    candidates = lookup_join(
        candidates.withColumnRenamed("text_id", "doc_id"), terms, "needle", "inner"
    )
    exploded_sizes = F.explode(F.lit(list(chunk_sizes)))
    matching_chunk_no = F.array_position(
        F.transform(_split_into_chunks("plain"), lambda chunk: chunk.contains(term)),
        True,
    )

    def get_chunk_number(word_offset: Column) -> Column:
        return F.coalesce("whole_in", F.floor(word_offset / chunk_size) + 1).cast("int")

    matches = (
        with_columns_once(
            lookup_join(
                candidates, documents.select("doc_id", "text"), "doc_id", "inner"
            ),
            plain=normalized_text,
        )
        .filter(F.col("plain").contains(term))
        .withColumn(
            "words_before",
            _count_spaces(F.left("plain", F.position(term, "plain") - 1)),
        )
        .withColumn("chunk_size", exploded_sizes)
        .transform(with_columns_once, whole_in=F.nullifzero(matching_chunk_no))
        .select(
            chunk_size,
            "item_id",
            "doc_id",
            F.when(F.col("whole_in").isNotNull(), "whole")
            .otherwise("split")
            .alias("status"),
            get_chunk_number(F.col("words_before")).alias("first_chunk"),
            get_chunk_number(F.col("words_before") + _count_spaces(term)).alias(
                "last_chunk"
            ),
        )
    )
    matches = materialize(matches, "term-places")
    unmatched_ids = terms.select("item_id").subtract(
        matches.select("item_id").distinct()
    )
    missing_terms = unmatched_ids.withColumn("chunk_size", exploded_sizes).withColumn(
        "status", F.lit("missing")
    )
    return matches.unionByName(missing_terms, allowMissingColumns=True)


def summarize_term_audit(audit: DataFrame) -> DataFrame:
    """Count ``whole`` and ``split`` occurrences and ``missing`` terms for each chunk size."""
    counts = (
        F.count_if(F.col("status") == status).alias(status)
        for status in ("whole", "split", "missing")
    )
    return audit.groupBy("chunk_size").agg(*counts)
