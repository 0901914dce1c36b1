"""Reports over a directory of corpus tables. Each applies one operator to a full table and summarizes the output.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding).
"""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BytePairTokenizer, encode_and_decode
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import fit_language_model, identify_language
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.pii import pseudonymize
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.substrings import remove_repeated_passages
from tillhouse.llm.urls import ALLOW, BLOCK, Rule, filter_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SECRET_SETTING = "spark.tillhouse.surrogates.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the lowercasing BPE tokenizer with end-of-word markers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return BytePairTokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The fallback is public, so it must not be used for released corpora."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logging.getLogger(__name__).warning(
            "%s is not set: surrogates are drawn with a public key", SECRET_SETTING
        )
    return secret or "trial"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and holding out the rest for testing."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    return identify_language(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the list of matched items."""
    overlap_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    n_items = F.size("items").cast("long")
    digest = F.sha2(F.array_join("items", ","), 256)
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, either by rule or by its URL's similarity to rule-matched URLs."""
    classified_df = filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "ratio", "allow_probability"
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenized_df = encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), word_tokenizer(tokenizer_dir)
    )
    return tokenized_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign documents to size-balanced shards, clustered by length, mean line length and bytes per character."""
    text = F.coalesce("text", F.lit(""))
    size = F.col("size")
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        (F.length(text) + 1).alias("characters"),
        (F.regexp_count(text, F.lit("\n")) + 1).alias("lines"),
    )
    dimensions = [F.log(size), F.log(size / F.col("lines")), size / F.col("characters")]
    return assign_shards(metadata, dimensions, shards=shards, group="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII mentions replaced."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, surrogate_secret(spark)).select(
        "doc_id", "text", "n_replaced", "kinds"
    )
