"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. Its result is materialized as Parquet and read back, so losing an
executor requires recomputing at most part of one stage.

All stages but the last return the ``documents`` schema; any extra column is dropped, regardless of its name. Nulls in
``lang``, ``source`` and ``n_chars`` pass through, texts are never truncated, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_and_decode
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.language import fit_language_model, identify_language
from tillhouse.llm.pii import pseudonymize
from tillhouse.llm.queries import read_corpus_table, surrogate_secret, word_tokenizer
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.plans.scratch import run_materialized_stages
from tillhouse.session import get_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. Unlabelled documents are classified like any other, and
    duplicate rows are kept or dropped together. If no document is labelled, the result is empty.
    """
    return (
        identify_language(docs, fit_language_model(docs), keep=COLUMNS)
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash (4-word shingles, Hamming distance <= 4), keeping the lowest id in each cluster.

    Null and blank texts form one cluster. Duplicate rows are reduced to one, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are in passages that match the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Each row is evaluated on its own text, even
    if it is a duplicate or its id is null or not unique.
    """
    return decontaminate(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates and rows with a null id or a null or empty text.
    """
    pseudonymized_df = pseudonymize(docs.select(*COLUMNS), surrogate_secret(spark))
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, lang, source, n_tokens, the token ids, and the SHA-256 digest of the decoded text.

    All rows are kept, including duplicates and rows with a null id. A null or empty text has no tokens.
    """
    passthrough_cols = ["doc_id", "lang", "source"]
    return encode_and_decode(docs, word_tokenizer(), passthrough_cols).select(
        *passthrough_cols,
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256")
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_surrogates", replace_personal_data),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's materialized output."""
    stages = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in PIPELINE_STAGES
    ]
    return run_materialized_stages(
        read_corpus_table(spark, sf_dir, "documents"), stages
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymize and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(get_session("corpus_pipeline"), options.data_dir).write.parquet(options.output)
