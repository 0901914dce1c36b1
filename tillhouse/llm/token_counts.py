"""Count the tokens of each document in flat token files that have no index.

Each file contains only fixed-width token ids, with an end-of-document id after each document. Files are split into
blocks, and tasks scan their blocks for that id. A document may span many blocks, so a prefix scan over per-block
summaries computes how many documents end before each block, and where the last of them ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import list_array
from tillhouse.plans.scratch import materialize
from tillhouse.sources.filesystem import resolve_arrow_filesystem

_BLOCKS_PER_TASK = 32
_BLOCKS_PER_SECTION = 1024


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``length`` in bytes of the matching files under a directory, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block, repartitioned evenly regardless of skew in file sizes."""
    size_error = F.raise_error(
        F.format_string(
            f"%s doesn't hold a whole number of {token_bytes}-byte tokens", "path"
        )
    )
    n_tokens = F.when(
        F.col("length") % token_bytes == 0, F.expr(f"length div {token_bytes}")
    ).otherwise(size_error)
    non_empty_files = (
        files.select("path", "length").dropna().filter("length > 0").distinct()
    )
    file_sizes = non_empty_files.select("path", n_tokens.alias("tokens"))
    blocks = file_sizes.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, (tokens - 1) div {block_tokens})"))
    )
    return blocks.repartition(
        blocks.count() // _BLOCKS_PER_TASK
        + files.sparkSession.sparkContext.defaultParallelism
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Find the document end positions in each block. An unterminated document ends at the end of its file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n_tokens, block in zip(*batch.to_pydict().values()):
                fs, fs_path = resolve_arrow_filesystem(path)
                start = block * block_tokens
                stop = min((block + 1) * block_tokens, n_tokens)
                with fs.open_input_file(fs_path) as file:
                    data = file.read_at(
                        (stop - start) * dtype.itemsize, start * dtype.itemsize
                    )
                token_ids = np.frombuffer(data, dtype, stop - start)
                ends = start + np.flatnonzero(token_ids == separator)
                if stop == n_tokens and token_ids[-1] != separator:
                    ends = np.append(ends, n_tokens)
                yield pa.record_batch(
                    {
                        "path": [path],
                        "tokens": [n_tokens],
                        "block": [block],
                        "ends": list_array([len(ends)], ends),
                    }
                )

    doc_ends = blocks.mapInArrow(
        scan_blocks, "path string, tokens long, block long, ends array<long>"
    ).filter(F.size("ends") > 0)
    return doc_ends.withColumns(
        {"documents": F.size("ends"), "last_end": F.array_max("ends")}
    )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute how many documents end before each block, and where the last of them ends.

    The scan runs within sections of a file and then over the section totals, so no task processes a whole file.
    """

    def aggregate_preceding(
        df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        doc_count = F.zeroifnull(F.sum("documents").over(preceding)).alias(
            f"documents_before_{order_col}"
        )
        return df.select(
            *keys,
            order_col,
            doc_count,
            F.max("last_end").over(preceding).alias(f"end_before_{order_col}"),
        )

    summaries = blocks.withColumn("section", F.expr(f"block div {_BLOCKS_PER_SECTION}"))
    totals = F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    sections = aggregate_preceding(
        summaries.groupBy("path", "section").agg(*totals), ["path"], "section"
    )
    return (
        aggregate_preceding(summaries, ["path", "section"], "block")
        .join(sections, ["path", "section"])
        .select(
            "path",
            "block",
            (F.col("documents_before_section") + F.col("documents_before_block")).alias(
                "documents_before"
            ),
            F.coalesce("end_before_block", "end_before_section", F.lit(-1)).alias(
                "end_before"
            ),
        )
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Count the tokens per document in ``files`` (path, length), whose token ids have the NumPy type ``dtype``.

    The result has ``path``, ``document`` (zero-based index in the file), ``start`` (the position of its first token),
    ``n_tokens`` (excluding the separator) and ``terminated``, which is false for tokens after a file's last separator.

    Two consecutive separators delimit an empty document, and a document may span any number of blocks. Empty files and
    rows with a null path or length are skipped, a file listed twice is read once, and other columns are ignored. A file
    that ends mid-token, or is shorter than its listed length, fails the job.
    """
    token_dtype = np.dtype(dtype)
    doc_ends = _find_document_ends(
        _split_into_blocks(files, token_dtype.itemsize, block_tokens),
        separator,
        token_dtype,
        block_tokens,
    )
    blocks = materialize(doc_ends, "document-ends")
    ends = blocks.join(_prefix_scan(blocks), ["path", "block"]).select(
        "*", F.posexplode("ends").alias("place", "end")
    )
    start = F.coalesce(F.get("ends", F.col("place") - 1), "end_before") + 1
    return ends.select(
        "path",
        (F.col("documents_before") + F.col("place")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("tokens")).alias("terminated"),
    )
