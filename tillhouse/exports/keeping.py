"""Audit exports for completeness and archive the raw files in compressed form."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.compression import zstd_compress, zstd_decompress
from tillhouse.plans.partitions import spread
from tillhouse.sources.landing import filter_files
from tillhouse.sources.warehouse import Warehouse

ARCHIVE_TABLE = "export_archive"


def audit_export_files(
    listing: DataFrame, stores: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Classify each store's daily export as ok, empty or missing, given a file listing (``path``, ``bytes``)."""
    if last_day < first_day:
        raise ValueError("the date range ends before it starts")
    expected_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    expected_path = F.format_string(
        "exports/%s_%s.csv", "store_id", F.col("export_date").cast("string")
    )
    size = F.col("bytes")
    return (
        stores.select("store_id", expected_dates.alias("export_date"))
        .withColumn("path", expected_path)
        .join(listing, "path", "left")
        .select(
            "store_id",
            "export_date",
            F.when(size.isNull(), "missing")
            .when(size == 0, "empty")
            .otherwise("ok")
            .alias("status"),
            F.zeroifnull(size).alias("bytes"),
        )
    )


def archive_exports(
    warehouse: Warehouse, files: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Compress each raw export separately at each level, store it with its size and checksum, and return the archive."""
    content = F.col("content").cast("binary")
    files_with_metadata = spread(
        filter_files(files, "exports").select("path", "content")
    ).select(
        "path",
        content.alias("content"),
        F.length(content).cast("long").alias("raw_bytes"),
        F.length(F.col("content").cast("string")).cast("long").alias("raw_chars"),
        F.sha2(content, 256).alias("sha256"),
    )
    compressed_files = files_with_metadata.withColumn(
        "level", F.explode(F.lit(list(levels)))
    ).withColumn("frame", zstd_compress("content", "level"))
    with warehouse.commit() as commit:
        commit.replace(
            ARCHIVE_TABLE, compressed_files.drop("content"), ["path", "level"]
        )
    return warehouse.read(ARCHIVE_TABLE)


def verify_archive(archive: DataFrame, max_output_bytes: int) -> DataFrame:
    """Decompress every archived export, raising an error on a checksum mismatch.

    ``guard_refused`` indicates whether a reader limited to ``max_output_bytes`` of output would reject the export.
    """
    restored_sha256 = F.sha2(zstd_decompress("frame", "raw_bytes"), 256)
    checksum_error = F.raise_error(
        F.concat(F.lit("the archive doesn't restore "), "path")
    )
    return archive.select(
        "path",
        "level",
        "raw_bytes",
        "raw_chars",
        F.length("frame").cast("long").alias("compressed_bytes"),
        F.when(restored_sha256 == F.col("sha256"), restored_sha256)
        .otherwise(checksum_error)
        .alias("restored_sha256"),
        zstd_decompress("frame", F.lit(max_output_bytes))
        .isNull()
        .alias("guard_refused"),
    )


def compute_compression_ratios(archive: DataFrame) -> DataFrame:
    """Aggregate archive sizes per compression level; ``ratio`` is raw bytes divided by compressed bytes."""
    raw_bytes = F.sum("raw_bytes")
    compressed_bytes = F.sum(F.length("frame"))
    return archive.groupBy("level").agg(
        F.count("*").alias("files"),
        raw_bytes.alias("raw_bytes"),
        compressed_bytes.alias("compressed_bytes"),
        (raw_bytes / compressed_bytes).alias("ratio"),
    )
