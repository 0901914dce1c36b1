"""Table-level counts and checksums."""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tillhouse.functions.numbers import total, as_long
from tillhouse.plans.scratch import staging_folder
from tillhouse.sources.filesystem import SharedPath, resolve_arrow_filesystem


def fingerprint(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate over all columns of ``df``.

    Spark's hash skips nulls, so null flags are hashed too and nested values are serialized as JSON; otherwise rows with
    the same value in different positions could collide. Hashes are summed, not XORed, so duplicates don't cancel out.
    """
    hash_cols = []
    for field in df.schema:
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_cols += [
            F.isnull(field.name),
            F.to_json(field.name) if is_nested else F.col(field.name),
        ]
    return F.struct(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*hash_cols).cast("decimal(38,0)")).alias("hashes"),
    )


def count_distinct_ids(df: DataFrame, id_col: str) -> int:
    """Return the exact distinct count of an integer column.

    Each range of 64 consecutive IDs is packed into one bitmap, so sequential IDs need very little shuffling.
    """
    bit_mask = F.call_function(
        "shiftleft", as_long(1), F.pmod(id_col, F.lit(64)).cast("int")
    )
    bitmaps = df.groupBy(F.shiftright(id_col, 6)).agg(F.bit_or(bit_mask).alias("bits"))
    return bitmaps.agg(total(F.bit_count("bits"))).first()[0]


def xor_of_digests(text: Column) -> Column:
    """Return a portable checksum aggregate: the XOR of the first eight bytes of each value's SHA-256.

    The result is 16 hexadecimal digits, all zero for empty input. Pairs of duplicate values cancel out.
    """
    digest = F.conv(F.left(F.sha2(text, 256), F.lit(16)), 16, -10).cast("long")
    return F.format_string("%016x", F.zeroifnull(F.bit_xor(digest)))


def ordered_sha256(df: DataFrame, order_by: Sequence[str], text: Column) -> str:
    """Return the SHA-256 of ``text`` concatenated in ``order_by`` order, matching ``sha256sum`` on the same content.

    SHA-256 is inherently sequential. Rows are sorted and written in parallel, then a single task hashes the files batch
    by batch. If row order doesn't need verifying, use :func:`xor_of_digests`, which is fully parallel.
    """
    spark = df.sparkSession
    with staging_folder(spark, "checksum") as temp_dir:
        df.orderBy(*order_by).select(text.cast("binary").alias("text")).write.parquet(
            f"{temp_dir}/lines"
        )
        # Sort by length first: the partition number in a file name can exceed its zero padding.
        filenames = sorted(
            SharedPath(spark, f"{temp_dir}/lines").names(".parquet"),
            key=lambda name: (len(name), name),
        )

        def hash_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (filesystem, base_path), hasher = (
                resolve_arrow_filesystem(temp_dir),
                hashlib.sha256(),
            )
            for filename in filenames:
                with pq.ParquetFile(
                    f"{base_path}/lines/{filename}", filesystem=filesystem
                ) as file:
                    for batch in file.iter_batches():
                        hasher.update(b"".join(batch["text"].to_pylist()))
            yield pa.record_batch({"digest": [hasher.hexdigest()]})

        return (
            spark.range(1, numPartitions=1)
            .mapInArrow(hash_files, "digest string")
            .first()["digest"]
        )
