"""Zstandard compression of individual column values."""

import pandas as pd
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


@F.pandas_udf(BinaryType())
def zstd_compress(content: pd.Series, level: pd.Series) -> pd.Series:
    """Compress each value into a separate Zstandard frame."""
    compressors = {
        zstd_level: zstandard.ZstdCompressor(level=int(zstd_level))
        for zstd_level in level.unique()
    }
    return pd.Series(
        [
            compressors[zstd_level].compress(value)
            for value, zstd_level in zip(content, level)
        ],
        dtype=object,
    )


@F.pandas_udf(BinaryType())
def zstd_decompress(frame: pd.Series, limit: pd.Series) -> pd.Series:
    """Decompress each frame, returning null if it is corrupt or expands to more than ``limit`` bytes.

    Reads at most ``limit + 1`` bytes regardless of the declared size, so a decompression bomb can't exhaust memory.
    """
    decompressor = zstandard.ZstdDecompressor()

    def decompress_frame(data: bytes, max_bytes: int) -> bytes | None:
        try:
            with decompressor.stream_reader(data) as reader:
                content = reader.read(max_bytes + 1)
        except zstandard.ZstdError:
            return None
        return content if len(content) <= max_bytes else None

    return pd.Series(
        [
            decompress_frame(data, int(max_bytes))
            for data, max_bytes in zip(frame, limit)
        ],
        dtype=object,
    )
