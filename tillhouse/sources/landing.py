"""Access to the landing directory as a DataFrame of ``path`` and ``content``.

The file readers in this package take such a DataFrame, so their input can come from either the ``drop_files`` table
or :func:`read_folder`. Directories are read with Arrow on the executors, because Spark's own file sources silently
skip empty files, which audits need to detect.
"""

import os
import posixpath
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.partitions import spread
from tillhouse.plans.scratch import materialize
from tillhouse.sources.filesystem import SharedPath, resolve_arrow_filesystem

_BATCH_BYTES = 32 << 20
_BATCH_ENTRIES = 10_000
_FILE_SCHEMA = "path string, bytes bigint, modified_at timestamp_ntz"


def filter_files(files: DataFrame, folder: str, suffix: str = "") -> DataFrame:
    """Keep the files under ``folder`` whose names end in ``suffix``."""
    return files.where(
        F.col("path").startswith(f"{folder}/") & F.col("path").endswith(suffix)
    )


def listing(files: DataFrame) -> DataFrame:
    """Return ``path`` and ``bytes`` for each file, as :func:`list_folder` does for a file system directory."""
    return files.select("path", F.octet_length("content").cast("long").alias("bytes"))


def _get_entry_metadata(entry: fs.FileInfo, base: str) -> dict:
    modified_at = entry.mtime.replace(tzinfo=None) if entry.is_file else None
    path = entry.path[len(base) + 1 :]
    is_folder = entry.type == fs.FileType.Directory
    return {
        "path": path,
        "bytes": entry.size,
        "modified_at": modified_at,
        "is_folder": is_folder,
    }


def _iter_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's immediate children. Local listings are lazy; Arrow only returns remote listings in full."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder`` with their ``path`` (relative), ``bytes`` and ``modified_at`` (UTC).

    The tree is traversed breadth-first, with each level's directories distributed across tasks. The listing is
    materialized, so a retried task sees the same files even if more have arrived since. The result is empty if
    ``folder`` doesn't exist.
    """
    root = SharedPath(spark, folder)
    schema = StructType.fromDDL(f"{_FILE_SCHEMA}, is_folder boolean")
    if not root.exists():
        return spark.createDataFrame([], _FILE_SCHEMA)
    uri = root.uri
    arrow_schema = to_arrow_schema(schema)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_filesystem(uri)
        paths = (
            f"{base}/{path}".rstrip("/")
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        entries = (
            _get_entry_metadata(entry, base)
            for path in paths
            for entry in _iter_entries(filesystem, path)
        )
        while chunk := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while not folders.isEmpty():
        levels.append(
            materialize(
                spread(folders, "path").mapInArrow(list_entries, schema), "listing"
            )
        )
        folders = levels[-1].where("is_folder").select("path")
    return (
        reduce(DataFrame.union, levels)
        .where(F.col("bytes").isNotNull())
        .drop("is_folder")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``modified_at`` and binary ``content`` for all files under ``folder``."""
    uri = SharedPath(spark, folder).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_filesystem(uri)
        buffer, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(f"{base}/{entry['path']}") as file:
                buffer.append(entry | {"content": file.read()})
            buffered_bytes += len(buffer[-1]["content"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    entries = spread(list_folder(spark, folder).drop("bytes"), "path")
    return entries.mapInArrow(
        read_files, "path string, modified_at timestamp_ntz, content binary"
    )


def as_drop_files(files: DataFrame) -> DataFrame:
    """Convert the output of :func:`read_folder` to the schema of the ``drop_files`` table, which the file jobs read.

    The modification time is used for both ``sent_at`` and ``loaded_at``. ``store_id`` is extracted from paths that
    follow the export naming convention, and is null otherwise.
    """
    store_id = F.regexp_extract("path", r"\A(?:exports|corrections)/([^/_]+)_", 1)
    return files.select(
        "path",
        F.nullif(store_id, F.lit("")).alias("store_id"),
        F.col("modified_at").alias("sent_at"),
        F.col("modified_at").alias("loaded_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def restore_folder(files: DataFrame, folder: str) -> None:
    """Write each row as a file under ``folder``, which must not exist. Task retries are idempotent."""
    root = SharedPath(files.sparkSession, folder)
    if root.exists():
        raise FileExistsError(root.uri)
    uri = root.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_arrow_filesystem(uri)
        for batch in batches:
            for file in batch.to_pylist():
                target = posixpath.normpath(f"{base}/{file['path']}")
                if not target.startswith(f"{base}/"):
                    raise ValueError(f"{file['path']} points outside the folder")
                filesystem.create_dir(posixpath.dirname(target))
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(file["content"])
            yield batch.select(["path"])

    written = files.select("path", F.col("content").cast("binary")).mapInArrow(
        write_files, "path string"
    )
    written.write.format("noop").mode("append").save()
