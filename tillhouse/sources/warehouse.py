"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old data before the new data exists. Jobs therefore always write to a new
directory, then publish a small commit record that lists the current directories of every table. If a job fails midway,
the previous record stays current, and all earlier versions remain readable. A warehouse supports one writer at a time.

Updates rewrite whole directories (copy-on-write). History tables are partitioned, by day or into open and closed rows,
so that an update doesn't rewrite the rest of the history.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.schemas import conform_to_schema, empty_table
from tillhouse.plans.partitions import collect_partition_values
from tillhouse.plans.scratch import create_scratch_dir
from tillhouse.sources.filesystem import SharedPath

_PARTITION_COL = "_partition"

# Takes a partition value as a string and returns whether to include that partition.
PartitionPredicate = Callable[[str], bool]


class Snapshot:
    """The tables of a warehouse as of one version, and the last micro-batch that each stream had applied by then."""

    def __init__(self, spark: SparkSession, path: str, record: dict):
        self._spark = spark
        self._path = path
        self._tables: dict[str, dict] = record.get("tables", {})
        self.last_batches: dict[str, int] = record.get("last_batches", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def comment(self, name: str) -> str | None:
        return self._tables[name]["comment"]

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        partitions: PartitionPredicate | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. A table that doesn't exist yet reads as empty if ``schema`` is given."""
        if name not in self and schema is not None:
            return empty_table(self._spark, schema)
        return self._scan(name, self._folders(name, partitions))

    def _folders(self, name: str, partitions: PartitionPredicate | None) -> list[str]:
        folders = self._tables[name]["folders"]
        return [
            folder
            for folder in folders
            if partitions is None or partitions(folder.partition("=")[2])
        ]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self.schema(name))
        paths = [f"{self._path}/{name}/{folder}" for folder in folders]
        return self._spark.read.schema(self.schema(name)).parquet(*paths)


class Commit(Snapshot):
    """An open transaction. It reads its own writes; other readers see them once the commit is published.

    The write methods return a scan of the written rows, so that downstream steps don't recompute them.
    """

    def create(
        self,
        name: str,
        schema: StructType | str,
        comment: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create a table if it doesn't exist. ``partition_by`` is a low-cardinality SQL expression, such as a date."""
        nullable_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        table = {
            "schema": nullable_schema.jsonValue(),
            "comment": comment,
            "partition_by": partition_by,
            "folders": [],
        }
        self._tables.setdefault(name, table)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, cast to the table's types. The table's schema never changes."""
        folders = self._write(name, df)
        self._tables[name]["folders"] += folders
        return self._scan(name, folders)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, preserving the comments on the table and on retained columns."""
        metadata = (
            {field.name: field.metadata for field in self.schema(name)}
            if name in self
            else {}
        )
        fields = [
            StructField(
                f.name, f.dataType, metadata=metadata.get(f.name, {}) | f.metadata
            )
            for f in df.schema
        ]
        previous_table = self._tables.pop(name, {})
        self.create(
            name,
            StructType(fields),
            previous_table.get("comment"),
            previous_table.get("partition_by"),
        )
        return self.append(name, df)

    def take(
        self, name: str, partitions: PartitionPredicate | None = None
    ) -> DataFrame:
        """Truncate a table or selected partitions, and return the removed rows."""
        return self._detach(name, self._folders(name, partitions))

    def delete(self, name: str, keys: DataFrame, nulls_match: bool = True) -> None:
        """Delete the rows that match ``keys`` on all of its columns. Only directories with a match are rewritten."""
        if not self._tables[name]["folders"]:
            return
        keys = keys.distinct()
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", f"/{name}/", -1), "/part-", 1
        )
        existing = self.read(name).select(*keys.columns, folder.alias("_folder"))
        if affected := sorted(
            collect_partition_values(
                lookup_join(existing, keys, keys.columns, "left_semi", nulls_match),
                "_folder",
            )
        ):
            self.append(
                name,
                lookup_join(
                    self._detach(name, affected),
                    keys,
                    keys.columns,
                    "left_anti",
                    nulls_match,
                ),
            )

    def replace(
        self, name: str, df: DataFrame, keys: Sequence[str], nulls_match: bool = True
    ) -> DataFrame:
        """Delete the existing rows that match ``df`` on ``keys``, then insert ``df``.

        With the table's primary key this is an upsert; with a coarser key it replaces whole groups. If ``nulls_match``
        is false, rows with a null key are never replaced and are duplicated on every rerun.
        """
        folders = self._write(name, df)
        written = self._scan(name, folders)
        self.delete(name, written.select(*keys), nulls_match)
        self._tables[name]["folders"] += folders
        return written

    def merge(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert new and changed rows by ``keys``, skipping unchanged rows."""
        self.create(name, df.schema)
        changed = lookup_join(
            df, self.read(name), df.columns, "left_anti", nulls_match=True
        )
        return self.replace(name, changed, keys)

    def record(self) -> str:
        """Serialize the commit record to JSON."""
        return json.dumps({"last_batches": self.last_batches, "tables": self._tables})

    def _write(self, name: str, df: DataFrame) -> list[str]:
        """Write rows to a new directory under the table, and return that directory or its partition directories."""
        self.create(name, df.schema)
        write_id = uuid.uuid4().hex
        partition_by = self._tables[name]["partition_by"]
        df = conform_to_schema(df, self.schema(name))
        location = f"{self._path}/{name}/{write_id}"
        if partition_by is None:
            df.write.parquet(location)
            return [write_id]
        # Sanitize the partition value so that it is identical in directory listings and in file URLs.
        value = F.regexp_replace(F.expr(partition_by).cast("string"), r"[^\w-]", "_")
        df.withColumn(_PARTITION_COL, value).hint(
            "rebalance", _PARTITION_COL
        ).write.partitionBy(_PARTITION_COL).parquet(location)
        entries = SharedPath(self._spark, location).names()
        return [
            f"{write_id}/{entry}"
            for entry in entries
            if entry.startswith(f"{_PARTITION_COL}=")
        ]

    def _detach(self, name: str, folders: Sequence[str]) -> DataFrame:
        for folder in folders:
            self._tables[name]["folders"].remove(folder)
        return self._scan(name, folders)


class Warehouse:
    """A directory of tables with numbered versions; version 0 is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def version(self) -> int:
        """The latest version. Versions are contiguous, so exponential search finds it quickly in a long history."""
        upper = 1
        while self._record_path(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._record_path(n).exists(),
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables as of ``version``, which defaults to the latest."""
        return Snapshot(
            self.spark,
            self.path,
            self._record(self.version if version is None else version),
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version of a table. Later commits don't affect the returned DataFrame."""
        return self.snapshot().read(name, schema)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and publish its changes as the next version, unless the block raises."""
        version = self.version
        commit = Commit(self.spark, self.path, self._record(version))
        yield commit
        self._record_path(version + 1).publish_text(commit.record())

    def _record(self, version: int) -> dict:
        return json.loads(self._record_path(version).read_text()) if version else {}

    def _record_path(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{version:010d}.json")


def open_warehouse(spark: SparkSession, path: str | None = None) -> Warehouse:
    """Open the warehouse at ``path``. Without a path, create a temporary one that is deleted on application exit."""
    return Warehouse(spark, path or create_scratch_dir(spark, "warehouse"))
