"""Write a stream to warehouse tables with exactly-once semantics.

Late rows must never be dropped, so there is no watermark to bound a state store. State is kept in the tables instead,
where it can be queried and where a micro-batch rewrites only the affected partitions.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.warehouse import Commit, Snapshot, Warehouse

BatchHandler = Callable[[Commit, DataFrame], None]


@dataclass(frozen=True)
class Flow:
    """An incremental job that maintains ``result`` from the ``columns`` of ``source``, received in ``arrival`` order."""

    source: str
    arrival: str
    columns: tuple[str, ...]
    update: BatchHandler
    result: Callable[[Snapshot], DataFrame]


def start_warehouse_stream(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``handler`` to each micro-batch, every ``interval`` or, if unset, until caught up.

    The checkpoint is stored in the warehouse under ``name``. Each batch ID is committed atomically with the batch's
    changes, so a micro-batch that Spark redelivers after a failure is skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        target = Warehouse(batch.sparkSession, warehouse.path)
        if batch_id > target.snapshot().last_batches.get(name, -1):
            with target.commit() as commit:
                handler(commit, batch)
                commit.last_batches[name] = batch_id

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.path}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def start_file_stream(
    input_dir: str,
    schema: StructType | str,
    warehouse: Warehouse,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`start_warehouse_stream` on Parquet files arriving in a directory, with one checkpoint per directory."""
    name = uuid.uuid5(
        uuid.NAMESPACE_URL, SharedPath(warehouse.spark, input_dir).uri
    ).hex
    return start_warehouse_stream(
        warehouse.spark.readStream.schema(schema).parquet(input_dir),
        name,
        warehouse,
        handler,
        interval,
    )
