"""Replay a stored table in arrival order to backfill an incremental job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sink import Flow, start_file_stream


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into up to ``num_batches`` equal-width ranges of ``arrival_col``, a non-null integer, date or timestamp.

    Each batch is a simple range filter on that column, so its scan skips the row groups of the other batches.
    """
    if num_batches < 1:
        raise ValueError("at least one wave is needed")
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival == max_arrival:
        return [df]
    batches, remaining = [], df
    for upper_bound in sorted(
        {
            min_arrival + (max_arrival - min_arrival) * i // num_batches
            for i in range(1, num_batches)
        }
    ):
        within_bound = F.col(arrival_col) <= F.lit(str(upper_bound)).cast(
            df.schema[arrival_col].dataType
        )
        batches.append(remaining.filter(within_bound))
        remaining = df.filter(~within_bound)
    return [*batches, remaining]


def replay(df: DataFrame, flow: Flow, num_batches: int, warehouse: Warehouse) -> None:
    """Write the rows to the warehouse's inbox in batches, running the stream to completion after each one."""
    input_dir = f"{warehouse.path}/inbox"
    for batch in split_by_arrival(df, flow.arrival, num_batches):
        projected = batch.select(*flow.columns)
        projected.write.mode("append").parquet(input_dir)
        start_file_stream(
            input_dir, projected.schema, warehouse, flow.update
        ).awaitTermination()
