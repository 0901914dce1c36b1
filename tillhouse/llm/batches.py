"""Helpers for running vectorized code on size-bounded Arrow batches and broadcasting models to executors."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, which bounds a slice's row count even when all its strings are empty.
_ROW_BYTES = 64


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices with a total cost of at most ``budget``. An oversized item gets its own slice."""
    prefix_sums = np.concatenate([[0], np.cumsum(costs)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slices(
    batches: Iterator[pa.RecordBatch], column: str | int, budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that a string or list column holds about ``budget`` bytes or elements."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for row_slice in slice_by_budget(
            lengths.fill_null(0).to_numpy() + _ROW_BYTES, budget
        ):
            yield batch[row_slice]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode strings as UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values in the sorted keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to ``input_col`` and return the ``keep`` columns plus the new columns defined by ``schema``.

    ``func`` receives a slice of the column and returns one array per field, with one value per row. A new column
    replaces any ``keep`` column of the same name.
    """
    new_fields = StructType.fromDDL(schema)
    passthrough_cols = [
        F.col(f"`{name}`") for name in keep if name.lower() not in new_fields.names
    ]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *new_fields])
    arrow_types = to_arrow_schema(new_fields).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(batch.column(0)), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *arrays], names=output_schema.names
            )

    input_df = df.select(input_col, *passthrough_cols).toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + 1))
    )
    return input_df.mapInArrow(process_batches, output_schema)


class _PickleByValue:
    """Wrapper that serializes a value and its class definition with cloudpickle, and unpickles to the value itself."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an already size-checked model. Each worker deserializes it once, without needing this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
