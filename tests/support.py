"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.tables import SCHEMAS

NOON = datetime(2026, 11, 30, 12)
# Defaults for columns that are never null, so tests only need to specify the relevant columns.
DEFAULTS = {
    "scans": dict(
        store_id="S1",
        lane=1,
        basket_id=1,
        scanned_at=NOON,
        loaded_at=NOON,
        qty=1,
        voided=False,
    ),
    "products": dict(name="thing", price_cents=100, listed_on=date(2025, 1, 1)),
    "stores": dict(name="shop"),
    "lane_events": dict(store_id="S1", lane=1, read_at=NOON),
    "price_files": dict(
        store_id="S1",
        file_version=1,
        sku="A",
        price_cents=100,
        sent_at=NOON,
        loaded_at=NOON,
    ),
    "price_feed": dict(
        feed_batch=1,
        layer="chain",
        sku="A",
        price_cents=100,
        effective_date=date(2026, 10, 1),
    ),
    "shelf_days": dict(
        store_id="S1", sku="A", sale_date=NOON.date(), units=1, on_promo=False
    ),
    "drop_files": dict(sent_at=NOON, loaded_at=NOON, content=""),
    "web_orders": dict(store_id="S1", placed_local=NOON),
    "shopper_texts": dict(kind="review", written_at=NOON),
}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named source table as an Arrow table. An int64 ID in the first column defaults to the row number."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    has_numeric_id = pa.types.is_int64(schema.types[0])
    rows_with_defaults = [
        ({schema.names[0]: row_number} if has_numeric_id else {})
        | DEFAULTS.get(name, {})
        | row
        for row_number, row in enumerate(rows, 1)
    ]
    assert all(set(row) <= set(schema.names) for row in rows_with_defaults)
    return pa.Table.from_pylist(rows_with_defaults, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), SCHEMAS[name])


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table to the data directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_raw_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _sort_key(row: tuple) -> tuple:
    null_safe_keys = [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
    ]
    return tuple(
        (not_null, round(value, 6) if isinstance(value, float) else value)
        for not_null, value in null_safe_keys
    )


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    arrow_table = arrow_table.select(columns) if columns else arrow_table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    actual_rows = collect_tuples(result)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_approx_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ; found and expected: {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match a DuckDB reference query over the same tables."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        result.schema.simpleString() == expected_schema
    ), f"{result.schema.simpleString()} is not {expected_schema}"
    assert_rows_equal(result, collect_tuples(expected))


class PhysicalPlanRecorder:
    """Record all physical plans executed after construction, including intermediate writes and micro-batches."""

    def __init__(self, spark: SparkSession):
        self._events = spark._jsc.sc().listenerBus()
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._first = self._latest() + 1

    def _latest(self) -> int:
        self._events.waitUntilEmpty()
        latest = self._store.executionsList().lastOption()
        return latest.get().executionId() if latest.isDefined() else -1

    def steps(self, pattern: str) -> set[str]:
        """Return the names of the plan nodes that match the pattern."""
        executions = (
            self._store.execution(execution_id)
            for execution_id in range(self._first, self._latest() + 1)
        )
        plans = "\n".join(
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        )
        return {
            node
            for node in re.findall(r"^\(\d+\) (\w+)", plans, re.MULTILINE)
            if re.search(pattern, node)
        }

    def most_joined_rows(self) -> int:
        """Return the maximum output row count of any single join."""
        max_rows = 0
        for execution_id in range(self._first, self._latest() + 1):
            dot_graph = self._store.planGraph(execution_id).makeDotFile(
                self._store.executionMetrics(execution_id)
            )
            counts = re.findall(
                r"Join</b>[^\n]*?number of output rows: ([\d,]+)", dot_graph
            )
            max_rows = max(
                [max_rows, *(int(count.replace(",", "")) for count in counts)]
            )
        assert max_rows, "no join was measured"
        return max_rows

    def shuffled_rows(self) -> int:
        """Return the total number of shuffle records written."""
        records_written = 0
        for execution_id in range(self._first, self._latest() + 1):
            dot_graph = self._store.planGraph(execution_id).makeDotFile(
                self._store.executionMetrics(execution_id)
            )
            counts = re.findall(r"shuffle records written: ([\d,]+)", dot_graph)
            records_written += sum(int(count.replace(",", "")) for count in counts)
        assert records_written, "no shuffle was measured"
        return records_written

    def sorting_tasks(self) -> list[int]:
        """Return the number of sort fallback tasks for each object hash aggregate, such as collect_list."""
        task_counts = []
        for execution_id in range(self._first, self._latest() + 1):
            dot_graph = self._store.planGraph(execution_id).makeDotFile(
                self._store.executionMetrics(execution_id)
            )
            task_counts += re.findall(
                r"number of sort fallback tasks: ([\d,]+)", dot_graph
            )
        return [int(count.replace(",", "")) for count in task_counts]

    def python_steps(self) -> set[str]:
        return self.steps("Python|Pandas|Arrow")

    def unscalable_steps(self) -> set[str]:
        """Return the plan nodes for Cartesian products, nested loop joins and row-at-a-time Python UDFs."""
        return self.steps("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")
