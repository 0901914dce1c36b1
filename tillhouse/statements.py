"""Ad-hoc SQL over the retail chain's tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.named import register_functions
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.tables import SCHEMAS, read_table


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each known raw table in ``data_dir`` as a temporary view with the same name."""
    for entry in SharedPath(spark, data_dir).names(".parquet"):
        if (name := entry.removesuffix(".parquet")) in SCHEMAS:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_statement(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement that may use the raw tables, the registered retail functions and ``:name`` parameters.

    Parameters are bound as values, never interpolated into the SQL. An unbound parameter raises an error.
    """
    register_tables(spark, data_dir)
    register_functions(spark)
    return spark.sql(statement, args=dict(parameters or {}))
