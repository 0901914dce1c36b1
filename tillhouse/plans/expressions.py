"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines a projected expression at every reference in a filter, which repeats expensive work such
    as parsing. A single-row generator acts as an optimization barrier and prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
