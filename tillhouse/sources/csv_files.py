"""CSV reader that resolves columns by name from each file's header.

Spark's CSV source applies one schema by position to all files and doesn't expose record numbers. Column order varies
between store exports, and rejected records must be traceable to their source, hence this reader. It uses only
built-in expressions, and processes blocks of lines so that a large file can be split across tasks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import find_all
from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import spread

CellParser = Callable[[Column], Column]
BLOCK_LINES = 5000


def as_text(cell: Column) -> Column:
    """Return the cell unchanged. This is the parser for free-text columns."""
    return cell


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line on commas. A double-quoted cell may contain commas and escaped (doubled) quotes."""
    quoted_cells = find_all(
        F.concat(F.lit(","), line), r',((?:"(?:[^"]++|"")*+"?)?[^,]*)', 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split each file into blocks, each with the header line (``_heading``) and first record number (``_first``)."""
    lines = F.array_remove(F.split(F.col("content").cast("string"), r"\r?\n"), "")
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("_lines") - 1, F.lit(1)), F.lit(BLOCK_LINES)
    )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("_first"),
            F.slice("_lines", start + 1, BLOCK_LINES).alias("_block"),
        )

    split = with_columns_once(files.select("path", "content"), _lines=lines)
    return split.select(
        "path",
        F.get("_lines", 0).alias("_heading"),
        F.inline(F.transform(block_starts, build_block)),
    )


def read_csv(files: DataFrame, schema: Mapping[str, CellParser]) -> DataFrame:
    """Parse CSV files into one row per record. Each file has a header followed by one record per non-empty line.

    ``schema`` maps each column to read to a parser that returns null for an invalid cell. Other columns are dropped;
    missing columns and empty cells are null. Besides the typed columns, the output has ``path``, ``line_no`` (the
    1-based record number), ``cells``, ``complete`` (whether the cell count matches the header) and ``misfits`` (the
    names of the columns that failed to parse).
    """
    blocks = with_columns_once(
        spread(_split_into_blocks(files), "path", "_first"),
        _header=split_cells(F.col("_heading")),
    )
    records = blocks.select(
        "path",
        "_first",
        F.size("_header").alias("_width"),
        *(
            F.array_position("_header", name).cast("int").alias(f"_place_{name}")
            for name in schema
        ),
        F.transform("_block", split_cells).alias("_records"),
    ).select("*", F.posexplode("_records").alias("_index", "cells"))

    cells = {
        name: F.nullif(F.get("cells", F.col(f"_place_{name}") - 1), F.lit(""))
        for name in schema
    }
    invalid_columns = [
        F.when(cells[name].isNotNull() & F.col(name).isNull(), name) for name in schema
    ]
    return with_columns_once(
        records, **{name: parse(cells[name]) for name, parse in schema.items()}
    ).select(
        "path",
        (F.col("_first") + F.col("_index")).alias("line_no"),
        *schema,
        "cells",
        (F.size("cells") == F.col("_width")).alias("complete"),
        F.array_compact(F.array(*invalid_columns)).alias("misfits"),
    )
