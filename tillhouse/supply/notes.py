"""Parse and summarize suppliers' XML delivery notes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.text import to_decimal_half_even, to_integer
from tillhouse.sources.csv_files import as_text
from tillhouse.sources.landing import filter_files
from tillhouse.sources.xml_files import read_xml, rescued_fields

LINE_SCHEMA = {
    "_no": partial(to_integer, type_name="int"),
    "sku": as_text,
    "qty": partial(to_integer, type_name="int"),
    "unit_cost": partial(to_decimal_half_even, precision=8, scale=2),
}


def read_notes(files: DataFrame) -> DataFrame:
    """Parse the delivery notes in the landing folder into one row per file."""
    return read_xml(filter_files(files, "asn", ".xml").drop("store_id"), "line")


def filter_malformed_notes(notes: DataFrame) -> DataFrame:
    """Return the files that contain malformed XML, so they can be requested again."""
    return notes.filter(F.col("root").isNull()).drop("root", "rows")


def extract_note_lines(notes: DataFrame) -> DataFrame:
    """Return the typed lines of all notes. Unparseable values and unknown fields are kept in ``rescued``."""
    line = F.col("line")
    return (
        notes.select("path", "root", F.posexplode("rows").alias("index", "line"))
        .select(
            "path",
            (F.col("index") + 1).alias("position"),
            F.col("root")["id"].alias("delivery_id"),
            F.col("root")["supplier"].alias("supplier"),
            *(parse(line[name]).alias(name) for name, parse in LINE_SCHEMA.items()),
            rescued_fields(line, LINE_SCHEMA).alias("rescued"),
        )
        .withColumnRenamed("_no", "line_no")
    )


def compute_note_totals(lines: DataFrame) -> DataFrame:
    """Aggregate :func:`extract_note_lines` output by delivery and file. A priced line has both a quantity and a cost."""
    line_value = F.col("qty") * F.col("unit_cost")
    return lines.groupBy("delivery_id", "supplier", "path").agg(
        F.count("*").alias("lines"),
        F.count(line_value).alias("priced_lines"),
        total(line_value).cast("decimal(28,2)").alias("value"),
        F.count("rescued").alias("rescued_lines"),
    )
