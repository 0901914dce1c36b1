"""XML reader that extracts records by row tag and rescues fields that don't match the declared schema.

Spark's XML source drops unknown fields and returns the leading rows of a truncated file. This reader accepts a file
only if the whole document is well-formed, and preserves unknown and unparseable fields.
"""

from collections.abc import Mapping
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import spread
from tillhouse.sources.csv_files import CellParser


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _parse_document(
    content: str | bytes, row_tag: str
) -> tuple[dict | None, list | None]:
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, ValueError):
        return None, None
    rows = [
        {f"_{_strip_namespace(name)}": value for name, value in row.items()}
        | {
            _strip_namespace(child.tag): "".join(child.itertext()).strip()
            for child in row
        }
        for row in root.iter()
        if _strip_namespace(row.tag) == row_tag
    ]
    return root.attrib, rows


def read_xml(files: DataFrame, row_tag: str) -> DataFrame:
    """Replace each file's ``content`` with ``root`` (the root's attributes) and ``rows``; both are null if malformed.

    ``rows`` has one string map per ``row_tag`` element, containing its attributes (prefixed with an underscore) and
    the full trimmed text of each child. Namespaces are ignored, and if a name repeats, the last value is kept.
    """

    @F.pandas_udf("root map<string,string>, rows array<map<string,string>>")
    def parse(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_parse_document(content, row_tag) for content in contents],
            columns=["root", "rows"],
        )

    parsed = with_columns_once(spread(files), _document=parse("content"))
    return parsed.select("*", "_document.*").drop("content", "_document")


def rescued_fields(row: Column, schema: Mapping[str, CellParser]) -> Column:
    """Return the fields that aren't in ``schema`` or fail to parse as sorted ``name=text`` entries, or null if none."""
    valid = F.array_compact(
        F.array(
            *(
                F.when(parse(row[name]).isNotNull(), name)
                for name, parse in schema.items()
            )
        )
    )
    rescued = F.array_except(F.map_keys(row), valid)
    entries = F.transform(rescued, lambda name: F.concat_ws("=", name, row[name]))
    return F.when(F.size(rescued) > 0, F.sort_array(entries))
