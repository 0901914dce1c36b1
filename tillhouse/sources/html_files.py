"""HTML reader that extracts table rows and the text outside tables."""

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import spread

# Matches a comment or a tag, capturing the tag name. A quoted attribute value may contain ">".
_TAG_PATTERN = re.compile(
    r"""<!--.*?-->|<(?!>)(/?[\w-]*+)(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>""", re.DOTALL
)


def _to_plain_text(fragments: list[str]) -> str:
    return " ".join(html.unescape(" ".join(fragments)).split())


def _parse_page(markup: str) -> tuple[list[list[str]], str]:
    """Return a page's table rows and the text outside tables. End tags may be omitted.

    ``stack`` tracks the open row and cell at the document level and in each open table.
    """
    leading_text, *tokens = _TAG_PATTERN.split(markup)
    rows = []
    non_table_text = [leading_text]
    stack = [{}]
    for tag, text in zip((name and name.lower() for name in tokens[::2]), tokens[1::2]):
        if tag == "table":
            stack.append({})
        elif tag == "/table" and len(stack) > 1:
            stack.pop()
        elif tag == "tr":
            rows.append([])
            stack[-1] = {"row": rows[-1]}
        elif tag == "/tr":
            stack[-1] = {}
        elif tag in ("td", "th"):
            stack[-1]["cell"] = []
            stack[-1].get("row", []).append(stack[-1]["cell"])
        elif tag in ("/td", "/th"):
            stack[-1].pop("cell", None)
        for level in stack:
            level.get("cell", []).append(text)
        if len(stack) == 1:
            non_table_text.append(text)
    return [[_to_plain_text(cell) for cell in row] for row in rows], _to_plain_text(
        non_table_text
    )


def read_html(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with ``rows`` (cell text per table row) and ``text`` (text outside tables).

    Tags become spaces, entities are decoded and whitespace is collapsed. A nested table is included in the text of its
    parent cell, and its rows follow the parent row.
    """

    @F.pandas_udf("rows array<array<string>>, text string")
    def parse(contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_parse_page(content) for content in contents], columns=["rows", "text"]
        )

    parsed = with_columns_once(
        spread(files), _page=parse(F.col("content").cast("string"))
    )
    return parsed.select("*", "_page.*").drop("content", "_page")
