"""Extract case costs from suppliers' HTML price sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import find_all, matches
from tillhouse.sources.html_files import read_html
from tillhouse.sources.landing import filter_files

# Formats of SKUs and monetary amounts in price sheets.
SKU_PATTERN = "P[0-9]{7}"
MONEY_PATTERN = r"[0-9]{1,4}\.[0-9]{2}"
# In free text, a price is matched to a SKU only if the next SKU or the end of the text is within this many characters.
MAX_SPAN_CHARS = 80


def _build_offer(sku: Column, amounts: Column, source: str) -> Column:
    case_cost = F.try_element_at(amounts, F.lit(-1)).cast("decimal(6,2)")
    return F.struct(
        sku.alias("sku"), case_cost.alias("case_cost"), F.lit(source).alias("source")
    )


def _parse_row_offer(cells: Column) -> Column:
    amounts = F.transform(cells, lambda cell: F.trim(F.replace(cell, F.lit("$"))))
    sku = F.get(F.filter(cells, lambda cell: matches(cell, SKU_PATTERN)), 0)
    return _build_offer(
        sku, F.filter(amounts, lambda amount: matches(amount, MONEY_PATTERN)), "table"
    )


def _parse_mention_offer(mention: Column) -> Column:
    sku = F.regexp_extract(mention, SKU_PATTERN, 0)
    trailing_text = F.substr(mention, F.length(sku) + 1)
    return _build_offer(
        sku,
        F.when(
            F.length(trailing_text) <= MAX_SPAN_CHARS,
            find_all(trailing_text, rf"\b{MONEY_PATTERN}\b"),
        ),
        "text",
    )


def extract_sheet_costs(files: DataFrame) -> DataFrame:
    """Return one case cost per sheet and SKU from its first table row, falling back to its first free-text mention.

    If a row or mention contains several amounts, as in "was 12.00, now 10.50", the last one is used.
    """
    mentions = find_all("text", rf"\b{SKU_PATTERN}\b.*?(?=\b{SKU_PATTERN}\b|\z)")
    offers = F.concat(
        F.transform("rows", _parse_row_offer),
        F.transform(mentions, _parse_mention_offer),
    )
    return (
        read_html(filter_files(files, "sheets", ".html").select("path", "content"))
        .select("path", F.posexplode(offers).alias("place", "offer"))
        .select("path", "place", "offer.*")
        .dropna()
        .groupBy("path", "sku")
        .agg(*(F.min_by(name, "place").alias(name) for name in ("case_cost", "source")))
    )
