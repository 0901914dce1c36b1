"""Parse printed till receipts into priced line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.partitions import spread
from tillhouse.sources.landing import filter_files

# Tills print two line formats: packed goods priced per piece, and loose goods priced per pound.
PACKED_ITEM_PATTERN = (
    r"(.+?)(?: (\d+(?:\.\d+)?) ?(OZ|LB|CT|GAL|L|KG|G))? (\d+) @ (\d+\.\d{2})"
)
WEIGHED_ITEM_PATTERN = r"(.+?) (\d+\.\d{2}) LB @ (\d+\.\d{2})/LB"


def _split_fields(line: Column) -> Column:
    """Split a line into kind, name, size, unit, quantity and price. An unmatched line yields a single field."""
    packed = F.regexp_replace(
        line, rf"(?d)\A{PACKED_ITEM_PATTERN}\z", "packed\n$1\n$2\n$3\n$4\n$5"
    )
    return F.split(
        F.regexp_replace(
            packed, rf"(?d)\A{WEIGHED_ITEM_PATTERN}\z", "weighed\n$1\n$2\nLB\n1\n$3"
        ),
        "\n",
    )


def _parse_hundredths(number: Column, type_name: str) -> Column:
    return F.replace(number, F.lit(".")).try_cast(type_name)


def _parse_item(fields: Column) -> Column:
    kind, name, size, unit, qty, price = (
        F.nullif(F.get(fields, index), F.lit("")) for index in range(6)
    )
    count = qty.try_cast("long")
    cents = _parse_hundredths(price, "long")
    weighed_amount = F.round(
        F.try_multiply(_parse_hundredths(size, "decimal(30,0)"), cents).try_cast(
            "decimal(30,0)"
        )
        / 100
    )
    amount = F.when(kind == "weighed", weighed_amount.try_cast("long")).otherwise(
        F.try_multiply(count, cents)
    )
    return F.struct(
        kind.alias("kind"),
        name.alias("name"),
        size.alias("size"),
        unit.alias("unit"),
        count.alias("qty"),
        cents.alias("price_cents"),
        amount.alias("amount_cents"),
    )


def parse_receipts(files: DataFrame) -> DataFrame:
    """Return one row per non-empty receipt line, with its amount and the receipt's total.

    Lines that match neither format or overflow a 64-bit integer are kept as ``unparsed``. Totals are computed within
    each receipt's row to avoid shuffling line items.
    """
    receipts = spread(filter_files(files, "receipts", ".txt").select("path", "content"))
    lines = F.split(F.col("content").cast("string"), "\n")
    parsed = with_columns_once(
        receipts, items=F.transform(F.transform(lines, _split_fields), _parse_item)
    )
    receipt_cents = F.aggregate(
        F.array_compact("items.amount_cents"), F.lit(0).cast("long"), F.try_add
    )
    receipts_with_totals = parsed.select(
        "path", "items", receipt_cents.alias("receipt_cents")
    )
    item = F.col("item")
    is_parsed = item["amount_cents"].isNotNull()
    item_fields = ("name", "size", "unit", "qty", "price_cents", "amount_cents")
    return (
        receipts_with_totals.select(
            "path", "receipt_cents", F.posexplode("items").alias("index", "item")
        )
        .filter(item["kind"].isNotNull())
        .select(
            "path",
            (F.col("index") + 1).alias("line_no"),
            F.when(is_parsed, item["kind"]).otherwise("unparsed").alias("kind"),
            *(F.when(is_parsed, item[name]).alias(name) for name in item_fields),
            "receipt_cents",
        )
    )
