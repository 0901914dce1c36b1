"""Replicate the price book and reconcile the replica against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.digests import fingerprint
from tillhouse.sources.warehouse import Warehouse

PRICE_BOOK = "price_book"
COLUMNS = ["sku", "category", "price_cents"]
# SKU is the secondary sort key so that a large category is split across multiple files.
CLUSTERING_COLUMNS = ["category", "sku"]


def write_price_book(warehouse: Warehouse, products: DataFrame) -> None:
    """Write the price book clustered by category to enable file skipping on category filters."""
    with warehouse.commit() as commit:
        commit.overwrite(
            PRICE_BOOK, products.select(*COLUMNS).orderBy(*CLUSTERING_COLUMNS)
        )


def copy_price_book(source: Warehouse, target: Warehouse) -> None:
    """Copy the stored price book to another warehouse with the same schema and clustering."""
    write_price_book(target, source.read(PRICE_BOOK))


def compare_price_books(source: Warehouse, target: Warehouse) -> DataFrame:
    """Compare the source and target price books per category and overall.

    Only fingerprints are transferred from each location. They also detect differences that counts and sums miss,
    such as two swapped prices.
    """

    def summarize(warehouse: Warehouse, side: str) -> DataFrame:
        level = F.when(F.grouping("category") == 1, "all").otherwise("category")
        price_book = warehouse.read(PRICE_BOOK)
        metrics = F.struct(
            fingerprint(price_book).alias("print"), F.sum("price_cents").alias("cents")
        )
        return price_book.rollup("category").agg(
            level.alias("level"), metrics.alias(side)
        )

    sides = ("source", "copy")
    return (
        summarize(source, "source")
        .unionByName(summarize(target, "copy"), allowMissingColumns=True)
        .groupBy("level", "category")
        .agg(
            *(total(f"{side}.print.rows").alias(f"{side}_skus") for side in sides),
            *(total(f"{side}.cents").alias(f"{side}_cents") for side in sides),
            F.max("source").eqNullSafe(F.max("copy")).alias("matches"),
        )
    )
