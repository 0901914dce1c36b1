"""Retail functions that can be called by name from SQL as well as from the DataFrame API.

The functions defined here are SQL UDFs, which Spark inlines into the query plan, so they add no overhead over the
equivalent expression::

    register_functions(spark)
    spark.sql("SELECT barcode_status(barcode), pack_size(pack_label).base_qty FROM products")
"""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.compression import zstd_compress, zstd_decompress
from tillhouse.functions.network import parse_address
from tillhouse.functions.text import ascii_fold


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF, defined by the parts of its CREATE FUNCTION statement."""

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )

    def call(self, spark: SparkSession, *arguments: Column | str) -> Column:
        """Register the function and apply it to columns."""
        self.register(spark)
        return F.call_function(self.name, *arguments)


# The GS1 checksum of up to 14 digits: the check digit has weight 1, and the weights before it alternate 3, 1.
_CHECKSUM_SQL = " + ".join(
    f"{3 if position % 2 else 1} * (number DIV {10**position} % 10)"
    for position in range(14)
)

# The single-element array binds the number once; referencing it directly would re-parse it for every digit.
BARCODE_STATUS = SqlFunction(
    "barcode_status",
    "barcode STRING",
    "STRING",
    rf"""
    SELECT CASE
        WHEN length(digits) IN (8, 12, 13, 14) THEN
            IF(exists(array(bigint(digits)), number -> ({_CHECKSUM_SQL}) % 10 = 0), 'valid', 'bad_check_digit')
        WHEN digits = '' THEN 'not_numeric'
        WHEN digits <> '' THEN 'bad_length'
    END
    FROM (SELECT regexp_extract(barcode, r'(?U)\A\s*+([0-9]++)\s*+\z', 1) AS digits)
    """,
)

CASES_TO_PICK = SqlFunction(
    "cases_to_pick",
    "on_hand BIGINT, par BIGINT, pack BIGINT",
    "BIGINT",
    """
    CASE
        WHEN pack > 0 AND par > on_hand THEN (par - on_hand + pack - 1) DIV pack
        WHEN pack > 0 AND par <= on_hand THEN 0
    END
    """,
)

# Conversion factors from pack-label units to grams or millilitres.
GRAMS = {
    "mg": "0.001",
    "g": "1",
    "kg": "1000",
    "oz": "28.349523125",
    "lb": "453.59237",
    "lbs": "453.59237",
}
MILLILITRES = {
    "ml": "1",
    "l": "1000",
    "floz": "29.5735295625",
    "qt": "946.352946",
    "gal": "3785.411784",
}
# Patterns for the amount and the piece count on a pack label.
AMOUNT_PATTERN = (
    r"(\d+(?:\.\d+)?)(?U:\s)*(fl\.?(?U:\s)*oz|kg|mg|g|oz|lbs|lb|ml|l|qt|gal)(?![a-z])"
)
COUNT_PATTERN = r"(\d+)(?U:\s)*(?:x|pk|pack|ct|count)(?![a-z])"

_UNIT_FACTOR_CASES = " ".join(
    f"WHEN '{unit}' THEN {factor}BD" for unit, factor in (GRAMS | MILLILITRES).items()
)

PACK_SIZE = SqlFunction(
    "pack_size",
    "pack_label STRING",
    "STRUCT<base_qty BIGINT, unit STRING>",
    rf"""
    SELECT CASE
        WHEN measure IS NOT NULL THEN named_struct(
            'base_qty', try_cast(round(try_multiply(quantity, CASE measure {_UNIT_FACTOR_CASES} END)) AS BIGINT),
            'unit', IF(measure IN {tuple(GRAMS)}, 'g', 'ml'))
        WHEN pieces IS NOT NULL THEN named_struct('base_qty', try_cast(pieces AS BIGINT), 'unit', 'ct')
    END
    FROM (
        SELECT
            replace(lower(pack_label), '×', 'x') AS label,
            try_element_at(regexp_extract_all(label, r'{AMOUNT_PATTERN}', 0), -1) AS amount,
            regexp_replace(amount, '[^a-z]', '') AS measure,
            array_join(regexp_extract_all(label, r'(?s)\G.*?{AMOUNT_PATTERN}', 0), '') AS through_amount,
            coalesce(left(label, length(through_amount) - length(amount)), label) AS before_amount,
            nullif(regexp_extract(before_amount, r'{COUNT_PATTERN}', 1), '') AS pieces,
            try_cast(
                try_cast(regexp_extract(amount, '[0-9.]+', 0) AS DECIMAL(24, 10))
                * try_cast(coalesce(pieces, '1') AS DECIMAL(13, 0)) AS DECIMAL(23, 10)
            ) AS quantity
    )
    """,
)


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs above and the pandas UDFs for compression, IP parsing and ASCII folding in the session."""
    for function in (BARCODE_STATUS, CASES_TO_PICK, PACK_SIZE):
        function.register(spark)
    for udf in (zstd_compress, zstd_decompress, parse_address, ascii_fold):
        spark.udf.register(udf.__name__, udf)
