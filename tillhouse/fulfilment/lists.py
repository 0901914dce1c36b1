"""Parse pick quantities from free-text shopping-list lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import find_all, map_literal

# Number words recognised in shopping lists.
COUNTING_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve".split()
)
AMOUNT_WORDS = {"dozen": 12.0, "couple": 2.0, "half": 0.5}
NUMBER_WORDS = {
    word: float(n) for n, word in enumerate(COUNTING_WORDS, 1)
} | AMOUNT_WORDS
# Conversion factors from shopping-list units to grams or millilitres.
GRAMS = {"g": 1.0, "kg": 1000.0, "lb": 453.592, "lbs": 453.592, "oz": 28.3495}
MILLILITRES = {"ml": 1.0, "l": 1000.0}


def parse_list_quantities(shopper_texts: DataFrame) -> DataFrame:
    """Parse each list line into a single quantity in grams, millilitres or pieces.

    All numbers in a line are multiplied, so "three 250 g packs" is 750 g and "half a dozen" is 6. The first unit token
    determines the output unit.
    """
    unit_factors = GRAMS | MILLILITRES
    tokens = F.col("tokens")
    measure = F.col("measure")

    def multiply_by_token(acc: Column, token: Column) -> Column:
        number = F.when(token.rlike("^[0-9]"), token.try_cast("double")).otherwise(
            map_literal(NUMBER_WORDS)[token]
        )
        return acc * F.coalesce(number, F.lit(1.0))

    quantity = F.aggregate(
        tokens,
        F.coalesce(map_literal(unit_factors)[measure], F.lit(1.0)),
        multiply_by_token,
    )
    unit = (
        F.when(measure.isin(*GRAMS), "g")
        .when(measure.isin(*MILLILITRES), "ml")
        .otherwise("each")
    )
    return (
        shopper_texts.filter(F.col("kind") == "list")
        .withColumn("tokens", find_all(F.lower("body"), r"[0-9]+(?:\.[0-9]+)?|\p{L}+"))
        .withColumn(
            "measure",
            F.get(F.filter(tokens, lambda token: token.isin(*unit_factors)), 0),
        )
        .select(
            "text_id",
            F.when(F.size(tokens) > 0, quantity).alias("quantity"),
            F.when(F.size(tokens) > 0, unit).alias("unit"),
        )
    )
