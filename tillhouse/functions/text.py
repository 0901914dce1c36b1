"""Text expressions: strict value parsing, tokenisation, n-grams, normalisation and token count estimates."""

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def matches(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches a regex. Unlike ``$``, the end anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Check whether the text matches a LIKE pattern in which % is the only special character."""
    return text.like(pattern.replace("\\", "\\\\").replace("_", "\\_"))


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a regex, or the given capture group of each match."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def to_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer. Returns null on invalid input or overflow."""
    return F.when(matches(text, "[+-]?[0-9]+"), text.try_cast(type_name))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format. Returns null for anything else."""
    return F.when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def to_decimal_half_even(text: Column, precision: int, scale: int) -> Column:
    """Parse an optionally signed plain decimal, rounding half to even. Returns null on invalid input or overflow."""
    # Digits beyond the 18th decimal place affect rounding only by whether any of them is non-zero.
    truncated = F.regexp_replace(text, r"(\.[0-9]{18})0*[1-9][0-9]*", r"$1\1")
    rounded = F.bround(truncated.try_cast("decimal(38,19)"), scale).try_cast(
        f"decimal({precision},{scale})"
    )
    return F.when(matches(text, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"), rounded)


def pieces(text: Column | str, width: int) -> Column:
    """Extract all overlapping character n-grams of length ``width`` in linear time."""
    return find_all(text, rf"(?s)(?=(.{{{width}}})).", 1)


def words(text: Column | str) -> Column:
    """Tokenise the text into lowercase runs of Unicode letters and digits."""
    return find_all(F.lower(text), r"[\p{L}\p{N}]+")


def unigrams_and_bigrams(text: Column | str) -> Column:
    """Return the :func:`words` of a text, followed by their space-joined bigrams."""

    def append_bigrams(tokens: Column) -> Column:
        count = F.greatest(F.size(tokens) - 1, F.lit(0))
        bigrams = F.zip_with(
            F.slice(tokens, 1, count),
            F.slice(tokens, 2, count),
            lambda a, b: F.concat_ws(" ", a, b),
        )
        return F.concat(tokens, bigrams)

    # Bind the tokens through a single-element array so the text is tokenised once rather than on every reference.
    return F.transform(F.array(words(text)), append_bigrams)[0]


def map_literal(entries: Mapping[str, object]) -> Column:
    """Build a map literal from a small static dictionary, for lookups by a string column."""
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))


def estimate_token_count(text: Column) -> Column:
    """Estimate model tokens: one per chunk of up to four ASCII letters, and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"(?U)[A-Za-z]{1,4}|\S")).cast("long")


@F.pandas_udf(StringType())
def ascii_fold(text: pd.Series) -> pd.Series:
    """Fold accented and full-width characters to ASCII by applying NFKD normalisation and dropping non-ASCII output."""
    return text.map(
        lambda t: unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode(),
        na_action="ignore",
    )
