"""Strict JSON functions for string columns: validation, typed fields, null stripping and array flattening.

Spark's built-in parsers accept single quotes, NaN and trailing text, and coerce between types. Data quality checks on
feeds need the stricter parsing provided here. The built-in parsers also fail beyond 1,000 levels of nesting, whereas
these functions support any depth.
"""

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR_PATTERN = (
    r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
# Shorter inputs can't hit any of the built-in parsers' limits.
_SAFE_LENGTH = 990
_MAX_READ_DEPTH = 100


def _is_parseable(text: Column) -> Column:
    """Check whether the built-in parsers accept the text as exactly one value.

    They ignore input after the outermost value closes. Trailing text that closes an object early can't also close an
    array, so the value is parsed twice: wrapped in an object and wrapped in an array.
    """
    parsed_object = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        "broken string",
        _STRICT_JSON_OPTIONS,
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return array_length.eqNullSafe(1) & parsed_object["broken"].isNull()


def _matches_json_grammar(text: Column) -> Column:
    """Validate JSON by right-to-left shift-reduce: keys become K, values become V, and valid input reduces to one V."""
    masked_text = F.regexp_replace(
        F.translate(text, "KSV", "___"), _STRICT_STRING_PATTERN, "S"
    )
    tokens = F.regexp_replace(
        F.regexp_replace(masked_text, r"S[ \t\n\r]*+:", "K"),
        f"S|{_SCALAR_PATTERN}",
        "V",
    )

    def shift_reduce(stack: Column, token: Column) -> Column:
        reduced = F.regexp_replace(
            F.concat(token, stack), r"\A(?:\[V?\]|\{(?:KV)?\})", "V"
        )
        return F.regexp_replace(reduced, r"\A(?:V,(?=V\])|KV,(?=KV\}))", "")

    reversed_tokens = F.reverse(F.regexp_extract_all(tokens, F.lit(r"[^ \t\n\r]"), 0))
    return ~tokens.rlike(r"[^KV\[\]{}, \t\n\r]") & (
        F.aggregate(reversed_tokens, F.lit(""), shift_reduce) == "V"
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, of any type and depth. Returns false for null.

    Text rejected by the fast built-in parsers falls back to a grammar check if it may have hit one of their limits.
    """
    return _is_parseable(text) | (
        (F.octet_length(text) > _SAFE_LENGTH) & _matches_json_grammar(text)
    ).eqNullSafe(True)


def parse_json_fields(text: Column, schema: str) -> Column:
    """Apply ``from_json`` to valid JSON of any depth, emptying deeply nested containers if it is too deep to parse."""

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        retained_token = F.when(F.least(depth, acc["depth"]) <= _MAX_READ_DEPTH, token)
        return F.struct(
            depth.alias("depth"),
            F.concat_ws("", acc["kept"], retained_token).alias("kept"),
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|.'), 0
    )
    truncated = F.aggregate(
        tokens, F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept")), append_token
    )["kept"]
    return F.from_json(
        F.when(
            (F.octet_length(text) > _SAFE_LENGTH) & ~_is_parseable(text), truncated
        ).otherwise(text),
        schema,
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return text.rlike(r"\A\s*\{") & is_json(text)


def json_type(value: Column) -> Column:
    """Return the type of a variant: STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, OBJECT, ARRAY or VOID."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, type_name: str = "bigint") -> Column:
    """Return a variant's value if it is an integer literal in range for ``type_name``, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(type_name))


def json_number(value: Column, type_name: str) -> Column:
    """Cast a variant to a decimal type, rounding half up. Returns null if it is non-numeric or overflows."""
    return F.when(
        json_type(value).isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast(type_name)
    )


def _remove_outside_strings(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, f"{pattern}|({_STRING_PATTERN})", "$1")


def strip_nulls(text: Column, keep_array_nulls: bool = False) -> Column:
    """Minify valid JSON and remove null fields and, unless ``keep_array_nulls`` is set, null array elements.

    Objects and arrays left empty are preserved, so removals never cascade and one pass over the tokens handles any
    depth. Number and string literals are unchanged.
    """
    null_field = f"{_STRING_PATTERN}:null,?"
    null_element = r"(?<=[\[,])null,?"
    minified = _remove_outside_strings(text, r"\s+")
    stripped = _remove_outside_strings(
        minified, null_field if keep_array_nulls else f"{null_field}|{null_element}"
    )
    return _remove_outside_strings(stripped, r",(?=[\]}])")


def count_nulls(text: Column) -> Column:
    """Count the null values in valid JSON."""
    return F.regexp_count(F.regexp_replace(text, _STRING_PATTERN, ""), F.lit("null"))


# Match a flat object as a single token, which avoids most iterations of the loop below.
_TOKEN_PATTERN = re.compile(
    rf'\{{(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+\}}|{_STRING_PATTERN}|[\[\]{{}}]|[^\s\[\]{{}},:]+'
)


def _extract_leaves(document: str, field: str) -> list[dict] | None:
    """Extract the leaves under ``field`` of a valid JSON object. Uses counters, not a stack, so depth is unlimited."""
    leaves = None
    key = None
    array_depth = 0
    object_depth = 0
    start = 0
    for token in _TOKEN_PATTERN.finditer(
        document, document.index("{") + 1, document.rindex("}")
    ):
        text = token[0]
        if key is None:
            key = json.loads(text)
            leaves = [] if key == field else leaves
            continue
        if not object_depth and text in ("[", "]"):
            array_depth += 1 if text == "[" else -1
        else:
            start = start if object_depth else token.start()
            object_depth += (text == "{") - (text == "}")
            if not object_depth and key == field:
                leaves.append(
                    {"depth": array_depth, "value": document[start : token.end()]}
                )
        key = key if array_depth or object_depth else None
    return None if leaves == [{"depth": 0, "value": "null"}] else leaves


def array_leaves(json_col: str, field: str) -> Column:
    """Flatten arbitrarily nested arrays under a field of a JSON object into their non-array values, in document order.

    Each leaf has ``depth`` (the number of enclosing arrays) and ``value`` (its raw JSON); objects are not flattened.
    Returns null if the document is not a strictly valid JSON object or the field is missing or null.
    """
    leaf_schema = StructType(
        [StructField("depth", IntegerType()), StructField("value", StringType())]
    )

    @F.pandas_udf(ArrayType(leaf_schema))
    def flatten(documents: pd.Series) -> pd.Series:
        return documents.map(
            lambda text: _extract_leaves(text, field), na_action="ignore"
        )

    return flatten(F.when(is_json_object(F.col(json_col)), F.col(json_col)))
