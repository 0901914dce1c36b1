"""Match many substrings or regular expressions against many texts without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import find_all, pieces
from tillhouse.operators.joins import TILE_ROWS, join_in_tiles, lookup_join
from tillhouse.plans.scratch import materialize

SPECIAL = r"[.^$*+?{}\[\]\\|()]"
_ANCHOR_WIDTHS = (16, 8, 4, 2, 1)
_ESCAPE = r"\\(?:[bpx]\{[^}]*\}|k<[^>]*>|x..|u....|[cp].|[0-9]+|.)"
_CHARACTER_CLASS = r"\[\^?+\]?+(?:\\.|[^\\\[\]])*+\]"
_MAX_NESTING_DEPTH = 3


def as_regex(pattern: Column) -> Column:
    """Convert a Perl-style pattern to a Java regex for ``rlike``, or return null if it is invalid.

    Java defines line terminators and word characters differently, and rejects a brace that doesn't start a quantifier.
    """
    braces_escaped = F.regexp_replace(
        pattern, r"(?<!\\)(?<!\\[pPx])\{(?![0-9]+(?:,[0-9]*)?\})", r"\\{"
    )
    java_pattern = F.concat(F.lit("(?dU)"), braces_escaped)
    compile_check = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), java_pattern, F.lit("")
    )
    return F.when(~pattern.rlike(SPECIAL) | compile_check.isNotNull(), java_pattern)


def required_literals(pattern: Column) -> Column:
    """For each alternative of a valid pattern, extract the literals that every match must contain.

    Parsing is conservative: anything optional or hard to parse becomes a wildcard, which costs time but never drops a
    match. An escape, a character class or a group with alternation counts as one wildcard, and parsing continues after
    it. Only flags, nested classes and deeply nested groups yield no literals.
    """
    flattened = F.regexp_replace(pattern, f"(?s){_ESCAPE}|{_CHARACTER_CLASS}", ".")
    flattened = F.regexp_replace(flattened, r"\((?!\?)([^()|{}]*)\)(?![*+?{])", "$1")
    for _ in range(_MAX_NESTING_DEPTH):
        flattened = F.regexp_replace(flattened, r"\([^()\[]*\)", ".")
    parseable = F.when(
        pattern.rlike(r"\(\?[a-zA-Z-]|\\[NPQ]") | flattened.rlike(r"[(\[]"), ""
    ).otherwise(flattened)
    without_optional = F.regexp_replace(
        parseable, r"(?s)[^|]?(?:\+*(?:[*?]|\{[0-9,]*\}?))+", "."
    )
    return F.transform(
        F.split(without_optional, r"\|"),
        lambda alternative: F.split(alternative, SPECIAL),
    )


def _candidate_anchors(needles: DataFrame) -> DataFrame:
    """Return every n-gram (``anchor``) of each needle's longest literal, with its ``width`` and ``phase``.

    The phase is the n-gram's offset modulo the width. The width is the largest at which the literal covers a whole
    chunk of a text, wherever in the text it starts.
    """
    longest = F.array_max(
        F.transform(
            "literals",
            lambda literal: F.struct(F.length(literal), literal.alias("text")),
        )
    )
    width = F.coalesce(
        *(
            F.when(F.length("literal") >= 2 * width - 1, width)
            for width in _ANCHOR_WIDTHS
        ),
        F.lit(0),
    )
    ngrams = F.coalesce(
        *(F.when(F.col("width") == w, pieces("literal", w)) for w in _ANCHOR_WIDTHS),
        F.lit([""]),
    )
    return (
        needles.select("needle", longest["text"].alias("literal"))
        .withColumn("width", width)
        .select(
            "needle",
            F.xxhash64("literal").alias("reading"),
            "width",
            F.posexplode(ngrams).alias("start", "anchor"),
        )
        .withColumn("phase", F.try_mod("start", "width"))
    )


def find_candidate_pairs(
    needles: DataFrame, texts: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Pair needles (``needle``, ``literals``) with the texts (``text_id``, ``text``) that may contain all the literals.

    Texts are split into non-overlapping chunks. A literal may start at any offset (phase) within a chunk, so a needle
    has one anchor per phase: the n-gram with the lowest document frequency. A needle with no literals gets the empty
    anchor, which matches every text, so there are no false negatives. Like any hot key, it is spread over many tasks.
    """
    candidates = materialize(_candidate_anchors(needles), "anchor-options")
    widths = candidates.agg(F.collect_set("width")).first()[0]
    chunk_arrays = [
        F.array_distinct(find_all("text", f"(?s).{{{n}}}")) if n else F.lit([""])
        for n in widths or [0]
    ]
    text_chunks = texts.select(
        "text_id", F.explode(F.concat(*chunk_arrays)).alias("anchor")
    )
    postings = materialize(
        lookup_join(
            text_chunks, candidates.select("anchor").distinct(), "anchor", "left_semi"
        ),
        "holders",
    )
    anchors = (
        lookup_join(candidates, postings.groupBy("anchor").count(), "anchor")
        .groupBy("needle", "reading", "phase")
        .agg(F.min(F.struct(F.zeroifnull("count"), "anchor"))["anchor"].alias("anchor"))
    )
    anchors = materialize(anchors.select("needle", "anchor"), "anchors")
    return (
        join_in_tiles(postings, anchors, "anchor", tile_rows)
        .select("needle", "text_id")
        .distinct()
    )
