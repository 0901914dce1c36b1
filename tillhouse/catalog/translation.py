"""Validate the agency's Spanish shelf tags, and translate tags with a phrase table built from the valid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import find_all, strip
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.scratch import materialize

# A tag alternates between phrases and numeric tokens (prices and sizes). Numeric tokens are never translated.
_NUMERIC_PATTERN = r"\S*[0-9]\S*(?: \$(?!\S))?"
_WORD_PATTERN = r"[^\s0-9]++(?!\S)"
_SEGMENT_PATTERN = (
    rf"(?<!\S)(?:{_WORD_PATTERN}(?:\s++{_WORD_PATTERN})*+|{_NUMERIC_PATTERN})"
)
# Minimum Dice coefficient for a word pair to count as a translation.
MIN_ASSOCIATION = 0.3


def _glossary_keywords() -> Column:
    return F.array_remove(F.split(F.concat_ws("", "es_keywords"), r"\|"), "")


def _contains_product_keyword(spanish: Column) -> Column:
    return F.exists(
        _glossary_keywords(), lambda keyword: F.lower(spanish).contains(keyword)
    )


def check_tags(products: DataFrame) -> DataFrame:
    """Flag whether ``tag_es`` preserves numbers, contains an ``es_keywords`` entry, and differs from ``tag_en``."""
    english = F.col("tag_en")
    spanish = F.concat_ws("", "tag_es")
    checks = {
        "numbers_kept": F.sort_array(find_all(english, "[0-9]+"))
        == F.sort_array(find_all(spanish, "[0-9]+")),
        "product_word": _contains_product_keyword(spanish),
        "changed": strip(F.lower(english)) != strip(F.lower(spanish)),
    }
    return products.dropna(subset="tag_en").withColumns(checks)


def _contains_digit(segment: Column) -> Column:
    return segment.rlike("[0-9]")


def _collect_ordered(text: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", text.alias("text"))))["text"]


def build_phrase_table(products: DataFrame) -> DataFrame:
    """Count phrase pairs (``source``, ``target``, ``count``) in the agency translations that pass validation.

    Prices and sizes keep their position in a translation, so the phrases between them are aligned by position.
    """
    segments = [
        find_all(tag, _SEGMENT_PATTERN).alias(name)
        for tag, name in (("tag_en", "source"), ("tag_es", "target"))
    ]
    phrase_pairs = (
        check_tags(products)
        .filter("numbers_kept AND changed AND (product_word OR es_keywords IS NULL)")
        .select(*segments)
        .filter(
            F.transform("source", _contains_digit)
            == F.transform("target", _contains_digit)
        )
        .select(F.inline(F.arrays_zip("source", "target")))
        .filter(~_contains_digit(F.col("source")))
    )
    return materialize(phrase_pairs.groupBy("source", "target").count(), "phrases")


def _build_lexicon(phrase_table: DataFrame) -> DataFrame:
    """Map each English ``word`` to the Spanish word (``meaning``) with the highest Dice coefficient."""

    def explode_words(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col, F.explode(F.array_distinct(F.split(F.lower(input_col), r"\s+")))
        )

    def sum_counts(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("count").alias(output_col))

    english = explode_words(phrase_table, "source", "word")
    spanish = explode_words(phrase_table, "target", "meaning")
    pairs = sum_counts(
        explode_words(english, "target", "meaning"), "together", "word", "meaning"
    )
    pairs = lookup_join(pairs, sum_counts(english, "word_count", "word"), "word")
    pairs = lookup_join(
        pairs, sum_counts(spanish, "meaning_count", "meaning"), "meaning"
    )
    dice = 2 * F.col("together") / (F.col("word_count") + F.col("meaning_count"))
    order_by = [dice.desc(), F.col("meaning") != F.col("word"), "meaning"]
    return top_k_per_group(
        pairs.filter(dice >= MIN_ASSOCIATION), ["word"], order_by, 1, "_best"
    ).select("word", "meaning")


def _translate_word_by_word(
    source_phrases: DataFrame, phrase_table: DataFrame
) -> DataFrame:
    """Translate phrases missing from the phrase table, keeping unknown words and dropping consecutive duplicates.

    ``known_ending`` is the translation of only the words after the last unknown word.
    """

    def join_words(words_col: str) -> Column:
        return F.array_join(
            F.filter(
                words_col, lambda word, i: ~word.eqNullSafe(F.get(words_col, i - 1))
            ),
            " ",
        )

    source_word = F.col("written")
    target_word = F.col("meaning")
    tokens = source_phrases.select(
        "source", F.posexplode(F.split("source", r"\s+")).alias("place", "written")
    )
    return (
        lookup_join(
            tokens.withColumn("word", F.lower(source_word)),
            _build_lexicon(phrase_table),
            "word",
        )
        .groupBy("source")
        .agg(
            _collect_ordered(
                F.when(target_word != F.col("word"), target_word).otherwise(source_word)
            ).alias("words"),
            F.count_if(target_word.isNull()).alias("unknown_words"),
            F.max(F.when(target_word.isNull(), F.col("place"))).alias("last_unknown"),
        )
        .withColumn(
            "ending", F.slice("words", F.col("last_unknown") + 2, F.size("words"))
        )
        .select(
            "source",
            join_words("words").alias("target"),
            "unknown_words",
            join_words("ending").alias("known_ending"),
        )
    )


def translate_tags(products: DataFrame, phrase_table: DataFrame) -> DataFrame:
    """Translate English tags using the output of :func:`build_phrase_table`, then validate with :func:`check_tags`.

    Known phrases use their most frequent translation; others are translated word by word, and product names with
    unknown words fall back to the product's glossary. Sizes are copied and prices converted to Spanish format ($2.39
    becomes 2,39 $). Tags with ``unknown_words`` or a failed check need manual review.
    """
    tags = products.dropna(subset="tag_en").select("sku", "tag_en", "es_keywords")
    source = F.col("source")
    segments = tags.select(
        "sku",
        "es_keywords",
        F.posexplode(find_all("tag_en", _SEGMENT_PATTERN)).alias("place", "source"),
    )
    known_phrases = top_k_per_group(
        phrase_table, ["source"], [F.desc("count"), "target"], 1, "_best"
    ).select("source", "target")
    unknown_phrases = (
        segments.filter(~_contains_digit(source))
        .select("source")
        .distinct()
        .join(known_phrases, "source", "left_anti")
    )
    translations = _translate_word_by_word(unknown_phrases, phrase_table).unionByName(
        known_phrases, allowMissingColumns=True
    )

    lacks_keyword = (F.col("place") == 0) & ~_contains_product_keyword(F.col("target"))
    glossary_name = F.when(
        lacks_keyword,
        F.trim(F.concat(F.get(_glossary_keywords(), 0), F.lit(" "), "known_ending")),
    )
    localised_number = F.regexp_replace(
        source, r"\A\$([0-9]+)\.([0-9]{2})\z", r"$1,$2 \$"
    )
    translated_tags = (
        lookup_join(segments, translations, "source")
        .groupBy("sku")
        .agg(
            F.array_join(
                _collect_ordered(F.coalesce(glossary_name, "target", localised_number)),
                " ",
            ).alias("text"),
            F.sum("unknown_words").alias("unknown_words"),
        )
    )
    capitalised = F.concat_ws(
        "", F.upper(F.left("text", F.lit(1))), F.substr("text", F.lit(2))
    )
    return (
        tags.join(translated_tags, "sku", "left")
        .withColumns(
            {"tag_es": capitalised, "unknown_words": F.zeroifnull("unknown_words")}
        )
        .transform(check_tags)
        .select(
            "sku",
            "tag_en",
            "tag_es",
            "unknown_words",
            "numbers_kept",
            "product_word",
            "changed",
        )
    )
