"""Classify URLs by rules, falling back to two character-level language models trained on the rule-matched URLs.

One variable-order Markov model is trained on the allowed URLs and one on the blocked URLs. Each predicts a character
from the longest sufficiently frequent context, interpolated with shorter ones (Witten-Bell smoothing). A URL's *ratio*
is its mean per-character log-likelihood ratio of the allowed model to the blocked model. A held-out fifth of the
rule-matched URLs is used to calibrate the ratio into a probability.

The models are DataFrames that are joined, never collected, and every step uses built-in Spark functions.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` with its ``verdict`` (null if none).

    Ties go to the rule with the longer host, and then to the rule that blocks.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ranked_rules
    ]
    best = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return pages.withColumns({"host": _ascii_lower(host), "path": path}).withColumns(
        {"rule": best[0], "verdict": best[1]}
    )


def _explode_ngrams(order: int) -> Column:
    """Explode ``url`` into n-grams: each character and the end marker, with the ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), _ascii_lower(F.col("url")), F.lit(_END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )


def _likelihood(verdict: str, least_count: int) -> Column:
    """Compute the Witten-Bell probability, interpolating from a uniform prior through increasingly long contexts.

    The more distinct characters follow a context, the less weight it gets.
    """

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        count = stats[verdict]
        total = stats[f"{verdict}_total"]
        n_distinct = stats[f"{verdict}_kinds"]
        return F.when(
            total >= least_count,
            (count + n_distinct * lower_order_prob) / (total + n_distinct),
        ).otherwise(lower_order_prob)

    return F.aggregate("steps", F.lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)


def gram_ratios(urls: DataFrame, order: int, least_count: int) -> DataFrame:
    """Compute the log-likelihood ``ratio`` of every ``gram`` in ``urls``, training on the rows that have a ``label``."""
    verdicts = (ALLOW, BLOCK)
    ngrams = urls.select("label", _explode_ngrams(order).alias("gram")).groupBy("gram")
    counts = materialize(
        ngrams.agg(*(F.count_if(F.col("label") == v).alias(v) for v in verdicts)),
        "url-grams",
    )
    gram_suffixes = F.array(
        *(F.right("gram", F.lit(length + 1)) for length in range(order + 1))
    )
    suffixes = counts.withColumn("suffix", F.explode(gram_suffixes))
    suffix_counts = suffixes.groupBy("suffix").agg(
        *(F.sum(v).alias(v) for v in verdicts)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", F.left("suffix", F.length("suffix") - 1)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(v).alias(f"{v}_total") for v in verdicts),
        *(F.count_if(F.col(v) > 0).alias(f"{v}_kinds") for v in verdicts),
    )
    statistics = lookup_join(suffix_counts, context_counts, "context", "inner").drop(
        "context"
    )
    steps = F.sort_array(
        F.collect_list(F.struct(F.length("suffix"), *statistics.columns))
    ).alias("steps")
    by_gram = (
        lookup_join(suffixes.select("gram", "suffix"), statistics, "suffix", "inner")
        .groupBy("gram")
        .agg(steps)
    )
    ratio = F.log(_likelihood(ALLOW, least_count) / _likelihood(BLOCK, least_count))
    # Decimal sums are order-independent, so a verdict doesn't depend on how rows were partitioned.
    return by_gram.select("gram", ratio.cast("decimal(8, 5)").alias("ratio"))


def _calibrated_probability(scores: DataFrame) -> Column:
    """Return the probability of *allow* given ``ratio``, modeling each class as a Gaussian with a pooled variance.

    Class priors are equal, because the number of URLs each rule matches says nothing about the unmatched ones.
    Unless allowed URLs score higher on average in the held-out set, the raw ratio is used as the log-odds.
    """
    moments = (
        scores.filter("held_out")
        .groupBy("verdict")
        .agg(F.count("*"), F.avg("ratio"), F.var_pop("ratio"))
    )
    stats_by_verdict = {verdict: stats for verdict, *stats in moments.collect()}
    n_allowed, allow_mean, allow_variance = stats_by_verdict.get(
        ALLOW, [0, math.nan, 0]
    )
    n_blocked, block_mean, block_variance = stats_by_verdict.get(
        BLOCK, [0, math.nan, 0]
    )
    log_odds = F.col("ratio")
    if allow_mean > block_mean:
        variance = max(
            (n_allowed * allow_variance + n_blocked * block_variance)
            / (n_allowed + n_blocked),
            1e-6,
        )
        log_odds = (log_odds - round((allow_mean + block_mean) / 2, 9)) * round(
            (allow_mean - block_mean) / variance, 6
        )
    return 1 / (1 + F.exp(-log_odds))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    least_count: int = 2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``ratio`` and ``allow_probability`` to rows with a ``url``.

    The longest matching rule sets the verdict. Unmatched URLs are scored by the models, using contexts of up to
    ``order`` characters seen at least ``least_count`` times, and are allowed if their probability is at least
    ``min_probability``. Ratio and probability are null where a rule matches.

    A URL without ``://`` has an empty host and path, and is scored as is, regardless of length. A null or empty URL is
    blocked. If no rule matches any URL there is no training data, and all get probability 0.5. URLs are deduplicated
    for training, but all input rows are returned. Other columns are kept unless they share a name with an output
    column. Empty input produces empty output.
    """
    distinct_urls = apply_rules(
        pages.select("url").filter(F.col("url") != "").distinct(), rules
    )
    held_out = F.col("verdict").isNotNull() & (
        F.pmod(F.xxhash64("url"), F.lit(_FOLDS)) == 0
    )
    join_key = F.unhex(F.md5("url"))
    urls = materialize(
        distinct_urls.select(
            join_key.alias("_url"), "url", "verdict", held_out.alias("held_out")
        ),
        "urls",
    )
    urls = urls.withColumn("label", F.when(~F.col("held_out"), F.col("verdict")))
    ratios = materialize(gram_ratios(urls, order, least_count), "gram-ratios")
    ngrams = urls.filter(F.col("label").isNull()).select(
        "_url", "verdict", "held_out", _explode_ngrams(order).alias("gram")
    )
    by_url = lookup_join(ngrams, ratios, "gram", "inner").groupBy(
        "_url", "verdict", "held_out"
    )
    scores = materialize(
        by_url.agg((F.sum("ratio").cast("double") / F.count("*")).alias("ratio")),
        "url-ratios",
    )
    predictions = scores.filter(~F.col("held_out")).select(
        "_url", "ratio", _calibrated_probability(scores).alias("allow_probability")
    )
    pages_with_rules = apply_rules(pages.drop(*predictions.columns), rules).withColumn(
        "_url", join_key
    )
    model_verdict = F.when(
        F.col("allow_probability") >= min_probability, ALLOW
    ).otherwise(BLOCK)
    return (
        lookup_join(pages_with_rules, predictions, "_url")
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .drop("_url")
    )
