"""Pseudonymize text by replacing PII with realistic surrogates derived from a secret key.

Each entity maps to one surrogate across the corpus, formatted to match each mention, so references stay consistent.
Surrogates are checked for collisions with each other and with the corpus's real values: two entities never merge, and
none gets another's address or number. All steps use built-in Spark functions, and the surrogate mapping is never
collected to the driver.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.entities import (
    MENTION,
    canonicalize,
    describe,
    mention_pattern,
    extract_names,
)
from tillhouse.llm.surrogates import (
    ATTEMPTS_PER_LENGTH,
    surrogate_generation_steps,
    given_name_surrogate,
    match_format,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.expressions import with_columns_once
from tillhouse.plans.scratch import materialize

_MAX_ATTEMPTS = 8 * ATTEMPTS_PER_LENGTH


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a join key of id and text hash, which disambiguates duplicate ids and avoids skew from duplicate texts."""
    return docs.withColumn("_row", F.concat_ws(":", "doc_id", F.xxhash64("text")))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention in ``docs`` (doc_id, text).

    Each row has ``place`` (the mention's index within its document), ``kind``, ``value`` and ``entity``.
    """
    matches_df = with_columns_once(
        docs.select("doc_id", "text"),
        mentions=F.regexp_extract_all("text", F.lit(MENTION), 0),
    )
    names_df = with_columns_once(
        _with_row_key(matches_df.filter(F.size("mentions") > 0)),
        names=extract_names(F.col("mentions")),
    )
    with_bare_names = F.regexp_extract_all("text", mention_pattern(F.col("names")), 0)
    mentions = F.when(F.size("names") > 0, with_bare_names).otherwise(F.col("mentions"))
    exploded_df = names_df.select(
        "doc_id", "_row", "names", F.posexplode(mentions).alias("place", "mention")
    )
    return exploded_df.select(
        "*", F.inline(F.array(describe(F.col("mention"))))
    ).select(
        "doc_id",
        "_row",
        "place",
        "kind",
        F.left("mention", F.length("mention") - F.length("value")).alias("cue"),
        "value",
        canonicalize(F.col("kind"), F.col("value")).alias("entity"),
        F.when(F.col("place") == 0, F.col("names")).alias("names"),
    )


def _draw_candidates(
    pending_df: DataFrame, reserved_df: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Generate a candidate surrogate for each pending entity.

    ``won`` is true if the candidate is available and no entity that sorts earlier generated the same one.
    """
    initial_df = pending_df.select("kind", "entity", F.lit(attempt).alias("attempt"))
    candidates = reduce(
        lambda df, step: df.withColumns(step),
        surrogate_generation_steps(key),
        initial_df,
    )
    candidates = materialize(
        candidates.select("kind", "entity", "surrogate"), "drawn-surrogates"
    )
    combined_df = candidates.unionByName(reserved_df.withColumn("entity", F.lit("")))
    holders = combined_df.groupBy("kind", "surrogate").agg(
        F.min("entity").alias("holder")
    )
    is_given_name = given_name_surrogate(F.col("surrogate"), key).isNotNull()
    is_accepted = (F.col("entity") == F.col("holder")) & ~is_given_name
    return lookup_join(candidates, holders, ["kind", "surrogate"], "inner").select(
        *candidates.columns, is_accepted.alias("won")
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate`` that does not match any real value.

    Collisions are retried. Surrogates get longer when a format has few unused values, so retries converge quickly.
    Known given names are the exception: they are permuted among themselves.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    given_name = F.when(
        F.col("kind") == "name", given_name_surrogate(F.col("entity"), key)
    )
    distinct_df = materialize(
        entities.select("kind", "entity")
        .distinct()
        .withColumn("surrogate", given_name),
        "entities",
    )
    assigned_df = distinct_df.filter(F.col("surrogate").isNotNull())
    pending_df = distinct_df.filter(F.col("surrogate").isNull())
    for attempt in range(_MAX_ATTEMPTS):
        reserved_df = assigned_df.select("kind", "surrogate").union(
            distinct_df.select("kind", "entity")
        )
        candidates = materialize(
            _draw_candidates(pending_df, reserved_df, key, attempt), "surrogates"
        )
        assigned_df = assigned_df.unionByName(candidates.filter("won").drop("won"))
        pending_df = candidates.filter("NOT won")
        if pending_df.count() == 0:
            return assigned_df
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in the ``text`` of ``docs`` (doc_id, text), and add ``n_replaced`` and the ``kinds`` found.

    Covers email, street, IP and hardware addresses; phone, card, account and social security numbers; access tokens,
    private keys and personal names. The output is deterministic for a given ``secret`` and corpus. Anyone who knows the
    secret, or sees its digest in a query plan, can test guesses of real values.

    Null text stays null, and text without PII is unchanged. Text is never truncated. When matches of two kinds overlap,
    the one that starts first takes precedence, then the kind listed first. Duplicate rows and rows with a null id are
    all rewritten and returned. Other columns are preserved unless their names conflict with output columns. Empty input
    returns an empty DataFrame.
    """
    mentions = materialize(find_mentions(docs), "mentions")
    resolved_df = lookup_join(
        mentions, assign_surrogates(mentions, secret), ["kind", "entity"], "inner"
    )
    surrogate = F.col("surrogate")
    replacement = F.when(F.col("kind") == "ipv4", surrogate).otherwise(
        match_format(F.col("value"), surrogate)
    )
    edit = F.struct("place", F.concat("cue", replacement).alias("mention"))
    edits = resolved_df.groupBy("_row").agg(
        F.sort_array(F.collect_set(edit))["mention"].alias("_mentions"),
        F.first("names", ignorenulls=True).alias("_names"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
    )
    segments = F.split("text", mention_pattern(F.col("_names")))
    rewritten_text = F.array_join(
        F.zip_with(
            segments,
            "_mentions",
            lambda segment, mention: F.concat_ws("", segment, mention),
        ),
        "",
    )
    output_cols = {
        "text": F.when(F.col("_mentions").isNotNull(), rewritten_text).otherwise(
            F.col("text")
        ),
        "kinds": F.coalesce("kinds", F.array()),
        "n_replaced": F.zeroifnull(F.array_size("_mentions")).cast("long"),
    }
    # Use a sort-merge join: the edits grow with the corpus, so they must not be broadcast.
    joined_df = _with_row_key(docs.drop(*edits.columns)).join(
        materialize(edits, "edits").hint("merge"), "_row", "left"
    )
    return joined_df.withColumns(output_cols).drop("_row", "_mentions", "_names")
