"""Data platform monitoring: feed freshness, job runs and query tag attribution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import json_integer, json_string
from tillhouse.functions.numbers import divide_half_up, total
from tillhouse.functions.text import matches_wildcard
from tillhouse.functions.times import start_of_day, minutes_between, seconds_between
from tillhouse.plans.expressions import with_columns_once
from tillhouse.sources.json_lines import parse_log_timestamp, read_json_lines
from tillhouse.sources.landing import filter_files

JOB_KEYS = ["workspace_id", "job_id"]
DEFINITION_SCHEMA = "workspace_id string, job_id string, name string, change_time string, delete_time string"
RUN_SCHEMA = """
    workspace_id string, job_id string, update_id string, update_type string, result_state string,
    period_start string, period_end string"""
STATEMENT_SCHEMA = (
    "statement_id string, produced_rows variant, tags map<string,variant>"
)

# Per-statement query tag limits.
MAX_TAGS = 20
MAX_TAG_LENGTH = 128
FORBIDDEN_TAG_KEY = r"\A\z|\A@@|[,:/=.-]"


def check_freshness(
    df: DataFrame, feed: str, event_time_col: str, threshold_minutes: int
) -> DataFrame:
    """Count the rows per store that were loaded more than ``threshold_minutes`` after their event time.

    Works on any table with ``store_id`` and ``loaded_at``. Rows are not deduplicated, so a redelivered row may also
    count as late.
    """
    delay = minutes_between(F.col(event_time_col), F.col("loaded_at"))
    return df.groupBy(F.lit(feed).alias("feed"), "store_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay > threshold_minutes).alias("late_rows"),
        F.max(delay).alias("max_delay_min"),
    )


def _read_job_log(files: DataFrame, folder: str, schema: str) -> DataFrame:
    return read_json_lines(filter_files(files, folder, ".jsonl"), schema).dropna(
        subset=JOB_KEYS
    )


def read_job_definitions(files: DataFrame) -> DataFrame:
    """Return each job's latest non-null name and whether it was deleted. Deletion records may have no name."""
    timestamped_name = F.when(
        F.col("name").isNotNull(), F.struct(parse_log_timestamp("change_time"), "name")
    )
    return (
        _read_job_log(files, "jobs", DEFINITION_SCHEMA)
        .groupBy(*JOB_KEYS)
        .agg(
            F.max(timestamped_name)["name"].alias("name"),
            F.bool_or(parse_log_timestamp("delete_time").isNotNull()).alias("deleted"),
        )
    )


def read_job_updates(files: DataFrame, since: date) -> DataFrame:
    """Aggregate the run log's hourly records into one row per update."""
    start = F.col("period_start")
    end = F.col("period_end")
    return (
        _read_job_log(files, "runs", RUN_SCHEMA)
        .withColumns(
            {name: parse_log_timestamp(name) for name in ("period_start", "period_end")}
        )
        .filter(
            F.col("update_id").isNotNull()
            & end.isNotNull()
            & (start >= start_of_day(since))
        )
        .groupBy(*JOB_KEYS, "update_id")
        .agg(
            F.sum(seconds_between(start, end)).alias("seconds"),
            *(
                F.max(name).alias(name)
                for name in ("update_type", "result_state", "period_end")
            ),
        )
    )


def build_run_report(files: DataFrame, since: date, name_pattern: str) -> DataFrame:
    """Report outcomes and durations by job name, since a recreated job keeps its name but gets a new ID."""
    jobs = read_job_definitions(files).filter(
        matches_wildcard(F.col("name"), name_pattern)
    )
    state = F.col("result_state")
    counts = {
        "updates": F.count("*"),
        "completed": F.count_if(state == "COMPLETED"),
        "failed": F.count_if(state == "FAILED"),
        "canceled": F.count_if(state == "CANCELED"),
        "running": F.count_if(state.isNull()),
        "full_refreshes": F.count_if(F.col("update_type") == "FULL_REFRESH"),
    }
    per_job = (
        read_job_updates(files, since)
        .groupBy(*JOB_KEYS)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.max(
                F.struct(
                    "period_end", F.coalesce(state, F.lit("RUNNING")).alias("state")
                )
            ).alias("ending"),
        )
    )
    return (
        per_job.join(jobs, JOB_KEYS)
        .groupBy("name")
        .agg(
            F.count("*").alias("job_ids"),
            F.count_if("deleted").alias("deleted_ids"),
            *(F.sum(name).alias(name) for name in counts),
            divide_half_up(F.sum("total_seconds"), F.sum("updates")).alias(
                "avg_seconds"
            ),
            F.max("max_seconds").alias("max_seconds"),
            F.max("ending")["state"].alias("last_result"),
        )
    )


def violates_tag_limits(tags: Column) -> Column:
    """Check whether a tag map has too many entries, a forbidden key, or a key or string value that is too long."""
    has_invalid_key = F.exists(
        F.map_keys(tags),
        lambda key: key.rlike(FORBIDDEN_TAG_KEY) | (F.length(key) > MAX_TAG_LENGTH),
    )
    string_values = F.array_compact(F.transform(F.map_values(tags), json_string))
    has_long_value = F.exists(
        string_values, lambda value: F.length(value) > MAX_TAG_LENGTH
    )
    return (F.size(tags) > MAX_TAGS) | has_invalid_key | has_long_value


def _deduplicate_tag_keys(tags: Column) -> Column:
    keys = F.reverse(F.map_keys(tags))
    values = F.reverse(F.map_values(tags))
    last_values = F.transform(
        F.array_distinct(keys),
        lambda key: F.get(values, F.array_position(keys, key).cast("int") - 1),
    )
    return F.map_from_arrays(F.array_distinct(keys), last_values)


def attribute_statements(files: DataFrame, feature: str) -> DataFrame:
    """Count a feature's statements, output rows and statements with invalid tags by ``store`` and ``report`` tag.

    Duplicate tag keys resolve to the last value, consistent with all other JSON that the jobs read.
    """
    tags = F.col("last_tags")
    return (
        read_json_lines(filter_files(files, "queries", ".jsonl"), STATEMENT_SCHEMA)
        .transform(with_columns_once, last_tags=_deduplicate_tag_keys(F.col("tags")))
        .filter(json_string(tags["feature"]) == feature)
        .groupBy(
            *(tags[name].cast("string").alias(name) for name in ("store", "report"))
        )
        .agg(
            F.count("*").alias("statements"),
            total(json_integer(F.col("produced_rows"))).alias("produced_rows"),
            F.count_if(violates_tag_limits(tags)).alias("bad_statements"),
        )
    )
