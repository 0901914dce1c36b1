"""Reader for JSON Lines logs with an explicit schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import is_json_object, parse_json_fields
from tillhouse.functions.text import matches


def read_json_lines(files: DataFrame, schema: str) -> DataFrame:
    """Deduplicate lines and parse them with ``schema``, skipping any line that isn't a strictly valid JSON object."""
    line = F.col("line")
    lines = files.select(
        F.explode(F.split(F.col("content").cast("string"), r"\r?\n")).alias("line")
    ).distinct()
    return lines.select(
        F.inline(F.when(is_json_object(line), F.array(parse_json_fields(line, schema))))
    )


def parse_log_timestamp(column: str) -> Column:
    """Parse a timestamp in yyyy-MM-ddTHH:mm:ss format, returning null for anything else."""
    text = F.col(column)
    return F.when(
        matches(text, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"), text.try_cast("timestamp_ntz")
    )
