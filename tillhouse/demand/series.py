"""Window helpers for sales series. A series is the daily rows of one store and SKU.

Missing days aren't filled. After deduplication a series has at most one row per date, so window partitions stay
small regardless of the number of stores, and all of these windows can share one shuffle on the series key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.times import iso_weekday

SERIES_KEYS = ("store_id", "sku")


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS)


def ordered_series_window() -> WindowSpec:
    return series_window().orderBy("sale_date")


def weekday_window() -> WindowSpec:
    """Return a window partitioned by series and day of the week."""
    return Window.partitionBy(*SERIES_KEYS, iso_weekday("sale_date"))


def with_age(
    daily_sales: DataFrame, cutoff: date, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``age``: 1 for a series' last row before ``cutoff``, 2 for the one before it, and null from the cutoff on."""
    in_history = F.col("sale_date") < cutoff
    descending_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("sale_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sales.withColumn(
        "age", F.when(in_history, F.count_if(in_history).over(descending_window))
    )


def with_level(daily_sales: DataFrame) -> DataFrame:
    """Add ``level``, the centred seven-row moving average of units, and drop rows with an incomplete window."""
    centred_window = ordered_series_window().rowsBetween(-3, 3)
    level = F.when(
        F.count("*").over(centred_window) == 7, F.sum("units").over(centred_window) / 7
    )
    return daily_sales.withColumn("level", level).dropna(subset="level")
