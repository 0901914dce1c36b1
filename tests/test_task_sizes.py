"""Test that rows per task stay bounded on large tables, even with very few shuffle partitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, table
from tillhouse.demand import learned
from tillhouse.governance import keys
from tillhouse.operators.relationships import key_usage
from tillhouse.sources.tables import distinct_shelf_days_by_series

NUM_ROWS = 420_000
MAX_ROWS_PER_TASK = 250_000


@pytest.fixture(autouse=True)
def one_shuffle_partition(configure):
    configure({"spark.sql.shuffle.partitions": "1"})


def _get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def _generate_feeds(spark, sku_expr):
    """Build feed relationships for synthetic sales with no shelf or price match, duplicating the first 1,000 scans."""
    scans = (
        spark.range(NUM_ROWS)
        .union(spark.range(1000))
        .selectExpr("id AS scan_id", f"string({sku_expr}) AS sku")
    )
    scans = scans.selectExpr(
        "*",
        "'S1' AS store_id",
        "TIMESTAMP_NTZ '2026-11-30 12:00:00' AS scanned_at",
        "1 AS qty",
        "2 AS unit_cents",
    )
    empty_tables = table(spark, "shelf_days", []), table(spark, "price_files", [])
    return keys.feed_relationships(
        scans.withColumn("voided", F.lit(False)), *empty_tables
    )


def test_join_key_violations_have_bounded_partition_sizes(spark):
    sizes = _get_partition_sizes(
        keys.find_join_key_violations(_generate_feeds(spark, "id"))
    )
    assert sum(sizes) == 2 * NUM_ROWS and max(sizes) < MAX_ROWS_PER_TASK


def test_join_audit_aggregates_hot_key_across_tasks_and_ignores_duplicates(spark):
    relationships = _generate_feeds(spark, "IF(id % 3 = 0, 0, id)")
    orphan_metrics = (0, 0, 0, NUM_ROWS * 2 // 3 + 1, NUM_ROWS, 2 * NUM_ROWS, 0, False)
    valid_metrics = (0, 0, 0, 0, 0, 0, 0, True)
    expected = {
        "sales_prices": orphan_metrics,
        "sales_shelves": orphan_metrics,
        "prices_shelves": valid_metrics,
    }
    expected["shelves_sales"] = (0, 0, 1, 0, 0, 0, 0, False)
    assert_rows_equal(
        keys.audit_joins(relationships),
        [(name, *metrics) for name, metrics in expected.items()],
    )
    assert max(_get_partition_sizes(key_usage(relationships))) < MAX_ROWS_PER_TASK


def test_latest_price_audit_of_large_store_has_bounded_partition_sizes(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    price_files = spark.range(NUM_ROWS + 1000).selectExpr(
        "'S1' AS store_id",
        f"string(id % {NUM_ROWS}) AS sku",
        "id AS price_cents",
        f"IF(id < {NUM_ROWS}, 2, 1) AS file_version",
    )
    relationships = keys.feed_relationships(
        table(spark, "scans", []), table(spark, "shelf_days", []), price_files
    )
    (prices_shelves,) = (
        relationship
        for relationship in relationships
        if relationship.name == "prices_shelves"
    )
    assert_rows_equal(
        keys.audit_joins([prices_shelves]),
        [("prices_shelves", 0, 0, 0, NUM_ROWS, NUM_ROWS, 0, 0, False)],
    )
    assert max(_get_partition_sizes(prices_shelves.source.rows)) < MAX_ROWS_PER_TASK


def _generate_shelf_days(spark):
    """Generate synthetic 60-day series ending on 2026-11-30, each with constant daily unit sales."""
    return spark.range(NUM_ROWS).selectExpr(
        "string(id DIV 6000) AS store_id",
        "string(id DIV 60) AS sku",
        "date_sub(DATE '2026-11-30', int(id % 60)) AS sale_date",
        "int(id DIV 60 % 9) AS units",
        "id % 11 = 0 AS on_promo",
        "100 AS price_cents",
    )


def test_each_series_stays_in_one_partition_of_bounded_size(spark):
    shelf_days = distinct_shelf_days_by_series(_generate_shelf_days(spark), "units")
    sizes = _get_partition_sizes(shelf_days)
    assert sum(sizes) == NUM_ROWS and max(sizes) < MAX_ROWS_PER_TASK
    assert (
        shelf_days.select("sku", F.spark_partition_id()).distinct().count()
        == NUM_ROWS // 60
    )


def test_forecast_scores_cover_all_series_with_bounded_task_sizes(spark):
    forecasts = learned.forecast_demand(
        _generate_shelf_days(spark), date(2026, 11, 17), date(2026, 11, 30)
    )
    scores = learned.evaluate_forecasts(forecasts).first()
    assert scores.days == NUM_ROWS // 60 * 14 and scores.mae < 1e-6
    # Each feature preparation task wrote one file, so rows per file equals rows per task.
    assert (
        max(spark.read.parquet(file).count() for file in forecasts.inputFiles())
        < MAX_ROWS_PER_TASK
    )


def test_large_input_partition_is_sorted_across_multiple_tasks(spark, plans):
    assert (
        distinct_shelf_days_by_series(
            _generate_shelf_days(spark).coalesce(1), "units"
        ).count()
        == NUM_ROWS
    )
    assert NUM_ROWS / max(plans.sorting_tasks()) < MAX_ROWS_PER_TASK
