"""Test physical plan properties that matter at scale but are not visible in results on small data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import frame
from tillhouse.operators.joins import lookup_join, with_group_aggregates
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.plans.partitions import BLOCK_ID_COL, assign_range_blocks
from tillhouse.pricing.offers import priced_lines
from tillhouse.registry import get_all_jobs
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.streaming.sink import start_file_stream


def _get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark, configure):
    """Return data with a third of the rows under one key, and scale the AQE skew thresholds down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    return spark.range(90_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    result_df = (
        lookup_join(skewed, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("last") - F.col("id")))
    )
    result_df.collect()
    assert "skew=true" in _get_physical_plan(result_df)


def test_group_aggregates_use_skew_join_instead_of_window(skewed):
    result_df = with_group_aggregates(
        skewed, ["key"], F.count("*").alias("size")
    ).filter("id < size")
    result_df.collect()
    assert "skew=true" in _get_physical_plan(
        result_df
    ) and "Window" not in _get_physical_plan(result_df)


def test_skew_join_applies_inside_micro_batch(spark, skewed, tmp_path):
    input_dir, plans = str(tmp_path / "inbox"), []

    def process_batch(commit, batch_df):
        result_df = with_group_aggregates(
            batch_df, ["key"], F.count("*").alias("size")
        ).filter("id < size")
        result_df.collect()
        plans.append(_get_physical_plan(result_df))

    skewed.write.parquet(input_dir)
    start_file_stream(
        input_dir, skewed.schema, open_warehouse(spark), process_batch
    ).awaitTermination()
    assert ["skew=true" in plan for plan in plans] == [True]


def test_pricing_uses_skew_join_for_hot_sku(spark, skewed):
    scans = skewed.selectExpr(
        "id AS scan_id", "concat('S', id % 2) AS store_id", "string(key) AS sku"
    )
    scans = scans.selectExpr("*", "scan_id AS basket_id", "1 AS qty", "false AS voided")
    prices = spark.range(5000).selectExpr(
        "'chain' AS layer", "string(id) AS sku", "100 AS price_cents"
    )
    stores = frame(spark, "store_id string, region string", [("S1", "north")])
    offers = frame(
        spark, "sku string, kind string, amount int, min_qty int", [("0", "off", 5, 1)]
    )
    lines = priced_lines(scans, prices, stores, offers)
    assert len(lines.collect()) == 90_000
    assert "ShuffledHashJoin(skew=true)" in _get_physical_plan(lines)


def test_hot_key_spans_multiple_range_blocks(skewed):
    block_sizes = (
        assign_range_blocks(skewed, ["key", "id"]).groupBy(BLOCK_ID_COL).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 9000


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        _get_physical_plan(top_k_per_group(skewed, ["key"], ["id"], 2, "place")),
    )


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("markdown_what_if", "GreaterThanOrEqual(scanned_at", "barcode"),
        ("sales_key_drivers", "LessThan(scanned_at", "loyalty_id"),
        ("store_department_close", "EqualTo(voided", "scanned_at"),
        ("price_as_of_audit", "EqualTo(layer,chain)", "unit_cents"),
        ("markdown_plan", "GreaterThanOrEqual(sale_date", "forecast_units"),
        ("holiday_forecast", "LessThanOrEqual(sale_date", "price_cents"),
        ("receipt_line_parse", "StringStartsWith(path,receipts/)", "loaded_at"),
        ("feed_freshness", "StringStartsWith(path,asn/)", "content"),
        ("feedback_digest", "EqualTo(kind,review)", "body"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample, configure, name, pushed, unread
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    file_scans = "\n".join(
        line
        for line in _get_physical_plan(get_all_jobs()[name](spark, sample)).splitlines()
        if "FileScan" in line
    )
    assert pushed in file_scans and unread not in file_scans


@pytest.mark.parametrize(
    "name, source",
    [
        ("feedback_digest", "shopper_texts"),
        ("flyer_brand_reach", "flyers"),
        ("join_contract_audit", "scans"),
        ("price_book_switch", "scans"),
        ("rolling_store_sales", "shelf_days"),
        ("store_kpis", "scans"),
    ],
)
def test_multi_grain_reports_scan_fact_table_once(
    spark, sample, configure, name, source
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert (
        _get_physical_plan(get_all_jobs()[name](spark, sample)).count(
            f"/{source}.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["delivery_note_ingest", "tote_manifest_flatten", "store_label_cleanup"]
)
def test_python_udfs_run_once_per_row(spark, sample, name):
    assert (
        _get_physical_plan(get_all_jobs()[name](spark, sample)).count("ArrowEvalPython")
        == 1
    )
