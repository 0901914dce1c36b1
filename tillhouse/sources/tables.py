"""Schemas, readers and deduplication helpers for the retail chain's raw tables.

Money is in cents, coordinates are metres on a flat grid, and timestamps have no time zone (they are UTC, except
``web_orders.placed_local``).
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.schemas import conform_to_schema
from tillhouse.plans.partitions import repartition_by_keys, compute_partition_count

SCHEMAS = {
    "scans": """
        scan_id bigint, store_id string, lane int, basket_id bigint, channel string, scanned_at timestamp_ntz,
        loaded_at timestamp_ntz, sku string, barcode string, qty int, unit_cents int, voided boolean,
        loyalty_id bigint""",
    "products": """
        sku string, barcode string, name string, brand string, department string, category string, aisle string,
        kind string, variant string, description string, pack_label string, pack_g int, price_cents int,
        promo_cents int, cost_cents int, tax_bp int, organic boolean, nutri_grade string, health_score int,
        high_risk_additives int, in_stock boolean, shelf_level int, facings int, listed_on date, weekly_units double,
        ingredients string, allergens array<string>, badges array<string>, substitutes array<string>, payload string,
        tag_en string, tag_es string, es_keywords string, embedding array<float>""",
    "products_next": "sku string, name string, aisle string, description string, price_cents int",
    "stores": """
        store_id string, name string, region string, time_zone string, x_m int, y_m int, owner string,
        cost_center string, retention_days int, surplus_cases int, short_cases int, subnets array<string>,
        roads array<struct<to_store string, minutes int>>""",
    "homes": "home_id bigint, x_m int, y_m int, loyalty_id bigint, emailed boolean",
    "flyers": """
        flyer_id bigint, name string, x1 int, y1 int, x2 int, y2 int, households int,
        slots array<struct<sku string, kind string, amount int, min_qty int>>""",
    "lane_events": """
        event_id bigint, store_id string, lane int, read_at timestamp_ntz, scan_counter bigint, raw_ip string,
        payload string""",
    "price_files": """
        store_id string, file_version int, sku string, price_cents int, cost_cents int, on_promo boolean,
        sent_at timestamp_ntz, loaded_at timestamp_ntz""",
    "price_feed": "feed_batch int, layer string, sku string, price_cents int, effective_date date",
    "shelf_days": """
        store_id string, sku string, sale_date date, units int, price_cents int, on_promo boolean, on_hand int,
        par int, pack int, sell_by date, forecast_units double, stockout boolean, max_temp_c double,
        foot_traffic int""",
    "drop_files": "path string, store_id string, sent_at timestamp_ntz, loaded_at timestamp_ntz, content string",
    "web_orders": """
        order_id bigint, store_id string, placed_local timestamp_ntz, promise_hours int, doc string,
        picks array<string>, voids int""",
    "shopper_texts": """
        text_id bigint, kind string, store_id string, written_at timestamp_ntz, body string, sku string, issue string,
        sentiment string, problem boolean, embedding array<float>""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def from_arrow(spark: SparkSession, arrow_table: pa.Table, name: str) -> DataFrame:
    """Convert an Arrow table to a DataFrame with the declared schema of table ``name``.

    The data is passed to Spark directly, because going through pandas would turn null integers into NaN.
    """
    return conform_to_schema(spark.createDataFrame(arrow_table), SCHEMAS[name])


def distinct_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate scans, returning ``scan_id`` and ``columns``.

    Re-sent rows are exact duplicates, so a DISTINCT over the required columns removes them. Unlike ``dropDuplicates``
    on the id, it remains a hash aggregate, allows predicate pushdown, and removes duplicates before the shuffle.
    """
    return scans.select("scan_id", *columns).distinct()


def sold_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_scans`, but excluding voided scans."""
    return distinct_scans(scans.where(~F.col("voided")), *columns)


def distinct_shelf_days(shelf_days: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate shelf-days, returning the key (store, SKU, date) and ``columns``."""
    return shelf_days.select("store_id", "sku", "sale_date", *columns).distinct()


def distinct_shelf_days_by_series(shelf_days: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_shelf_days`, but partitioned by store and SKU so per-series steps need no further shuffle.

    Duplicates are removed before a series is collected, which bounds it to one row per calendar day. Input files and
    collected arrays are far smaller than the downstream sorts, so both are partitioned by row count rather than size.
    """
    num_partitions = compute_partition_count(shelf_days)
    # Salt with the input partition id, so that the duplicates of one row aren't all shuffled to the same task.
    salted = shelf_days.select(
        "store_id", "sku", "sale_date", *columns, F.spark_partition_id().alias("_split")
    )
    days = F.collect_set(F.struct("sale_date", *columns)).alias("days")
    series = (
        repartition_by_keys(salted, num_partitions, "store_id", "sku", "_split")
        .groupBy("store_id", "sku")
        .agg(days)
    )
    # If the key order matched the groupBy, Spark could drop this shuffle as redundant and coalesce the partitions.
    return series.repartition(num_partitions, "sku", "store_id").select(
        "store_id", "sku", F.inline("days")
    )
