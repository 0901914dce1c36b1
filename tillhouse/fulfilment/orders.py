"""Pick totals and delivery deadlines for web orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import array_leaves, json_string, parse_json_fields
from tillhouse.functions.numbers import total, as_long
from tillhouse.functions.text import to_integer
from tillhouse.functions.times import (
    is_valid_timezone,
    seconds_between,
    to_utc,
    to_local_time,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.expressions import with_columns_once

# A manifest is usually nested as totes, bags and items.
EXPECTED_NESTING_DEPTH = 3


def _parse_leaf(leaf: Column) -> Column:
    is_object = leaf["value"].startswith("{")
    item = parse_json_fields(
        F.when(is_object, leaf["value"]),
        "sku variant, qty string, price_cents string, subs variant",
    )
    return F.struct(leaf["depth"].alias("depth"), item.alias("item"))


def _sum_product(items_col: str, *fields: str) -> Column:
    """Sum the product of integer fields over the items, treating values that aren't 32-bit integer literals as 0."""

    def add_product(acc: Column, item: Column) -> Column:
        product = as_long(1)
        for field in fields:
            product *= F.coalesce(to_integer(item[field], "int"), F.lit(0))
        return acc + product

    return F.aggregate(items_col, as_long(0), add_product)


def compute_manifest_totals(web_orders: DataFrame) -> DataFrame:
    """Flatten each order's manifest, at any nesting depth, and compute its item counts and total value.

    ``fixed_items`` counts only the items at the expected depth (totes, bags, items), as a fixed-schema reader would.
    """
    orders = web_orders.select("order_id", "doc").distinct()
    parsed = with_columns_once(
        orders, found=F.transform(array_leaves("doc", "totes"), _parse_leaf)
    )
    leaves = F.coalesce("found", F.array())

    def count_elements(values: Column) -> Column:
        return F.size(values).cast("long")

    fixed_depth_items = F.filter(
        leaves,
        lambda leaf: leaf["item"].isNotNull()
        & (leaf["depth"] == EXPECTED_NESTING_DEPTH),
    )
    return parsed.withColumn("items", F.array_compact(leaves["item"])).select(
        "order_id",
        F.col("found").isNull().alias("no_totes"),
        count_elements(leaves).alias("flat_items"),
        (count_elements(leaves) - F.size("items")).alias("non_objects"),
        count_elements(F.array_compact("items.subs")).alias("items_with_subs"),
        _sum_product("items", "qty").alias("units"),
        _sum_product("items", "qty", "price_cents").alias("value_cents"),
        F.array_join(F.transform("items.sku", json_string), ",").alias("sku_sequence"),
        count_elements(fixed_depth_items).alias("fixed_items"),
    )


def price_remaining_picks(web_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Drop each order's voided trailing picks and price the rest. An out-of-range void count produces nulls."""
    void_count = F.zeroifnull("voids")
    remaining_picks = F.when(
        void_count.between(0, F.array_size("picks")),
        F.slice("picks", 1, F.array_size("picks") - void_count),
    )
    orders = web_orders.select("order_id", remaining_picks.alias("kept")).distinct()
    order_totals = (
        lookup_join(
            orders.select("order_id", F.explode("kept").alias("sku")),
            products.select("sku", "price_cents"),
            "sku",
        )
        .groupBy("order_id")
        .agg(total("price_cents").alias("cents"), F.count("price_cents").alias("known"))
    )
    item_count = F.array_size("kept")
    return orders.join(order_totals, "order_id", "left").select(
        "order_id",
        "kept",
        item_count.alias("items"),
        F.when(item_count.isNotNull(), F.zeroifnull("cents")).alias("total_cents"),
        (item_count - F.zeroifnull("known")).cast("int").alias("unknown_items"),
    )


def compute_order_deadlines(web_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each order's deadline and next-day pickup time in its store's time zone.

    ``promise_hours`` is elapsed time and is added in UTC; pickup is at the same local time the next day. The two kinds
    of arithmetic differ across DST transitions: ``off_if_naive`` flags deadlines that naive local-time arithmetic gets
    wrong, and ``second_pass`` flags those in the second occurrence of an ambiguous hour. Stores without a valid time
    zone are excluded.
    """
    tz = F.col("time_zone")
    placed_local = F.col("placed_local")
    one_day = F.expr("INTERVAL '1' DAY")
    store_timezones = stores.filter(is_valid_timezone(stores.sparkSession, tz)).select(
        "store_id", "time_zone"
    )
    orders = (
        web_orders.select("order_id", "store_id", "placed_local", "promise_hours")
        .dropna()
        .distinct()
    )
    promise_interval = F.expr("INTERVAL '1' HOUR") * F.col("promise_hours")
    day_start = placed_local.cast("date").cast("timestamp_ntz")
    due_utc = F.col("due_utc")
    due_local = F.col("due_local")
    return (
        lookup_join(orders, store_timezones, "store_id", "inner")
        .withColumns(
            {
                "placed_utc": to_utc(placed_local, tz),
                "pickup_utc": to_utc(placed_local + one_day, tz),
            }
        )
        .withColumn("due_utc", F.col("placed_utc") + promise_interval)
        .withColumn("due_local", to_local_time(due_utc, tz))
        .select(
            "order_id",
            "placed_utc",
            due_utc,
            due_local,
            (due_local != placed_local + promise_interval).alias("off_if_naive"),
            (to_utc(due_local, tz) != due_utc).alias("second_pass"),
            "pickup_utc",
            (seconds_between(F.col("placed_utc"), F.col("pickup_utc")) / 3600).alias(
                "hours_to_pickup"
            ),
            (
                seconds_between(to_utc(day_start, tz), to_utc(day_start + one_day, tz))
                / 3600
            ).alias("hours_in_day"),
        )
    )
