import json
import re
from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_raw_rows,
    table,
    collect_tuples,
)
from tillhouse.fulfilment import areas, jobs, lists, substitutes
from tillhouse.registry import get_job_sql_statements
from tillhouse.sources.tables import read_table, read_tables


def _expected_manifest_row(doc):
    try:
        root = json.loads(doc or "", parse_constant=int)
    except ValueError:
        root = None
    totes = root.get("totes") if isinstance(root, dict) else None
    leaves = [] if totes is None else [(0, totes)]
    while any(isinstance(value, list) for _, value in leaves):
        expanded = [
            [(d + 1, x) for x in value] if isinstance(value, list) else [(d, value)]
            for d, value in leaves
        ]
        leaves = [leaf for group in expanded for leaf in group]
    items = [value for _, value in leaves if isinstance(value, dict)]

    def parse_int_field(item, field):
        text = str(item.get(field))
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else 0
        )

    return (
        totes is None,
        len(leaves),
        len(leaves) - len(items),
        sum("subs" in item for item in items),
        sum(parse_int_field(item, "qty") for item in items),
        sum(
            parse_int_field(item, "qty") * parse_int_field(item, "price_cents")
            for item in items
        ),
        ",".join(item["sku"] for item in items if isinstance(item.get("sku"), str)),
        sum(depth == 3 and isinstance(value, dict) for depth, value in leaves),
    )


def test_manifest_totals_match_iterative_flattening(spark, folder):
    documents = {
        order["order_id"]: order["doc"] for order in read_raw_rows(folder, "web_orders")
    }
    expected = [
        (order_id, *_expected_manifest_row(doc)) for order_id, doc in documents.items()
    ]
    assert_rows_equal(jobs.tote_manifest_flatten(spark, folder), expected)


def test_delivery_promises_match_zoneinfo_reference(spark, folder):
    zone_names = available_timezones()
    zones = {
        s["store_id"]: ZoneInfo(s["time_zone"])
        for s in read_raw_rows(folder, "stores")
        if s["time_zone"] in zone_names
    }
    day = timedelta(days=1)
    hour = timedelta(hours=1)
    expected = set()

    def to_utc(wall_clock, zone):
        return wall_clock.replace(tzinfo=zone).astimezone(UTC).replace(tzinfo=None)

    for order in read_raw_rows(folder, "web_orders"):
        if (zone := zones.get(order["store_id"])) and order[
            "promise_hours"
        ] is not None:
            placed_local = order["placed_local"]
            lead_time = order["promise_hours"] * hour
            placed_utc = to_utc(placed_local, zone)
            pickup_utc = to_utc(placed_local + day, zone)
            midnight = datetime.combine(placed_local, time())
            due = (placed_utc + lead_time).replace(tzinfo=UTC).astimezone(zone)
            wall_clock = due.replace(tzinfo=None)
            deadline = (
                placed_utc + lead_time,
                wall_clock,
                wall_clock != placed_local + lead_time,
                due.fold == 1,
            )
            durations = (
                (pickup_utc - placed_utc) / hour,
                (to_utc(midnight + day, zone) - to_utc(midnight, zone)) / hour,
            )
            expected.add(
                (order["order_id"], placed_utc, *deadline, pickup_utc, *durations)
            )
    assert any(row[5] for row in expected)
    assert_rows_equal(jobs.delivery_promises(spark, folder), expected)


def test_parses_shopping_list_quantities(spark):
    cases = {
        "Three 250g packs": (750, "g"),
        "half a dozen": (6, "each"),
        "milk": (1, "each"),
        "!": (None, None),
    }
    texts = table(
        spark, "shopper_texts", [dict(kind="list", body=body) for body in cases]
    )
    assert [
        row[1:] for row in collect_tuples(lists.parse_list_quantities(texts))
    ] == list(cases.values())


def test_delivery_coverage_is_translation_invariant(spark, awkward):
    locations = read_tables(spark, awkward, "homes", "stores")
    shifted = [
        df.withColumns({"x_m": F.col("x_m") - 1237, "y_m": F.col("y_m") + 999_983})
        for df in locations
    ]
    assert collect_tuples(
        areas.compute_delivery_coverage(*shifted, 2500)
    ) == collect_tuples(areas.compute_delivery_coverage(*locations, 2500))


def test_tiled_substitute_search_matches_brute_force(spark, folder):
    result = substitutes.find_nearest_in_stock(
        read_table(spark, folder, "products"), tile_items=5
    )
    assert_matches_sql(result, get_job_sql_statements()["nearest_substitutes"], folder)


@pytest.mark.parametrize("max_hops", [1, 3])
def test_chain_offers_select_closest_price_through_high_degree_hub(spark, max_hops):
    prices = range(0, 30_000, 10)
    in_stock = [
        dict(sku=f"S{cents:05d}", price_cents=cents, in_stock=True) for cents in prices
    ]
    hub = dict(
        sku="hub",
        price_cents=15,
        in_stock=False,
        substitutes=[product["sku"] for product in in_stock],
    )
    out_of_stock = [
        dict(
            sku=f"W{cents:05d}",
            price_cents=cents - 4,
            in_stock=False,
            substitutes=["hub"],
        )
        for cents in prices
    ]
    offers = substitutes.find_chain_offers(
        table(spark, "products", [*in_stock, hub, *out_of_stock]), max_hops
    )
    expected_via_hub = [
        (f"W{cents:05d}", *((f"S{cents:05d}", 2, 4) if max_hops > 1 else [None] * 3))
        for cents in prices
    ]
    assert_rows_equal(offers, [("hub", "S00010", 1, 5), *expected_via_hub])
