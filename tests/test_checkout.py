import ipaddress
import json
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.awkward import PAYLOADS, PRODUCT_PAYLOADS
from tests.support import (
    NOON,
    build_arrow_table,
    assert_rows_equal,
    frame,
    read_raw_rows,
    table,
    collect_tuples,
)
from tillhouse.checkout import devices, jobs, lanes, payloads, receipts
from tillhouse.functions.json_values import is_json
from tillhouse.functions.named import register_functions
from tillhouse.sources.tables import from_arrow
from tillhouse.sources.warehouse import open_warehouse


def test_counter_reset_adds_no_items_and_unchanged_reading_is_not_a_reset(spark):
    counters = [100, 130, 130, None, 5, 25]
    events = [
        dict(scan_counter=n, read_at=NOON + timedelta(minutes=i))
        for i, n in enumerate(counters)
    ]
    events.append(dict(lane=2, scan_counter=7))
    result = lanes.count_items_per_lane(table(spark, "lane_events", events))
    assert_rows_equal(
        result, [("S1", 1, 5, 1, 50, 30, 125), ("S1", 2, 1, 0, None, None, 0)]
    )


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT barcode_status('4006381333931'), barcode_status('4006381333932'), barcode_status('123'),"
        " cases_to_pick(-1, 12, 6), cases_to_pick(12, 12, 6), cases_to_pick(0, 12, 0), pack_size('2 x 0.5 kg').base_qty"
    ).first()
    assert tuple(row) == ("valid", "bad_check_digit", "bad_length", 3, 0, None, 1000)


def test_from_arrow_preserves_null_prices_and_loyalty_ids(spark):
    export = build_arrow_table(
        "scans",
        [
            dict(unit_cents=None, loyalty_id=2**60 + 1),
            dict(lane=2, unit_cents=5, sku="A"),
        ],
    )
    scans = from_arrow(spark, export, "scans")
    assert collect_tuples(scans, "loyalty_id") == [(None,), (2**60 + 1,)]
    assert_rows_equal(
        lanes.summarise_lane_sales(scans),
        [("S1", 1, 1, 1, None, 1, 1, 0), ("S1", 2, 1, 1, 5, 0, 0, 1)],
    )


def _try_parse(parse, text):
    try:
        return parse(text) if text and "%" not in text else None
    except ValueError:
        return None


def test_device_audit_matches_brute_force_subnet_lookup(spark, folder):
    networks = [
        (-network.prefixlen, store["store_id"], network)
        for store in read_raw_rows(folder, "stores")
        for cidr in store["subnets"] or []
        if (network := _try_parse(ipaddress.ip_network, cidr))
        and re.search(r"/\d+$", cidr)
    ]
    expected = []
    for store_id, lane, raw_ip in {
        (e["store_id"], e["lane"], e["raw_ip"])
        for e in read_raw_rows(folder, "lane_events")
    }:
        address = _try_parse(ipaddress.ip_address, raw_ip)
        if address is None:
            expected.append((store_id, lane, raw_ip, None, None, "bad_ip"))
            continue
        owner = min(
            (
                (rank, owner_id)
                for rank, owner_id, subnet in networks
                if address in subnet
            ),
            default=(0, None),
        )[1]
        status = (
            "unknown_network"
            if owner is None
            else "ok" if owner == store_id else "wrong_store"
        )
        expected.append((store_id, lane, raw_ip, address.version, owner, status))
    assert_rows_equal(jobs.lane_device_audit(spark, folder).drop("ip"), expected)


def test_ip_addresses_are_canonicalized(spark):
    expected_ips = {
        "FD00:0000:0:1:0:0:0:000A": "fd00:0:0:1::a",
        "1:0:0:2:0:0:3:4": "1::2:0:0:3:4",
        "1:0:2:3:4:5:6:7": "1:0:2:3:4:5:6:7",
        "::FFFF:A00:1": "::ffff:10.0.0.1",
        "10.0.0.1": "10.0.0.1",
        "10.0.0.01": None,
    }
    events = table(
        spark, "lane_events", [dict(raw_ip=raw_ip) for raw_ip in expected_ips]
    )
    assert (
        dict(
            collect_tuples(
                devices.audit_devices(events, table(spark, "stores", [])),
                "raw_ip",
                "ip",
            )
        )
        == expected_ips
    )


def test_is_json_matches_strict_parser_on_all_prefixes_and_suffixes(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_strict_json(text):
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    # Synthetic edge cases, most of them intentionally malformed.
    edge_cases = [
        '{"a": "\\x"}',
        '{"a": "\t"}',
        '{"a": 1, "a": 2}',
        "[1.]",
        "[+1]",
        "[-]",
        "[1e999]",
        "/**/1",
        '1],"x":[1',
    ]
    documents = [text for text in PAYLOADS + PRODUCT_PAYLOADS + edge_cases if text]
    fragments = {
        part
        for text in documents
        for offset in range(len(text))
        for part in (text[:offset], text[offset:])
    }
    result = frame(spark, "text string", [(text,) for text in fragments]).select(
        "text", is_json(F.col("text"))
    )
    assert_rows_equal(result, [(text, is_strict_json(text)) for text in fragments])


def test_duplicate_payload_key_uses_last_value(spark):
    warehouse = open_warehouse(spark)
    events = table(
        spark, "lane_events", [dict(payload='{"qty": 1, "qty": 4}'), dict(payload="{")]
    )
    payloads.split_events(warehouse, events)
    assert collect_tuples(
        payloads.build_payload_report(warehouse), "status", "units"
    ) == [("clean", 4), ("quarantined", None)]
    assert collect_tuples(warehouse.read(payloads.QUARANTINE_TABLE)) == [(2, "S1", "{")]


@pytest.mark.parametrize(
    "line, item",
    [
        ("OAT MILK 1.5L 2 @ 3.39", ("packed", "OAT MILK", "1.5", "L", 2, 339, 678)),
        ("NO. 2 ROLLS 3 @ 1.00", ("packed", "NO. 2 ROLLS", None, None, 3, 100, 300)),
        ("PLUMS 0.50 LB @ 1.01/LB", ("weighed", "PLUMS", "0.50", "LB", 1, 101, 51)),
        ("PLUMS 0.50 LB@1.01/LB", ("unparsed", None, None, None, None, None, None)),
    ],
)
def test_parses_receipt_line_formats(spark, line, item):
    files = table(
        spark, "drop_files", [dict(path="receipts/r.txt", content=f"\n{line}")]
    )
    assert_rows_equal(
        receipts.parse_receipts(files), [("receipts/r.txt", 2, *item, item[-1] or 0)]
    )
