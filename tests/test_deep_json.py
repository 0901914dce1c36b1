"""Test that valid JSON parses at any nesting depth. All documents are synthetic, some intentionally malformed."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import frame, table, collect_tuples
from tillhouse.catalog.upkeep import strip_payload_nulls
from tillhouse.checkout.payloads import build_payload_report, split_events
from tillhouse.fulfilment.orders import compute_manifest_totals
from tillhouse.functions.json_values import is_json
from tillhouse.governance.operations import attribute_statements
from tillhouse.sources.warehouse import open_warehouse


def nested(inner, depth=1001):
    return "[" * depth + inner + "]" * depth


def test_is_json_strictly_validates_deeply_nested_documents(spark):
    valid = [
        "",
        '{"K": "S", "V" : [1, -2.5e3, true, null], "": {}}',
        '"\\u00e9\\"]"',
        "1,\n2",
        "9" * 2000,
    ]
    invalid = ["01", "1 2", "1,", ",1", "V", "NaN", "[", "[}"]
    invalid += ['{"a"}', '{"a": 1,}', '"a": 1', "{1: 2}", '"\\x"', '"\t"']
    documents = frame(
        spark,
        "n int, text string",
        enumerate([*map(nested, valid + invalid), nested("") + "1", None]),
    )
    result = collect_tuples(documents.select("n", is_json(F.col("text"))))
    assert [is_valid for _, is_valid in result] == [True] * len(valid) + [False] * (
        len(invalid) + 2
    )


def test_deeply_nested_lane_payload_is_counted_as_clean(spark):
    warehouse = open_warehouse(spark)
    payload = f'{{"trace": {nested("1")}, "lane": 3, "qty": 2, "price": 1.5}}'
    split_events(warehouse, table(spark, "lane_events", [dict(payload=payload)]))
    assert collect_tuples(build_payload_report(warehouse)) == [
        ("S1", "clean", 3, 1, 2, Decimal(3))
    ]


def test_strips_nulls_from_deeply_nested_product_payload(spark):
    payload = f'{{"labels": ["a", null, {nested("null")}], "packaging": "tin"}}'
    result = strip_payload_nulls(
        table(spark, "products", [dict(sku="A", payload=payload)])
    ).drop("payload")
    assert collect_tuples(result) == [
        ("A", f'{{"labels":["a",{nested("")}],"packaging":"tin"}}', 2, 0, 2, 3, True)
    ]


def test_extracts_manifest_items_from_deeply_nested_arrays(spark):
    item = f'{{"subs": {nested("{}", 3000)}, "sku": "A", "qty": 2, "price_cents": 50}}'
    orders = table(
        spark,
        "web_orders",
        [dict(doc=f'{{"totes": 1, "t\\u006ftes": {nested(item + ", 7", 12_000)}}}')],
    )
    assert collect_tuples(compute_manifest_totals(orders)) == [
        (1, False, 2, 1, 1, 2, 100, "A", 0)
    ]


def test_tag_length_limit_applies_only_to_strings_and_duplicate_keys_use_last_value(
    spark,
):
    lines = [
        json.dumps(
            {"tags": {"feature": "close", "store": "list", "note": list(range(100))}}
        ),
        json.dumps({"tags": {"feature": "close", "store": "text", "note": "x" * 129}}),
        '{"tags": {"feature": "open", "store": "first", "feature": "close", "store": "last"}}',
        f'{{"tags": {{"note": {nested("")}, "feature": "close", "store": "deep"}}}}',
    ]
    files = table(
        spark, "drop_files", [dict(path="queries/a.jsonl", content="\n".join(lines))]
    )
    result = collect_tuples(
        attribute_statements(files, "close"), "store", "bad_statements"
    )
    assert result == [("deep", 0), ("last", 0), ("list", 0), ("text", 1)]
