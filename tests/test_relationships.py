from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from tillhouse.operators.relationships import (
    Cardinality,
    Dataset,
    Relationship,
    audit_relationships,
    find_key_violations,
)
from tillhouse.plans.partitions import repartition_by_keys

SALES_SCHEMA = "store string, sku string, day date, cents int"
FIRST = date(2026, 11, 1)
SECOND = date(2026, 11, 2)


def _make_dataset(spark, rows, schema=SALES_SCHEMA):
    return Dataset(
        repartition_by_keys(frame(spark, schema, rows), 3, "cents"), F.col("cents"), 3
    )


def _make_one_to_one_relationships(source, target, **join_keys):
    return [
        Relationship(name, source, target, key_cols.split(), Cardinality.ONE_TO_ONE)
        for name, key_cols in join_keys.items()
    ]


def test_audit_handles_nulls_and_duplicates_in_keys_with_and_without_date(
    spark, many_partitions
):
    # Synthetic data: duplicate rows, rows with null fields, and an empty SKU.
    sales = [
        ("S", "A", FIRST, 1),
        ("S", "A", FIRST, 1),
        ("S", "A", SECOND, 2),
        ("S", "A", None, 4),
    ]
    sales += [("S", "", None, 8), ("S", None, FIRST, 16), (None, "A", FIRST, None)]
    inventory = [("S", "A", FIRST, 0), ("S", "A", None, 0), ("S", None, FIRST, 0)]
    join_keys = dict(
        store="store",
        shelf="store sku",
        store_day="store day",
        shelf_day="store sku day",
        day="day",
    )
    relationships = _make_one_to_one_relationships(
        _make_dataset(spark, sales), _make_dataset(spark, inventory), **join_keys
    )
    assert_rows_equal(
        audit_relationships(relationships),
        [
            ("store", 1, 1, 1, 0, 0, 0, 64, False),
            ("shelf", 2, 1, 1, 1, 1, 8, 8, False),
            ("store_day", 3, 1, 1, 1, 1, 2, 18, False),
            ("shelf_day", 4, 1, 0, 1, 1, 2, 0, False),
            ("day", 2, 1, 1, 1, 1, 2, 18, False),
        ],
    )
    assert_rows_equal(
        find_key_violations(relationships).filter(
            "problem = 'orphan' OR relationship = 'store'"
        ),
        [
            ("store", "S", 6, 32, 3, "source duplicate"),
            ("store", "S", 6, 32, 3, "duplicate"),
            ("shelf", '["S",""]', 1, 8, 0, "orphan"),
            ("store_day", '["S","2026-11-02"]', 1, 2, 0, "orphan"),
            ("shelf_day", '["S","A","2026-11-02"]', 1, 2, 0, "orphan"),
            ("day", "2026-11-02", 1, 2, 0, "orphan"),
        ],
    )


def test_audit_matches_date_keys_to_strings_and_handles_empty_tables(
    spark, many_partitions
):
    string_dataset = _make_dataset(
        spark, [("S", "A", "2026-11-01", 0)], SALES_SCHEMA.replace("date", "string")
    )
    relationships = _make_one_to_one_relationships(
        _make_dataset(spark, [("S", "A", FIRST, 1)]),
        string_dataset,
        shelf="store sku",
        text="store sku day",
    )
    relationships += _make_one_to_one_relationships(
        _make_dataset(spark, []),
        Dataset(frame(spark, SALES_SCHEMA, [])),
        empty="store day",
        none="store",
    )
    assert_rows_equal(
        audit_relationships(relationships),
        [(r.name, 0, 0, 0, 0, 0, 0, 0, True) for r in relationships],
    )


def test_daily_counts_are_not_reshuffled_for_key_without_date(spark, plans):
    rows = [("S", f"P{n}", FIRST + timedelta(days=n % 30), n) for n in range(1000)]
    relationships = _make_one_to_one_relationships(
        _make_dataset(spark, rows),
        _make_dataset(spark, rows),
        shelf="store sku",
        shelf_day="store sku day",
    )
    assert_rows_equal(
        audit_relationships(relationships),
        [(r.name, 0, 0, 0, 0, 0, 0, 0, True) for r in relationships],
    )
    # Each row of both tables is shuffled twice: once by the input repartition and once as a partial count.
    assert plans.shuffled_rows() < 4.5 * len(rows)
