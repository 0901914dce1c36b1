from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    table,
    collect_tuples,
)
from tillhouse.pricing import books, jobs, markdowns, offers, shelf
from tillhouse.registry import get_job_sql_statements
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import open_warehouse


def _make_daily_rows(**columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [
        row | dict(sale_date=date(2026, 3, 1) + timedelta(days=n))
        for n, row in enumerate(rows)
    ]


def test_price_dip_cannot_start_on_last_row_of_previous_dip(spark):
    prices = [10, 8, 8, 9, 11, 7, 12, 6, 5, 9, 9, 4]
    dips = markdowns.find_price_dips(
        table(spark, "shelf_days", _make_daily_rows(price_cents=prices))
    )
    actual = collect_tuples(
        dips, "dip_no", "days", "before_cents", "promo_cents", "back_cents"
    )
    assert actual == [(1, 5, 10, 8, 11), (2, 4, 12, 5, 9)]


def test_markdown_plan_is_reproducible_for_past_date(spark):
    days = _make_daily_rows(
        units=[100, *[2] * 7, 100, 100],
        on_hand=[5] * 10,
        sell_by=[date(2026, 3, 11)] * 10,
    )
    plan = markdowns.plan_markdowns(table(spark, "shelf_days", days), date(2026, 3, 9))
    assert collect_tuples(plan, "days_left", "expected_to_sell", "action") == [
        (2, 4, "25% off")
    ]


def test_markdown_measures_default_to_shelf_price_and_round_before_multiplying(spark):
    lines = frame(
        spark, "price_cents int, cost_cents int, units bigint", [(105, 96, 10)]
    )
    assert collect_tuples(lines.agg(*markdowns.markdown_measures())) == [
        (10, 1050, 90, 0)
    ]
    assert collect_tuples(lines.agg(*markdowns.markdown_measures(10))) == [
        (10, 950, -10, 1)
    ]


def test_basket_totals_support_arbitrary_layer_precedence(spark):
    prices = frame(
        spark,
        "layer string, sku string, price_cents int",
        [("x", "A", 1), ("y", "A", 20), ("y", "B", 300)],
    )
    scans = table(spark, "scans", [dict(sku="A"), dict(sku="B")])
    totals = books.compute_basket_totals(
        scans, prices, {"a": ["absent", "x", "y"], "b": ["y", "x"], "c": ["x"]}
    )
    assert collect_tuples(totals, "a_cents", "b_cents", "c_cents", "c_unpriced") == [
        (301, 320, 1, 1)
    ]


def test_as_of_prices_from_history_match_raw_feed(spark, awkward):
    from_history = collect_tuples(
        jobs.sale_price_beliefs(spark, awkward), "sku", "sale_date", "price_cents"
    )
    assert from_history == collect_tuples(
        jobs.price_as_of_audit(spark, awkward), "sku", "sale_date", "then_cents"
    )


def test_upsert_handles_out_of_order_and_split_files(spark, awkward):
    price_files = read_table(spark, awkward, "price_files")
    warehouse = open_warehouse(spark)
    for batch_filter in (
        "file_version >= 9 AND price_cents < 90",
        "file_version >= 5",
        "file_version < 5",
    ):
        shelf.merge_price_files(warehouse, price_files.filter(batch_filter))
    assert_matches_sql(
        shelf.read_latest_prices(warehouse),
        get_job_sql_statements()["shelf_price_upsert"],
        awkward,
    )


def test_upsert_does_not_rewrite_files_for_unchanged_prices(spark):
    warehouse = open_warehouse(spark)

    def merge(version):
        shelf.merge_price_files(
            warehouse, table(spark, "price_files", [dict(file_version=version)])
        )
        return collect_tuples(
            warehouse.read(shelf.LATEST_PRICES_TABLE).select(
                "*", F.col("_metadata.file_path")
            )
        )

    assert merge(1) == merge(1) == merge(2)


def test_change_feed_replay_reconstructs_latest_price_lists(spark, awkward):
    price_files = read_table(spark, awkward, "price_files")
    prices = {}
    changelog = collect_tuples(
        shelf.price_changes(price_files),
        "commit_no",
        "log_type",
        "store_id",
        "sku",
        "price_cents",
    )
    for _, change_type, store, sku, cents in changelog:
        if change_type == "DELETE":
            assert prices.pop((store, sku)) == cents
        else:
            prices[store, sku] = cents
    listings = collect_tuples(shelf.deduplicate_listings(price_files))
    latest_versions = {store: version for store, version, _, _ in listings}
    assert prices == {
        (store, sku): cents
        for store, version, sku, cents in listings
        if version == latest_versions[store]
    }


def _build_priced_lines(spark, scans, prices, stores, slots=()):
    prices_df = frame(spark, "layer string, sku string, price_cents int", prices)
    offers_df = offers.distinct_offers(
        table(spark, "flyers", [dict(slots=list(slots))])
    )
    return offers.priced_lines(
        table(spark, "scans", scans),
        prices_df,
        table(spark, "stores", stores),
        offers_df,
    )


def test_pricing_falls_back_on_missing_prices_and_handles_nulls_and_duplicates(
    spark, many_partitions
):
    # Synthetic data: a duplicate store, and scans and prices with null fields.
    regions = [
        ("S1", "north"),
        ("S2", "north"),
        ("S3", None),
        ("S4", "south"),
        ("S4", "south"),
        (None, "north"),
    ]
    prices = [
        ("chain", "A", 100),
        ("region:north", "A", 90),
        ("store:S1", "A", 80),
        ("store:S2", "A", None),
    ]
    prices += [
        ("store:S9", "B", 50),
        ("promo", "C", 1),
        ("chain", None, 2),
        (None, "A", 3),
    ]
    sales = [
        *((store, "A") for store in ("S1", "S2", "S3", "S4", "S9", None)),
        ("S9", "B"),
        ("S1", "B"),
    ]
    sales += [("S1", "C"), ("S1", None)]
    scans = [
        dict(scan_id=n, store_id=store, sku=sku) for n, (store, sku) in enumerate(sales)
    ]
    scans += [
        scans[0],
        scans[0] | dict(qty=2),
        scans[1] | dict(qty=None),
        scans[2] | dict(qty=3, voided=None),
    ]
    stores = [dict(store_id=store, region=region) for store, region in regions]
    lines = _build_priced_lines(
        spark, scans, prices, stores, [dict(sku="B", kind="off", amount=5, min_qty=1)]
    )
    assert collect_tuples(lines, "store_id", "sku", "gross", "discount") == [
        ("S1", "A", 80, 0),
        ("S1", "A", 160, 0),
        ("S2", "A", 90, 0),
        ("S3", "A", 100, 0),
        ("S4", "A", 100, 0),
        ("S4", "A", 100, 0),
        ("S9", "A", 100, 0),
        ("S9", "B", 50, 5),
    ]
    assert (
        collect_tuples(
            offers.compute_store_totals(_build_priced_lines(spark, scans, [], []))
        )
        == []
    )


def test_sku_with_many_store_overrides_resolves_all_three_price_layers(
    spark, many_partitions
):
    stores = [dict(store_id=f"S{n}", region=f"R{n % 2}") for n in range(400)]
    prices = [
        ("chain", "A", 1),
        ("region:R1", "A", 2),
        *((f"store:S{n}", "A", 10 + n) for n in range(300)),
    ]
    lines = _build_priced_lines(
        spark, [dict(store_id=f"S{n}", sku="A") for n in range(400)], prices, stores
    )
    assert_rows_equal(
        lines.select("store_id", "gross"),
        [(f"S{n}", 10 + n if n < 300 else 1 + n % 2) for n in range(400)],
    )


def test_lines_are_shuffled_once_for_deduplication_and_once_for_price_join(
    spark, configure, plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    scans = [
        dict(store_id=f"S{store}", sku=f"P{sku}")
        for store in range(40)
        for sku in range(100)
    ]
    prices = [
        (layer, f"P{sku}", 100)
        for layer in ("chain", "region:north", "store:S1")
        for sku in range(100)
    ]
    stores = [dict(store_id=f"S{store}", region="north") for store in range(40)]
    assert len(
        collect_tuples(_build_priced_lines(spark, scans, prices, stores))
    ) == len(scans)
    assert plans.shuffled_rows() < 2.5 * len(scans)
