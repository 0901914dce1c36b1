from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    PhysicalPlanRecorder,
    assert_matches_sql,
    table,
    collect_tuples,
    write_tables,
)
from tillhouse.registry import get_job_sql_statements
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.tables import SCHEMAS, read_table
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.streaming import inventory, jobs, prices, scans
from tillhouse.streaming.sink import start_file_stream


def _apply_batches(warehouse, update, *batches):
    for batch in batches:
        with warehouse.commit() as commit:
            update(commit, batch)


@pytest.mark.parametrize(
    "job, flow",
    [
        ("scan_slots_stream", scans.SLOT_FLOW),
        ("shopping_trips_stream", scans.TRIP_FLOW),
        ("price_files_newest_stream", prices.SHELF_PRICE_FLOW),
        ("price_bitemporal_stream", prices.HISTORY_FLOW),
    ],
)
def test_overlapping_micro_batches_match_batch_result_at_each_step(
    spark, awkward, job, flow
):
    source, update = flow.source, flow.update
    source_df = read_table(spark, awkward, source)
    warehouse = open_warehouse(spark)
    split_expr = (
        "scan_id" if source == "scans" else "abs(price_cents) + ascii(right(sku, 1))"
    )
    for step in (1, 2, 3):
        _apply_batches(
            warehouse,
            update,
            source_df.filter(f"({split_expr}) % 4 IN ({step - 1}, {step})"),
        )
        expected_sql = f"WITH {source} AS (FROM main.{source} WHERE ({split_expr}) % 4 <= {step}) FROM ({get_job_sql_statements()[job]})"
        assert_matches_sql(flow.result(warehouse.snapshot()), expected_sql, awkward)


@pytest.mark.parametrize("published", [False, True])
def test_stream_recovers_from_commit_failure_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, published
):
    original_publish = SharedPath.publish_text
    applied_batches = []

    def failing_publish(path, text):
        if published:
            original_publish(path, text)
        raise InterruptedError("stopped")

    def update(commit, batch):
        applied_batches.append(commit.append("log", batch))

    inbox = str(tmp_path / "inbox")
    warehouse = open_warehouse(spark)
    table(spark, "scans", [dict(scan_id=1)]).write.parquet(inbox)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "publish_text", failing_publish)
        start_file_stream(inbox, SCHEMAS["scans"], warehouse, update).awaitTermination()
    table(spark, "scans", [dict(scan_id=2)]).write.mode("append").parquet(inbox)
    start_file_stream(inbox, SCHEMAS["scans"], warehouse, update).awaitTermination()
    assert collect_tuples(warehouse.read("log"), "scan_id") == [(1,), (2,)]
    assert len(applied_batches) == (2 if published else 3)


def test_live_stream_resumes_after_backfill(spark, tmp_path):
    backfill_dir = write_tables(tmp_path, {"scans": [dict(scan_id=1, qty=1)]})
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_and_collect_units(**options):
        slots = jobs.scan_slots_stream(
            spark, backfill_dir, warehouse_dir=str(tmp_path / "warehouse"), **options
        )
        return collect_tuples(slots, "units")

    assert run_and_collect_units(inbox_dir=str(inbox)) == []
    assert run_and_collect_units() == [(1,)]
    table(spark, "scans", [dict(scan_id=1, qty=1), dict(scan_id=2, qty=10)]).write.mode(
        "append"
    ).parquet(str(inbox))
    assert (
        run_and_collect_units(inbox_dir=str(inbox))
        == run_and_collect_units(inbox_dir=str(inbox))
        == [(11,)]
    )


def test_late_scan_merges_two_trips(spark):
    def make_batch(*minutes):
        rows = [
            dict(scan_id=m, loyalty_id=1, scanned_at=NOON + timedelta(minutes=m))
            for m in minutes
        ]
        return table(spark, "scans", rows)

    warehouse = open_warehouse(spark)
    _apply_batches(warehouse, scans.update_trips, make_batch(0, 90, 300))
    assert warehouse.read(scans.TRIPS_TABLE).count() == 3
    _apply_batches(warehouse, scans.update_trips, make_batch(45, 90))
    assert collect_tuples(warehouse.read(scans.TRIPS_TABLE), "scans", "first_scan") == [
        (1, NOON + timedelta(hours=5)),
        (3, NOON),
    ]


def test_trips_and_slots_handle_scans_across_midnight(spark):
    batches = [
        table(
            spark,
            "scans",
            [
                dict(
                    scan_id=n,
                    loyalty_id=1,
                    scanned_at=NOON + timedelta(hours=12, minutes=minutes),
                )
            ],
        )
        for n, minutes in enumerate([-10, 35, 10])
    ]
    trips_warehouse = open_warehouse(spark)
    slots_warehouse = open_warehouse(spark)
    _apply_batches(trips_warehouse, scans.update_trips, *batches[:2])
    _apply_batches(slots_warehouse, scans.update_slots, *batches)
    assert collect_tuples(trips_warehouse.read(scans.TRIPS_TABLE), "scans") == [(2,)]
    assert collect_tuples(slots_warehouse.read(scans.SLOTS_TABLE), "scans") == [
        (1,),
        (2,),
    ]


def _make_scan(day):
    return dict(scan_id=day, loyalty_id=1, scanned_at=NOON + timedelta(days=day))


def _make_stock_count(day):
    return dict(sale_date=date(2026, 11, day), on_hand=day)


def _make_price_change(day):
    return dict(feed_batch=day, price_cents=day)


@pytest.mark.parametrize(
    "source, row_of, update, target, untouched",
    [
        ("scans", _make_scan, scans.update_slots, scans.SLOTS_TABLE, 2),
        ("scans", _make_scan, scans.update_trips, scans.TRIPS_TABLE, 3),
        (
            "shelf_days",
            _make_stock_count,
            inventory.update_inventory,
            inventory.HISTORY_TABLE,
            2,
        ),
    ],
)
def test_micro_batch_does_not_rewrite_unaffected_history(
    spark, source, row_of, update, target, untouched
):
    warehouse, snapshots = open_warehouse(spark), []
    for days in ([1, 2, 3], [3, 4]):
        _apply_batches(warehouse, update, table(spark, source, map(row_of, days)))
        snapshots.append(
            set(
                collect_tuples(
                    warehouse.read(target).select("*", "_metadata.file_path")
                )
            )
        )
    assert len(snapshots[0] & snapshots[1]) == untouched and len(snapshots[1]) == 4


def _apply_and_diff_files(spark, update, source, target, initial_rows, new_rows):
    """Apply two batches and return the warehouse, plus the target files removed and row count written by the second."""
    warehouse = open_warehouse(spark)
    _apply_batches(
        warehouse,
        update,
        table(spark, source, initial_rows),
        table(spark, source, new_rows),
    )
    files_before, files_after = (
        set(warehouse.snapshot(version).read(target).inputFiles()) for version in (1, 2)
    )
    return (
        warehouse,
        files_before - files_after,
        spark.read.parquet(*(files_after - files_before)).count(),
    )


def test_store_price_file_writes_only_its_rows_and_superseded_loads_are_dropped(spark):
    all_stores = [dict(store_id=f"S{n}") for n in range(200)]
    store_update = [dict(store_id="S1", file_version=2)]
    update = prices.update_shelf_prices
    warehouse, removed, written = _apply_and_diff_files(
        spark, update, "price_files", prices.PRICE_LINES_TABLE, all_stores, store_update
    )
    assert (removed, written) == (set(), 1)
    _apply_batches(
        warehouse,
        update,
        table(spark, "price_files", [row | dict(file_version=3) for row in all_stores]),
    )
    assert warehouse.read(prices.PRICE_LINES_TABLE).count() == 200


def test_price_change_appends_closing_record_without_rewriting_files(spark):
    initial_rows = [
        *map(_make_price_change, (1, 2, 3)),
        *(dict(sku=f"P{n}") for n in range(100)),
    ]
    update = prices.update_price_history
    result = _apply_and_diff_files(
        spark,
        update,
        "price_feed",
        prices.HISTORY_LOG_TABLE,
        initial_rows,
        [_make_price_change(4)],
    )
    assert result[1:] == (set(), 3)


@pytest.mark.parametrize("card, files_removed", [(2, 0), (1, 1)])
def test_late_scan_rewrites_at_most_its_trip_date_partition(spark, card, files_removed):
    late_scans = [_make_scan(1) | dict(scan_id=99, loyalty_id=card)]
    _, removed, written = _apply_and_diff_files(
        spark,
        scans.update_trips,
        "scans",
        scans.TRIPS_TABLE,
        map(_make_scan, range(9)),
        late_scans,
    )
    assert (len(removed), written) == (files_removed, 1)


def test_late_snapshot_is_recorded_as_rejected_once(spark):
    warehouse = open_warehouse(spark)
    batch_days = ([1, 3], [1, 2], [2])
    batches = (
        table(spark, "shelf_days", map(_make_stock_count, days)) for days in batch_days
    )
    _apply_batches(warehouse, inventory.update_inventory, *batches)
    assert collect_tuples(
        warehouse.read(inventory.REJECTED_SNAPSHOTS_TABLE), "sale_date", "on_hand"
    ) == [(date(2026, 11, 2), 2)]
    assert collect_tuples(warehouse.read(inventory.HISTORY_TABLE), "on_hand") == [
        (1,),
        (3,),
    ]


def test_superseded_versions_are_closed_and_restored_interval_gets_new_row(spark):
    oct_1 = date(2026, 10, 1)
    oct_10 = date(2026, 10, 10)
    changes = [(1, oct_1, 100), (2, oct_10, 80), (5, oct_10, 100), (6, oct_1, 100)]
    batches = [
        table(
            spark, "price_feed", [dict(feed_batch=n, effective_date=d, price_cents=c)]
        )
        for n, d, c in changes
    ]
    warehouse = open_warehouse(spark)
    _apply_batches(warehouse, prices.update_price_history, *batches)
    history = prices.price_history(warehouse.snapshot())
    assert collect_tuples(
        history, "from_batch", "to_batch", "start_date", "end_date", "price_cents"
    ) == [
        (1, 2, oct_1, None, 100),
        (2, 5, oct_1, oct_10, 100),
        (2, 5, oct_10, None, 80),
        (5, None, oct_1, None, 100),
    ]


def test_price_history_handles_duplicates_conflicts_nulls_and_empty_batches(
    spark, many_partitions
):
    oct_1 = date(2026, 10, 1)
    oct_10 = date(2026, 10, 10)
    price_cut = dict(feed_batch=2, effective_date=oct_10, price_cents=80)
    # Synthetic price changes, each with one null field.
    incomplete_rows = [
        dict(sku=None),
        dict(layer=None),
        dict(sku="B", price_cents=None),
        dict(sku="C", effective_date=None),
    ]
    batches = [
        [
            {},
            {},
            price_cut,
            price_cut | dict(price_cents=70),
            dict(feed_batch=4, price_cents=110),
            *incomplete_rows,
        ],
        [],
        [
            price_cut,
            price_cut | dict(price_cents=60),
            dict(sku="D", feed_batch=None),
            *incomplete_rows,
        ],
        [
            price_cut | dict(price_cents=90),
            dict(sku="B", price_cents=5),
            price_cut | dict(sku="B", price_cents=None),
        ],
    ]
    warehouse = open_warehouse(spark)
    _apply_batches(
        warehouse,
        prices.update_price_history,
        *(table(spark, "price_feed", rows) for rows in batches),
    )
    history = prices.price_history(warehouse.snapshot())
    assert collect_tuples(
        history,
        "sku",
        "from_batch",
        "to_batch",
        "start_date",
        "end_date",
        "price_cents",
    ) == [
        ("A", 1, 2, oct_1, None, 100),
        ("A", 2, None, oct_10, None, 90),
        ("A", 2, 4, oct_1, oct_10, 100),
        ("A", 4, None, oct_1, oct_10, 110),
        ("B", 1, 2, oct_1, None, 5),
        ("B", 2, None, oct_1, oct_10, 5),
        ("B", 2, None, oct_10, None, None),
        ("C", 1, None, None, None, 100),
    ]


def test_new_feed_batch_does_not_shuffle_closed_history(spark, many_partitions):
    initial_rows = [
        _make_price_change(batch) | dict(sku=f"P{n}")
        for n in range(20)
        for batch in range(1, 51)
    ]
    new_rows = [_make_price_change(51) | dict(sku=f"P{n}") for n in range(20)]
    warehouse = open_warehouse(spark)
    _apply_batches(
        warehouse, prices.update_price_history, table(spark, "price_feed", initial_rows)
    )
    plans = PhysicalPlanRecorder(spark)
    _apply_batches(
        warehouse, prices.update_price_history, table(spark, "price_feed", new_rows)
    )
    # Earlier changes are shuffled twice: once to select them and once to aggregate them into the initial state.
    assert plans.shuffled_rows() < 3 * len(initial_rows)
    assert prices.price_history(warehouse.snapshot()).count() == len(
        initial_rows
    ) + len(new_rows)


def test_price_history_handles_out_of_order_feed_batches(spark, awkward):
    feed = read_table(spark, awkward, "price_feed")
    warehouse = open_warehouse(spark)
    batches = [
        feed.filter(F.col("feed_batch").between(*bounds))
        for bounds in ((46, 60), (3, 45), (1, 2))
    ]
    _apply_batches(warehouse, prices.update_price_history, *batches)
    assert_matches_sql(
        prices.price_history(warehouse.snapshot()),
        get_job_sql_statements()["price_bitemporal_stream"],
        awkward,
    )


def test_inventory_skips_applied_snapshots_and_tracks_progress_per_store(
    spark, awkward
):
    shelf_days = read_table(spark, awkward, "shelf_days")
    warehouse = open_warehouse(spark)
    batch_filters = [
        "sale_date < '2026-11-10'",
        "store_id = 'S1' AND sale_date < '2026-11-20'",
        "true",
        "sale_date = '2026-11-05'",
    ]
    _apply_batches(
        warehouse, inventory.update_inventory, *map(shelf_days.where, batch_filters)
    )
    assert_matches_sql(
        warehouse.read(inventory.HISTORY_TABLE),
        get_job_sql_statements()["inventory_history_stream"],
        awkward,
    )
