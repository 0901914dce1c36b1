import hashlib
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import NOON, assert_rows_equal, table, collect_tuples, write_tables
from tillhouse.sales import jobs, products, rollup, stores
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Commit, Warehouse, open_warehouse


def test_filtered_daily_run_overwrites_table_with_matching_rows(
    spark, awkward, tmp_path
):
    all_rows = collect_tuples(
        jobs.store_daily_sales(spark, awkward, warehouse_dir=str(tmp_path))
    )
    start = date(2026, 11, 23)
    jobs.store_daily_sales(
        spark,
        awkward,
        store_pattern="S%",
        start_date=start,
        warehouse_dir=str(tmp_path),
    )
    expected = [row for row in all_rows if row[0].startswith("S") and row[1] >= start]
    assert 0 < len(expected) < len(all_rows)
    assert_rows_equal(
        Warehouse(spark, str(tmp_path)).read(stores.DAILY_SALES_TABLE), expected
    )


@pytest.mark.parametrize("pattern", ["S_", "S1' OR '1'='1", "S.*", "\\"])
def test_store_pattern_is_safe_from_sql_and_pattern_injection(spark, pattern):
    assert stores.daily_sales(
        table(spark, "scans", [{}]), pattern, date(2026, 1, 1)
    ).isEmpty()


@pytest.mark.parametrize(
    "parameters", [{"store_pattern": None}, {"store_pattern": ""}, {"start_date": None}]
)
def test_daily_sales_rejects_null_or_empty_parameters(spark, awkward, parameters):
    with pytest.raises(ValueError, match="has no value"):
        jobs.store_daily_sales(spark, awkward, **parameters)


def test_rollup_is_unchanged_until_refreshed(spark):
    warehouse = open_warehouse(spark)
    first_batch = [
        dict(scan_id=1, unit_cents=10),
        dict(scan_id=2, store_id="S2", unit_cents=10),
    ]
    rollup.append_scans(warehouse, table(spark, "scans", first_batch))
    initial_rollup = collect_tuples(rollup.refresh(warehouse).drop("change"))
    second_batch = [
        *first_batch,
        dict(scan_id=3, unit_cents=5),
        dict(scan_id=4, store_id="S3"),
    ]
    rollup.append_scans(warehouse, table(spark, "scans", second_batch))
    assert collect_tuples(warehouse.read(rollup.ROLLUP_TABLE)) == initial_rollup
    refreshed_df = rollup.refresh(warehouse).drop("sale_date")
    assert_rows_equal(
        refreshed_df,
        [("S1", 1, 2, 15, "changed"), ("S2", 1, 1, 10, "same"), ("S3", 1, 1, 0, "new")],
    )
    assert set(collect_tuples(rollup.refresh(warehouse), "change")) == {("same",)}


def test_rollup_rerun_resumes_from_last_load(spark, tmp_path):
    scans = [dict(loaded_at=NOON - timedelta(days=days)) for days in (9, 8, 1, 0)]
    data_dir = write_tables(tmp_path, {"scans": scans})
    warehouse = open_warehouse(spark)
    for expected_change in ("changed", "same"):
        refreshed_df = jobs.store_day_rollup_refresh(
            spark, data_dir, warehouse_dir=warehouse.path
        )
        assert collect_tuples(refreshed_df, "units", "change") == [(4, expected_change)]
    assert warehouse.read(rollup.SOURCE_TABLE).filter("scan_id IN (1, 3)").count() == 2


def test_written_lines_are_globally_sorted_across_files(
    spark, awkward, many_partitions
):
    stored_df = products.write_sorted_lines(
        open_warehouse(spark), read_table(spark, awkward, "scans")
    )
    files = sorted(stored_df.inputFiles())
    skus = [sku for file in files for sku in pq.read_table(file)["sku"].to_pylist()]
    assert len(files) > 1 and skus == sorted(skus)


def test_sorted_write_is_not_committed_on_row_count_mismatch(spark, monkeypatch):
    overwrite = Commit.overwrite
    warehouse = open_warehouse(spark)
    monkeypatch.setattr(
        Commit,
        "overwrite",
        lambda commit, name, df: overwrite(commit, name, df.limit(1)),
    )
    with pytest.raises(RuntimeError, match="1 lines for 2 scans"):
        products.write_sorted_lines(
            warehouse, table(spark, "scans", [dict(sku="A"), dict(sku="B")])
        )
    assert warehouse.version == 0


def test_missing_fiscal_weeks_are_reported(spark, tmp_path, caplog):
    days = [dict(sale_date=date(2025, 9, 28)), dict(sale_date=date(2025, 10, 13))]
    table(spark, "shelf_days", days).write.parquet(str(tmp_path / "shelf_days.parquet"))
    assert collect_tuples(
        jobs.fiscal_week_gaps(spark, str(tmp_path)), "missing_weeks"
    ) == [([1, 2],), ([1, 2],)]
    weekly_sales = jobs.fiscal_week_sales(spark, str(tmp_path)).filter(
        "store_id = 'S1'"
    )
    assert collect_tuples(
        weekly_sales, "week_index", "units_prev_week", "units_prior_4wk"
    ) == [(0, None, None), (3, None, 1)]
    assert "skip a fiscal week" in caplog.text


def test_late_arriving_scan_is_appended_and_rewrites_only_its_date_partition(spark):
    initial_scans = [
        dict(scan_id=n, scanned_at=NOON - timedelta(days=n)) for n in range(4)
    ]
    warehouse = open_warehouse(spark)
    files_per_run = []
    rollup.append_scans(warehouse, table(spark, "scans", initial_scans))
    for scans in (
        initial_scans,
        [*initial_scans, dict(scan_id=9, loaded_at=NOON - timedelta(days=30))],
    ):
        rollup.append_missing_scans(warehouse, table(spark, "scans", scans))
        refreshed_df = rollup.refresh(warehouse)
        files_per_run.append(set(warehouse.read(rollup.ROLLUP_TABLE).inputFiles()))
    assert collect_tuples(refreshed_df, "units", "change") == [(1, "same")] * 3 + [
        (2, "changed")
    ]
    assert len(files_per_run[0] & files_per_run[1]) == 3


def test_rollup_fingerprint_is_xor_of_sku_digests(spark):
    sales = [dict(scan_id=1, sku="é", qty=2, unit_cents=50)] * 2 + [
        dict(sku="é"),
        dict(sku="B"),
        dict(sku="B", qty=-1),
    ]
    scans = table(
        spark, "scans", [*sales, dict(sku="C", voided=True), dict(unit_cents=7)]
    )
    first_digest, second_digest = (
        int.from_bytes(hashlib.sha256(text.encode()).digest()[:8])
        for text in ("é:3:100", "B:0:0")
    )
    assert collect_tuples(products.compute_rollup_fingerprint(scans)) == [
        (2, 3, 100, f"{first_digest ^ second_digest:016x}")
    ]
