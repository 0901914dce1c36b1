import hashlib
from collections import Counter
from datetime import date

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    read_raw_rows,
    table,
    collect_tuples,
)
from tillhouse.exports import jobs, keeping, loading
from tillhouse.functions.compression import zstd_decompress
from tillhouse.registry import get_job_sql_statements
from tillhouse.sources.csv_files import BLOCK_LINES, read_csv
from tillhouse.sources.landing import list_folder, read_folder, restore_folder
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Commit, open_warehouse

FIRST_EXPORT = dict(
    path="exports/a.csv", content="sku,qty,extra\nA,1,x\nB,two,x\nC\nA,1,x"
)
SECOND_EXPORT = dict(path="exports/b.csv", content="qty,sku\r\n2,D\r\n")


def test_append_exports_is_idempotent_and_rejects_invalid_records(spark):
    warehouse = open_warehouse(spark)
    for files in (
        [FIRST_EXPORT],
        [SECOND_EXPORT, FIRST_EXPORT],
        [FIRST_EXPORT, SECOND_EXPORT],
    ):
        loading.append_exports(warehouse, table(spark, "drop_files", files))
    assert collect_tuples(
        warehouse.read(loading.SCANS_TABLE), "sku", "line_no", "qty"
    ) == [("A", 1, 1), ("A", 4, 1), ("D", 1, 2)]
    assert warehouse.snapshot(1).schema(loading.SCANS_TABLE) == warehouse.snapshot(
        3
    ).schema(loading.SCANS_TABLE)
    assert_rows_equal(
        warehouse.read(loading.REJECTED_RECORDS_TABLE),
        [
            ("exports/a.csv", 2, "bad qty", ["B", "two", "x"]),
            ("exports/a.csv", 3, "wrong cell count", ["C"]),
        ],
    )


def test_load_interrupted_before_commit_can_be_retried(spark, monkeypatch):
    def interrupt_commit(_):
        raise InterruptedError

    warehouse = open_warehouse(spark)
    files = table(spark, "drop_files", [SECOND_EXPORT])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "record", interrupt_commit)
        loading.append_exports(warehouse, files)
    loading.append_exports(warehouse, files)
    assert warehouse.read(loading.SCANS_TABLE).count() == 1


def test_every_record_is_either_accepted_or_rejected(spark, folder, tmp_path):
    export_jobs = (jobs.scan_export_append, jobs.refused_export_records)
    results = [job(spark, folder, warehouse_dir=str(tmp_path)) for job in export_jobs]
    expected = [
        (file["path"], line_no)
        for file in read_raw_rows(folder, "drop_files")
        if file["path"].startswith("exports/") and file["path"].endswith(".csv")
        for line_no in range(
            1, len([line for line in file["content"].splitlines() if line])
        )
    ]
    assert sorted(
        row for df in results for row in collect_tuples(df, "path", "line_no")
    ) == sorted(expected)


@pytest.mark.parametrize("count", [BLOCK_LINES, BLOCK_LINES + 1, 8 * BLOCK_LINES - 1])
def test_read_csv_preserves_record_numbers_across_blocks(spark, count):
    content = "qty\n\n" + "\r\n".join(map(str, range(1, count + 1)))
    records = read_csv(
        table(spark, "drop_files", [dict(path="long.csv", content=content)]),
        loading.EXPORT_COLUMN_PARSERS,
    )
    assert collect_tuples(records, "line_no", "qty") == [
        (n, n) for n in range(1, count + 1)
    ]


def test_landing_folder_and_landing_table_give_same_results(spark, awkward, tmp_path):
    landing_dir = str(tmp_path / "landing")
    warehouse = open_warehouse(spark)
    restore_folder(read_table(spark, awkward, "drop_files"), landing_dir)
    files = read_folder(spark, landing_dir)
    originals = [
        (file["path"], file["content"].encode())
        for file in read_raw_rows(awkward, "drop_files")
    ]
    assert_rows_equal(files.select("path", "content"), originals)
    loading.append_exports(warehouse, files)
    assert_matches_sql(
        warehouse.read(loading.SCANS_TABLE),
        get_job_sql_statements()["scan_export_append"],
        awkward,
    )
    audit = jobs.export_drop_audit(spark, awkward, landing_dir=landing_dir)
    assert_matches_sql(audit, get_job_sql_statements()["export_drop_audit"], awkward)


def test_list_folder_is_recursive_and_ignores_late_arriving_files(spark, tmp_path):
    sizes = {
        "top.csv": 3,
        "a/empty.csv": 0,
        "a/b/c/_deep file.csv": 5,
        **{f"d/{n}/part.csv": n for n in range(20)},
    }
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * size)
    (tmp_path / "unused").mkdir()
    listing = list_folder(spark, str(tmp_path))
    (tmp_path / "a" / "late.csv").write_bytes(b"x")
    assert_rows_equal(listing.select("path", "bytes"), sizes.items())
    assert list_folder(spark, str(tmp_path / "unused")).count() == 0
    assert list_folder(spark, str(tmp_path / "missing")).count() == 0


def test_restore_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    files = table(spark, "drop_files", [dict(path="../escaped.csv")])
    with pytest.raises(FileExistsError):
        restore_folder(files, str(tmp_path))
    with pytest.raises(PySparkException, match="outside the folder"):
        restore_folder(files, str(tmp_path / "landing"))
    assert not (tmp_path / "escaped.csv").exists()


def test_rejects_reversed_date_range(spark, awkward):
    with pytest.raises(ValueError, match="ends before it starts"):
        jobs.export_drop_audit(spark, awkward, first_day=date(2026, 12, 1))


def test_archive_round_trips_every_export(spark, folder):
    exports = {
        f["path"]: f["content"]
        for f in read_raw_rows(folder, "drop_files")
        if f["path"].startswith("exports/")
    }
    expected = [
        (
            path,
            level,
            len(raw := text.encode()),
            len(text),
            hashlib.sha256(raw).hexdigest(),
            len(raw) > 4096,
        )
        for path, text in exports.items()
        for level in jobs.COMPRESSION_LEVELS
    ]
    verified = jobs.export_archive(spark, folder).toArrow()
    assert_rows_equal(verified.drop_columns("compressed_bytes"), expected)

    compressed_totals = Counter()
    raw_total = sum(len(text.encode()) for text in exports.values())
    for level, size in collect_tuples(verified, "level", "compressed_bytes"):
        compressed_totals[level] += size
    ratios = [
        (level, len(exports), raw_total, size, raw_total / size)
        for level, size in compressed_totals.items()
    ]
    assert_rows_equal(jobs.export_archive_ratios(spark, folder), ratios)
    assert compressed_totals[19] < compressed_totals[-5] < raw_total


def test_decompression_bombs_and_corrupt_frames_return_null(spark):
    # The second frame is intentionally corrupt.
    frames = [
        (zstandard.compress(bytes(50_000_000)),),
        (b"not a frame",),
        (zstandard.compress(b"abc"),),
    ]
    decompressed = frame(spark, "frame binary", frames).select(
        zstd_decompress("frame", F.lit(3))
    )
    assert collect_tuples(decompressed) == [(None,), (None,), (b"abc",)]


def test_modified_frame_fails_verification(spark):
    archive = keeping.archive_exports(
        open_warehouse(spark), table(spark, "drop_files", [FIRST_EXPORT]), [1]
    )
    with pytest.raises(PySparkException, match="doesn't restore exports/a.csv"):
        keeping.verify_archive(
            archive.withColumn("frame", F.lit(zstandard.compress(b"x"))), 10
        ).collect()
