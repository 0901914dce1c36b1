from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_matches_sql, read_raw_rows, collect_tuples
from tillhouse import __main__ as command_line
from tillhouse.pricing.jobs import markdown_what_if
from tillhouse.registry import get_all_jobs, get_job_sql_statements
from tillhouse.sources.landing import restore_folder
from tillhouse.sources.tables import read_table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, writing under ``tmp_path``, and reads its Parquet output."""
    monkeypatch.setattr(command_line, "get_session", lambda name: spark)

    def run_command(*args, output="result"):
        command_line.main([*args, "--output", str(tmp_path / output)])
        return spark.read.parquet(str(tmp_path / output))

    return run_command


def test_options_override_job_defaults_and_output_is_not_overwritten(
    spark, awkward, run
):
    args = [
        "markdown_what_if",
        awkward,
        "--week-start",
        "2026-11-16",
        "--percents",
        "5",
        "50",
    ]
    expected = markdown_what_if(
        spark, awkward, week_start=date(2026, 11, 16), percents=(5, 50)
    )
    assert collect_tuples(run(*args)) == collect_tuples(expected) != []
    with pytest.raises(AnalysisException, match="already exists"):
        run(*args)


def test_help_lists_every_job():
    help_text = command_line.build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_intake_loads_landing_folder_into_drop_files_table(
    spark, awkward, tmp_path, run
):
    landing_dir = tmp_path / "landing"
    restore_folder(read_table(spark, awkward, "drop_files"), str(landing_dir))
    files = run("intake", str(landing_dir), output="drop_files.parquet")
    assert collect_tuples(files, "path", "content") == collect_tuples(
        read_table(spark, awkward, "drop_files"), "path", "content"
    )

    path = "exports/S1_2026-11-26.csv"
    [(store_id, loaded_at)] = collect_tuples(
        files.filter(files.path == path), "store_id", "loaded_at"
    )
    modified_at = datetime.fromtimestamp((landing_dir / path).stat().st_mtime, UTC)
    assert (
        store_id == "S1"
        and abs(loaded_at.replace(tzinfo=UTC) - modified_at).total_seconds() < 1
    )
    assert_matches_sql(
        run("job_run_report", str(tmp_path)),
        get_job_sql_statements()["job_run_report"],
        awkward,
    )


def test_sql_parameters_are_required_and_bound_as_literals(awkward, run):
    statement = (
        "SELECT count(*) AS n, ':store' AS note FROM scans WHERE store_id = :store"
    )
    expected_count = sum(
        scan["store_id"] == "S1" for scan in read_raw_rows(awkward, "scans")
    )
    assert collect_tuples(
        run("sql", awkward, statement, "--parameter", "store", "S1")
    ) == [(expected_count, ":store")]
    # Simulate a SQL injection attempt through a parameter value.
    injection_result = run(
        "sql",
        awkward,
        statement,
        "--parameter",
        "store",
        "S1' OR '1' = '1",
        output="smuggled",
    )
    assert collect_tuples(injection_result, "n") == [(0,)]
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run("sql", awkward, statement, output="unbound")


def test_sql_statements_can_call_registered_functions(awkward, run):
    statement = """
        SELECT barcode_status('96385074') AS status, parse_address('FD00:0::A').text AS ip, ascii_fold('é') AS plain,
               string(zstd_decompress(zstd_compress(binary('abc'), 3), 10)) AS restored"""
    assert collect_tuples(run("sql", awkward, statement)) == [
        ("valid", "fd00::a", "e", "abc")
    ]
