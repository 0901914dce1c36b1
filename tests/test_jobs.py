"""Tests that apply to all registered jobs."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tillhouse.registry import get_all_jobs, get_job_sql_statements

JOBS = get_all_jobs()
REFERENCE_SQL = get_job_sql_statements()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, folder, name):
    assert_matches_sql(JOBS[name](spark, folder), REFERENCE_SQL[name], folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty, name):
    result = JOBS[name](spark, empty)
    if name in REFERENCE_SQL:
        assert_matches_sql(result, REFERENCE_SQL[name], empty)
    else:
        assert len(result.collect()) <= 1


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in job_docs] == []
