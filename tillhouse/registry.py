"""Job discovery.

A job is a public function ``(spark, data_dir) -> DataFrame`` in the ``jobs`` module of a subject package. If a job
can be expressed in SQL, ``sql/<job>.sql`` in the same package contains a DuckDB reference query, and the tests compare
the job's output against it.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by subject package."""
    jobs = {}
    for package_dir in sorted(
        resources.files(__package__).iterdir(), key=lambda entry: entry.name
    ):
        if package_dir.joinpath("jobs.py").is_file():
            module = importlib.import_module(f"{__package__}.{package_dir.name}.jobs")
            for name, member in vars(module).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module.__name__
                    and not name.startswith("_")
                ):
                    jobs[name] = member
    return jobs


def get_job_subject(job: Job) -> str:
    """Return the name of the package that a job belongs to."""
    return job.__module__.split(".")[-2]


def get_job_sql_statements() -> dict[str, str]:
    """Return the reference SQL query of every job that has one, keyed by job name."""
    root = resources.files(__package__)
    sql_files = {
        name: root / get_job_subject(job) / "sql" / f"{name}.sql"
        for name, job in get_all_jobs().items()
    }
    return {
        name: file.read_text(encoding="utf-8")
        for name, file in sql_files.items()
        if file.is_file()
    }
