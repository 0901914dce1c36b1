"""CLI entry point: ``python -m tillhouse <job> <data_dir> [options]``, plus the ``sql`` and ``intake`` subcommands."""

import argparse
import inspect
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.registry import Job, get_all_jobs, get_job_subject
from tillhouse.session import get_session
from tillhouse.sources.landing import as_drop_files, read_folder
from tillhouse.statements import run_statement


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameter: Sequence[tuple[str, str]],
) -> DataFrame:
    """Run a Spark SQL statement over the chain's tables."""
    return run_statement(spark, data_dir, statement, dict(parameter))


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing folder of CSV, XML, JSON Lines, HTML and text files as the drop_files table."""
    return as_drop_files(read_folder(spark, data_dir))


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each keyword-only parameter of the job, with the same default."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            option_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=date.fromisoformat if option_type is date else option_type,
                nargs="+" if typing.get_origin(parameter.annotation) is tuple else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one of the grocery chain's data jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)

    def add_command(job: Job, subject: str) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        summary = f"[{subject}] {description.splitlines()[0]}".replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        command.add_argument(
            "data_dir",
            help="folder to read; for a job, it holds <table>.parquet for each table",
        )
        command.add_argument(
            "--output",
            help="new folder for the result; without it the first rows are shown",
        )
        command.add_argument(
            "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
        )
        command.set_defaults(job=job)
        return command

    for job in get_all_jobs().values():
        _add_options(add_command(job, get_job_subject(job)), job)
    add_command(intake, "tools")
    sql_command = add_command(sql, "tools")
    sql_command.add_argument("statement")
    sql_command.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and write its result to a new folder or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output, file_format = (
        options.pop(name) for name in ("job", "data_dir", "output", "format")
    )
    result = job(get_session(job.__name__), data_dir, **options)
    if output:
        result.write.format(file_format).option("header", True).save(output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
