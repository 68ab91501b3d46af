"""Command-line interface: run a job on a directory of input tables and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.dashboard import Selection
from jobmart.plans import (
    csv_paths,
    extraction,
    landing,
    loading,
    market,
    modelling,
    predictions,
    publishing,
    quality,
    reporting,
    skills,
    streams,
)
from jobmart.rules import ALL, DEFAULT_RULES, QualityRules
from jobmart.session import get_session
from jobmart.sources.database import Database
from jobmart.sources.store import open_store
from jobmart.workflows.publishing import Namespaces
from jobmart.workspace import resolve_output_folder

_JOB_MODULES = (
    loading,
    landing,
    quality,
    extraction,
    modelling,
    publishing,
    reporting,
    skills,
    market,
    predictions,
    streams,
    csv_paths,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if a validation job rejects a batch or an assertion fails."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if not options.data_dir and not options.marts_dir:
        parser.error(
            "name a folder of input tables, or published marts with --marts-dir"
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobmart").setLevel(logging.INFO)

    spark = get_session(options.master)
    settings = _build_job_settings(spark, options)
    result_df = JOBS[options.job](spark, options.data_dir, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=60)
    return 1 if _has_failed(result_df, settings.get("output_dir")) else 0


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving the options from the job's signature."""
    parser = argparse.ArgumentParser("jobmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        params = inspect.signature(job).parameters
        add_arg = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        ).add_argument
        is_report = job.__module__ == reporting.__name__
        add_arg(
            "data_dir",
            nargs="?" if is_report else None,
            help="the folder of the input tables",
        )
        add_arg("--master", help="the Spark master, unless spark-submit supplies it")
        add_arg(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder instead of showing it",
        )
        add_arg(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to show",
        )
        if "output_dir" in params:
            add_arg("--output-dir", help="where the job keeps its tables and reports")
        if "marts_dir" in params:
            add_arg(
                "--marts-dir",
                help="use the marts published here instead of deriving them",
            )
        if "rules" in params:
            add_arg(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="the day of the run; today by default",
            )
        if "sweeps" in params:
            add_arg(
                "--sweeps",
                type=date.fromisoformat,
                nargs="+",
                default=[date.today()],
                help="today by default",
            )
            add_arg(
                "--max-age-days",
                type=int,
                default=DEFAULT_RULES.stale_days,
                help="how long a posting stays live",
            )
        if "strict" in params:
            add_arg(
                "--strict",
                action="store_true",
                help="fail on a salary or date that cannot be read",
            )
        if "namespaces" in params:
            add_arg(
                "--namespaces",
                nargs=2,
                metavar=("RAW", "ANALYTICS"),
                help="the catalog databases to publish in",
            )
        if "selection" in params:
            for flag in ("--country", "--work-type", "--job-title"):
                add_arg(flag, default=ALL, help="a dashboard filter; 'All' by default")
        if "database" in params:
            add_arg(
                "--jdbc-url",
                help="the database to publish to; an embedded one by default",
            )
            add_arg(
                "--jdbc-properties",
                type=Path,
                metavar="FILE",
                help="key=value lines, such as user and password",
            )
    return parser


def _build_job_settings(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    passthrough_options = ("marts_dir", "strict", "sweeps", "max_age_days")
    settings = {
        name: getattr(options, name) for name in passthrough_options if name in options
    }
    if "output_dir" in options:
        settings["output_dir"] = resolve_output_folder(
            spark, options.output_dir, options.job
        )
    if "as_of" in options:
        settings["rules"] = QualityRules(as_of=options.as_of)
    if getattr(options, "namespaces", None):
        settings["namespaces"] = Namespaces(*options.namespaces)
    if "country" in options:
        settings["selection"] = Selection(
            options.country, options.work_type, options.job_title
        )
    if getattr(options, "jdbc_url", None):
        lines = (
            options.jdbc_properties.read_text().splitlines()
            if options.jdbc_properties
            else []
        )
        settings["database"] = Database(
            options.jdbc_url,
            properties=dict(line.split("=", 1) for line in lines if line),
        )
    return settings


def _has_failed(result_df: DataFrame, output_dir: str | None) -> bool:
    """Return whether the result reports a failure or the job's output marts failed their assertions."""
    for status_column in ("passed", "published"):
        if status_column in result_df.columns:
            return not result_df.where(f"NOT {status_column}").isEmpty()
    return bool(output_dir) and not open_store(
        result_df.sparkSession, f"{output_dir}/analytics"
    ).notes.get("passed", True)
