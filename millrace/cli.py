"""Command-line interface to list jobs, run a job once, run a stream continuously, or compact a stored table."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from millrace import plans, streaming
from millrace.session import build_session
from millrace.sources.outputs import Outputs
from millrace.sources.stored_table import StoredTable
from millrace.workspace import scratch_scope


def load_job_packages() -> list[ModuleType]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [*(import_module(module.name) for module in modules), streaming]


def jobs(packages: Sequence[ModuleType] = ()) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in each package's ``__all__``, keyed by name. Packages default to ``load_job_packages()``."""
    return {
        name: getattr(package, name)
        for package in packages or load_job_packages()
        for name in package.__all__
    }


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = ()
) -> None:
    arguments = _build_parser(jobs(packages)).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser(
    available_jobs: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace")
    parser.set_defaults(jobs=available_jobs)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run a job once")
    run_parser.add_argument("job", choices=sorted(available_jobs), metavar="JOB")
    run_parser.add_argument(
        "input",
        help="the folder of Parquet tables, or the files that a loading job reads",
    )
    run_parser.add_argument(
        "--output",
        help="where to keep the result and the job's tables, models and reports",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.set_defaults(command=_run)

    follow_parser = subparsers.add_parser("follow", help="keep a streaming job running")
    follow_parser.add_argument("job", choices=sorted(streaming.STREAMS), metavar="JOB")
    follow_parser.add_argument("input")
    follow_parser.add_argument("--output", required=True)
    follow_parser.add_argument("--interval", default="5 minutes")
    follow_parser.set_defaults(command=_follow)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a stored table as one folder while no job writes to it"
    )
    compact_parser.add_argument("table")
    compact_parser.set_defaults(command=_compact)
    return parser


def _list(arguments: argparse.Namespace) -> None:
    for name, job in sorted(arguments.jobs.items()):
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    assignments = (setting.partition("=") for setting in arguments.set)
    job_kwargs = {name: _parse_value(value) for name, _, value in assignments}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = arguments.output
    spark = build_session()
    with scratch_scope():
        result_df = job(spark, arguments.input, **job_kwargs)
        if arguments.output:
            result_df = Outputs(spark, arguments.output).publish(
                f"results/{arguments.job}", result_df
            )
        result_df.show(truncate=40)


def _parse_value(text: str) -> object:
    """Parse a JSON value, an ISO date or datetime, or a comma-separated list of these. Fall back to the raw string."""
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return (
        [_parse_value(part) for part in text.split(",") if part]
        if "," in text
        else text
    )


def _follow(arguments: argparse.Namespace) -> None:
    stream = streaming.STREAMS[arguments.job](
        build_session(), arguments.input, arguments.output
    )
    stream.start(arguments.interval).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    table = StoredTable.open(build_session(), arguments.table)
    table.compact()
    print("No longer needed:", *table.superseded_folders(), sep="\n")
