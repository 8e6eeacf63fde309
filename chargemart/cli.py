"""Command-line interface: ``python -m chargemart JOB SOURCE [--target WAREHOUSE] [options]``.

Each public function in a ``jobs`` module becomes a subcommand, with its parameters as arguments.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chargemart.analytics import jobs as analytics
from chargemart.audits import jobs as audits
from chargemart.learning import jobs as learning
from chargemart.lookups import jobs as lookups
from chargemart.operations import jobs as operations
from chargemart.plans import jobs as loads
from chargemart.reports import jobs as reports
from chargemart.session import build_session
from chargemart.streaming import jobs as streams
from chargemart.summaries import jobs as summaries

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    loads, operations, streams, reports, summaries, lookups, audits, analytics, learning
)


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargemart").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output:
        result.write.parquet(output)
    elif num_rows:
        result.show(num_rows, truncate=False)


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chargemart", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print, or 0"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument. Non-string types are parsed as JSON."""
    arg_type = str if parameter.annotation.startswith("str") else json.loads
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        help_text = f"default: {json.dumps(parameter.default)}"
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help=help_text
        )
