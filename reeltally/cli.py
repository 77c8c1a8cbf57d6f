"""Run any job from the command line: ``python -m reeltally JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from reeltally.session import build_session
from reeltally.streaming.runner import Pace

_JOB_PACKAGES = ("plans", "jobs", "audits", "analytics", "streaming", "models")
_JOB_PARAMETERS = (["spark", "source"], ["spark", "target"])


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions taking ``spark``, then ``source`` or ``target``."""
    jobs = {}
    for package in (
        importlib.import_module(f"reeltally.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs |= {
                name: job for name, job in members if job.__module__ == module_info.name
            }
    return jobs


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] in _JOB_PARAMETERS
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and arguments derived from its signature."""
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Reports on a rental chain."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="new folder for the rows; without it, some are shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if name == "source":
        parser.add_argument(
            "source", help="a folder of NAME.parquet, or catalog:DATABASE"
        )
    elif name == "target":
        parser.add_argument(
            "--target", required=True, help="folder for the stored tables"
        )
    elif isinstance(default, Pace):
        parser.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )
        _add_option(parser, "files_per_batch", default.files_per_batch)
    else:
        arg_type = {date: date.fromisoformat, int: int, float: float}.get(
            type(default), str
        )
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()
