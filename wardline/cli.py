"""Command-line interface: `python -m wardline <job> <input folder> [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from wardline.errors import WardlineError
from wardline.functions.dates import to_day
from wardline.jobs import Job, all_jobs
from wardline.session import build_session
from wardline.sources.scratch import scratch_scope

# Options of any other type, such as lists, are parsed as JSON.
_OPTION_PARSERS = {str: str, int: int, date: to_day, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job selected from `jobs` (default: all jobs) and show or save its result.

    Returns exit status 1 if the job raises a `WardlineError`.
    """
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(message)s")
    logger = logging.getLogger(__package__)
    logger.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            result = job(spark, **options)
            if save_path:
                result.write.parquet(save_path)
            else:
                result.show(num_rows, truncate=60)
    except WardlineError as error:
        logger.error("%s", error)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted((jobs or all_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if not saved",
        )
        subparser.set_defaults(job=job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        parse = _get_option_parser(hints[parameter.name])
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=parse)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )


def _get_option_parser(hint: type) -> Callable[[str], object]:
    """Return an option parser for the type hint. For optional types, the string `none` parses to None."""
    allowed_types = get_args(hint) if isinstance(hint, UnionType) else (hint,)
    parse = _OPTION_PARSERS.get(allowed_types[0], json.loads)

    def option(text: str) -> object:
        return (
            None
            if NoneType in allowed_types and text.lower() == "none"
            else parse(text)
        )

    return option
