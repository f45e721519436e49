"""Command-line interface: ``python -m landfall <job> --data-dir <folder> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, Literal, Unpack, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs import JOBS
from landfall.plans.checks.soundness import UnusableListingError
from landfall.session import build_session
from landfall.sinks.folders import FileFormat, read_written_table, write_report
from landfall.sinks.report import ReportExistsError
from landfall.sources.listings import IngestMismatchError, with_ingest

_PREVIEW_ROWS = 20


def _get_job_options(job: Callable) -> dict[str, Any]:
    """Return the names and types of a job's keyword arguments, excluding DataFrame arguments."""
    options = {}
    for name, hint in get_type_hints(job).items():
        if get_origin(hint) is Unpack:
            options.update(get_type_hints(get_args(hint)[0]))
        elif name not in ("spark", "data_dir", "return") and DataFrame not in get_args(
            hint
        ):
            options[name] = hint
    return options


def _get_argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type hint."""
    if get_origin(hint) is UnionType:
        (hint,) = set(get_args(hint)) - {NoneType}
    if hint is bool:
        return {"action": "store_true"}
    if hint is date:
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"nargs": "+"}
    return {"type": hint}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a flag for each of its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="landfall", description="Audit a workspace migration."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--data-dir", required=True, help="the folder of raw tables"
        )
        command.add_argument(
            "--ingest-dir", help="read the first crawl, parsed, from this ingest"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new path"
        )
        command.add_argument(
            "--format", default="parquet", choices=get_args(FileFormat)
        )
        for option, hint in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, default=argparse.SUPPRESS, **_get_argparse_kwargs(hint)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    path = options.pop("save")
    file_format = options.pop("format")
    spark = SparkSession.getActiveSession() or build_session(f"landfall {name}")
    logging.basicConfig(format="landfall: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        if ingest_dir := options.pop("ingest_dir"):
            options["data_dir"] = with_ingest(spark, options["data_dir"], ingest_dir)
        result = JOBS[name](spark, **options)
    except (IngestMismatchError, ReportExistsError, UnusableListingError) as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 1
    if path is not None:
        write_report(result, path, file_format)
        result = read_written_table(result, path, file_format)
    result.show(_PREVIEW_ROWS, truncate=60)
    return 0
