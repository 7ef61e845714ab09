"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from tillbook.catalog import JOBS, Job
from tillbook.reports.orders import sort_key
from tillbook.session import build_session
from tillbook.sources.outputs import OutputFolder


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in ("spark", "data_dir", "output_dir")
    ]


def _add_job_subcommand(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.add_argument(
        "--data",
        nargs="+",
        required=True,
        metavar="FOLDER",
        help="folders with the input tables; the first that has a table supplies it",
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="where the job's tables are written"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparser.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN[:desc]",
        help="the order of the printed rows",
    )

    hints = typing.get_type_hints(job)
    for param in _get_job_parameters(job):
        hint = hints[param.name]
        subparser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=int if int in (hint, *typing.get_args(hint)) else str,
            nargs="+" if typing.get_origin(hint) is Sequence else None,
            default=param.default,
            help=None if param.default is None else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run one of the data jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it writes no tables itself, `--output` saves its result under the job's name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = build_session()
    output_dir = args.output
    options = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        output_dir = OutputFolder(spark, output_dir, args.job).path
        result_df = job(spark, args.data, output_dir=output_dir, **options)
    else:
        result_df = job(spark, args.data, **options)
        if output_dir:
            result_df = (
                OutputFolder(spark, output_dir).table(args.job).replace(result_df)
            )

    if args.order_by:
        result_df = result_df.orderBy(*map(sort_key, args.order_by))
    if args.show:
        result_df.show(args.show, truncate=60)
    if output_dir:
        print(f"Tables written to {output_dir}")
