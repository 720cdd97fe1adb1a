"""Run a job from the command line."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tickshelf.jobs import Job, all_jobs


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job selected by ``argv``, then show its result or write it as Parquet."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickshelf").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"tickshelf {job.__name__}").getOrCreate()
    result_df = job(spark, data_dir, **options)
    if output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output, mode="errorifexists")


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="tickshelf", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the Parquet datasets"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; by default it is shown"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for param in inspect.signature(job, eval_str=True).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(param.annotation),
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is tuple:
        return {"type": type_args[0], "nargs": "+"}
    if origin is dict:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}
