"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reelwise.plans import (
    downloads,
    ingest,
    keywords,
    live,
    nightly,
    profiles,
    ranking,
    recall,
    refresh,
    similarity,
)
from reelwise.session import build_session
from reelwise.sources.external import append_by_jdbc
from reelwise.sources.tables import Table
from reelwise.sources.workspace import DATABASE_SETTING

_JOB_MODULES = (
    ingest,
    keywords,
    similarity,
    profiles,
    recall,
    live,
    ranking,
    downloads,
    refresh,
    nightly,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

_OPTION_TYPES = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)

    spark = build_session(f"reelwise {args.job}", dict(args.conf))
    if args.database:
        spark.conf.set(DATABASE_SETTING, args.database)
    job = JOBS[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    _write_result(job(spark, args.data, args.out, **job_kwargs), args)


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or catalog:<database>",
    )
    common.add_argument(
        "--out", required=True, help="folder of the stored tables and stores"
    )
    common.add_argument(
        "--database", help="catalog database in which the stored stages appear"
    )
    destination = common.add_mutually_exclusive_group()
    destination.add_argument(
        "--to-parquet", metavar="PATH", help="write the result to this path"
    )
    destination.add_argument(
        "--to-catalog", metavar="NAME", help="publish it under this name"
    )
    destination.add_argument(
        "--to-jdbc",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="append it to a relational table",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )

    parser = argparse.ArgumentParser(
        prog="reelwise", description="Recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for param in _get_job_parameters(job):
            if param.annotation is bool:
                option_kwargs = {"action": argparse.BooleanOptionalAction}
            else:
                option_kwargs = {"type": _OPTION_TYPES.get(param.annotation, str)}
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=param.default,
                help="default: %(default)s",
                **option_kwargs,
            )
    return parser


def _write_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to_parquet:
        df.write.parquet(args.to_parquet)
    elif args.to_catalog:
        path = f"{args.out}/catalog/{args.to_catalog}"
        Table(df.sparkSession, path, catalog_name=args.to_catalog).replace(df)
    elif args.to_jdbc:
        append_by_jdbc(df, *args.to_jdbc)
    else:
        df.show(truncate=60)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE: {text!r}")
    return key, value
