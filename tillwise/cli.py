"""CLI: ``python -m tillwise JOB DATA_DIR [options]`` runs an entry point and prints the first rows of its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.exports import current_exports
from tillwise.jobs.warehouse import publish_marts
from tillwise.operators.expectations import ContractViolation
from tillwise.plans import (
    churn,
    drift,
    evaluation,
    ingestion,
    marts,
    personas,
    quality,
    reporting,
    scoring,
    segments,
    streams,
)
from tillwise.session import build_session
from tillwise.sources.files import FILE_FORMATS, read_files, write_files
from tillwise.sources.filesystem import SharedPath
from tillwise.sources.store import MissingTableError, Store

_PLAN_MODULES = (
    ingestion,
    quality,
    marts,
    segments,
    personas,
    churn,
    scoring,
    evaluation,
    drift,
    streams,
    reporting,
)


def entry_points(
    modules: Sequence[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` (the ``plans`` modules by default), keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_job_parser(
    prog: str, description: str, jobs: Mapping[str, Callable[..., DataFrame]]
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    """Return a parser with one subcommand per job, and its subparsers action so that callers can add more."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--master",
        help="Spark master URL; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, function in jobs.items():
        docstring = inspect.getdoc(function)
        job_parser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        job_parser.add_argument(
            "data_dir",
            help="the folder of input tables, or the output folder of an earlier job",
        )
        for option, settings in _infer_cli_options(function).items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", help="default: %(default)s", **settings
            )
        job_parser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        job_parser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="of --save; default: %(default)s",
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: %(default)s",
        )
        job_parser.set_defaults(function=function)
    return parser, subparsers


def build_parser() -> argparse.ArgumentParser:
    parser, subparsers = build_job_parser(
        "tillwise", "Retail customer analytics on Apache Spark.", entry_points()
    )

    tables_parser = subparsers.add_parser(
        "tables",
        help="List the tables and exports in an output folder and where they are.",
    )
    tables_parser.add_argument("out_dir")
    tables_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that no table needs any more instead",
    )

    sql_parser = subparsers.add_parser(
        "sql",
        help="Run a SQL statement on the sales, RFM and cohort marts of a warehouse.",
    )
    sql_parser.add_argument("out_dir")
    sql_parser.add_argument(
        "statement",
        help="may name v_sales_summary, v_customer_rfm_base and v_cohort_base",
    )
    sql_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: %(default)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    return execute(build_parser().parse_args(argv))


def execute(args: argparse.Namespace) -> int:
    """Run a parsed command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("tillwise")
    log.setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        if args.command == "tables":
            _list_tables(Store(spark, args.out_dir), args.unused)
        elif args.command == "sql":
            publish_marts(Store(spark, args.out_dir))
            spark.sql(args.statement).show(args.show, truncate=60)
        else:
            _run_job(spark, args)
    except (MissingTableError, FileExistsError, ContractViolation) as error:
        log.error("%s", error)
        return 1
    return 0


def _infer_cli_options(function: Callable) -> dict[str, dict]:
    """Return ``argparse`` settings for the optional bool, int, float and str parameters of ``function``."""
    options = {}
    for name, parameter in inspect.signature(function).parameters.items():
        for arg_type in (bool, int, float, str):
            if parameter.default is not parameter.empty and parameter.annotation in (
                arg_type,
                arg_type | None,
            ):
                type_kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if arg_type is bool
                    else {"type": arg_type}
                )
                options[name] = {"default": parameter.default, **type_kwargs}
    return options


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.save and SharedPath(spark, args.save).exists():
        raise FileExistsError(f"{args.save} already exists; give --save a new folder.")
    function = args.function
    result_df = function(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in _infer_cli_options(function)},
    )
    if args.save:
        write_files(result_df, args.save, args.format)
        result_df = read_files(spark, args.save, args.format, result_df.schema.toDDL())
    result_df.show(args.show, truncate=60)


def _list_tables(store: Store, show_unused: bool) -> None:
    locations = {name: store.folders(name) for name in store.names()}
    locations |= {
        folder.removeprefix(f"{store.root}/"): [folder]
        for folder in current_exports(store)
    }
    if not locations:
        raise MissingTableError(f"No job has stored anything in {store.root}.")
    for line in (
        store.unused_folders()
        if show_unused
        else ["\t".join([name, *locations[name]]) for name in locations]
    ):
        print(line)
