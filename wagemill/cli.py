"""Build a payroll warehouse, change it, and run jobs on it."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from decimal import Decimal

from wagemill.catalog import discover_jobs
from wagemill.errors import ConfigurationError, WagemillError
from wagemill.operators.wide import ReportFilter
from wagemill.plans.etl.incremental import merge_into_warehouse, reload_year
from wagemill.plans.etl.publish import publish_to_database
from wagemill.plans.etl.run import STEPS, EtlPipeline, plan_steps
from wagemill.schema import TABLE_SCHEMAS
from wagemill.session import start_session
from wagemill.sources.download import download_pages
from wagemill.sources.foreign_csv import read_clean_csv
from wagemill.sources.headers import ALIASES, YEAR_ALIAS
from wagemill.sources.raw import read_raw_csv
from wagemill.sources.warehouse_store import WarehouseStore

_RESOURCE_LIST_SCHEMA = "fiscal_year int, resource_id bigint, url string"
_FILTERS = ("year", "departments", "min_comp", "max_comp")
_JOB_OPTIONS = (*_FILTERS, "output", "strict", "url", "clean_csv")


def _run_etl(args: argparse.Namespace) -> None:
    steps = plan_steps(args.steps)
    spark = start_session(settings=dict(args.conf))
    inputs = {}
    if args.resources and "extract" in steps:
        inputs["pages"] = download_pages(
            spark.read.csv(
                args.resources, _RESOURCE_LIST_SCHEMA, header=True, mode="FAILFAST"
            )
        )
    if args.pages:
        inputs["pages"] = spark.read.schema(TABLE_SCHEMAS["feed_pages"]).parquet(
            args.pages
        )
    if args.raw_csv:
        inputs["raw"] = read_raw_csv(spark, dict(args.raw_csv), args.multiline)
    if args.clean_csv:
        inputs["clean"] = read_clean_csv(spark, args.clean_csv, args.multiline)
    pipeline = EtlPipeline(
        spark, args.root, aliases=args.aliases, strict=args.strict, **inputs
    )
    print(json.dumps(pipeline.run(steps), indent=2))
    if args.database:
        publish_to_database(
            spark, f"{args.root}/warehouse", args.database, constraints=True
        )


def _run_merge(args: argparse.Namespace) -> None:
    spark = start_session(settings=dict(args.conf))
    clean_df = read_clean_csv(spark, args.clean_csv, args.multiline)
    store = WarehouseStore(spark, args.warehouse)
    if args.replace_year is None:
        merge_into_warehouse(clean_df, store, args.strict)
    else:
        reload_year(clean_df, store, args.replace_year, args.strict)


def _save_wide(args: argparse.Namespace) -> None:
    WarehouseStore(start_session(settings=dict(args.conf)), args.warehouse).save_wide()


def _publish(args: argparse.Namespace) -> None:
    spark = start_session(settings=dict(args.conf))
    publish_to_database(spark, args.warehouse, args.url, args.constraints).show(
        truncate=False
    )


def _run_job(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    filters = {name: options[name] for name in _FILTERS if name in options}
    if filters and "selection" in job_params:
        options = {name: options[name] for name in options.keys() - filters} | {
            "selection": ReportFilter(**filters)
        }
    if unsupported_options := sorted(options.keys() - job_params):
        raise ConfigurationError(
            f"{args.job} takes no {', '.join(unsupported_options)}"
        )
    result_df = job(start_session(settings=dict(args.conf)), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_yearly_file(text: str) -> tuple[int, str]:
    year, path = _parse_setting(text)
    return int(year), path


def _build_parser() -> argparse.ArgumentParser:
    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--strict",
        action="store_true",
        help="stop at an incomplete resource or an unloadable row",
    )
    load_options.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no CSV field has a line break: never join lines",
    )
    parser = argparse.ArgumentParser(prog="wagemill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True)

    etl = commands.add_parser(
        "etl", parents=[load_options], help="extract, transform and load"
    )
    etl.set_defaults(command=_run_etl, aliases=ALIASES)
    etl.add_argument("root", help="the folder that holds raw, clean and warehouse")
    etl.add_argument(
        "steps",
        nargs="*",
        help=f"any of {', '.join(STEPS)}; all three steps by default",
    )
    source = etl.add_mutually_exclusive_group()
    source.add_argument(
        "--resources",
        help="for extract: a CSV of fiscal_year, resource_id and url to download",
    )
    source.add_argument(
        "--pages", help="for extract: Parquet of responses that are already downloaded"
    )
    source.add_argument(
        "--raw-csv",
        action="append",
        type=_parse_yearly_file,
        metavar="YEAR=PATH",
        help="for transform",
    )
    source.add_argument("--clean-csv", help="for load")
    etl.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="afterwards, publish the warehouse there with all its keys",
    )
    etl.add_argument(
        "--no-benefit-aliases",
        dest="aliases",
        action="store_const",
        const=YEAR_ALIAS,
        help="leave the two long benefit headers unmapped, and so out of the totals",
    )

    merge = commands.add_parser(
        "merge", parents=[load_options], help="add clean CSV to a warehouse"
    )
    merge.set_defaults(command=_run_merge)
    merge.add_argument("warehouse")
    merge.add_argument("clean_csv")
    merge.add_argument(
        "--replace-year",
        type=int,
        help="replace this year's facts and ignore other years' rows",
    )

    save_wide = commands.add_parser(
        "save-wide", help="store a warehouse's wide view, so that reports need no join"
    )
    save_wide.set_defaults(command=_save_wide)
    save_wide.add_argument("warehouse")

    publish = commands.add_parser(
        "publish",
        help="replace the five tables of a database with those of a warehouse",
    )
    publish.set_defaults(command=_publish)
    publish.add_argument("warehouse")
    publish.add_argument("url", help="a JDBC URL")
    publish.add_argument(
        "--no-constraints",
        dest="constraints",
        action="store_false",
        help="primary keys only",
    )

    run = commands.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument(
        "data_dir", help="a warehouse, a folder of <table>.parquet, or a JDBC URL"
    )
    run.add_argument("--year", type=int)
    run.add_argument("--department", dest="departments", action="append")
    run.add_argument("--min-comp", type=Decimal)
    run.add_argument("--max-comp", type=Decimal)
    run.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail on bad rows or broken rules",
    )
    run.add_argument(
        "--database",
        dest="url",
        metavar="JDBC_URL",
        help="the database of a job that uses one",
    )
    run.add_argument(
        "--clean-csv",
        help="for load_to_database: load these files instead of the table load_rows",
    )
    run.add_argument(
        "--output", help="the folder for the files that the job itself delivers"
    )
    run.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wagemill").setLevel(logging.INFO)
    try:
        args.command(args)
    except WagemillError as error:
        print(f"wagemill: {error}", file=sys.stderr)
        return 1
    return 0
