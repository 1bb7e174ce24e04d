"""Command-line interface to list and run jobs, show and publish their tables, and list superseded folders."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from typing import get_args

from tillhouse.catalogue import Job, discover_jobs
from tillhouse.session import build_session
from tillhouse.sources.connectors import ConnectorConfig
from tillhouse.streaming.publishing import start_publishing
from tillhouse.streaming.tables import open_table, superseded_folders

_DEFAULT_SHOW_ROWS = 20
_OPTION_HELP = {
    "output": "the warehouse folder; a streaming job resumes from it (default: a new scratch folder)",
    "lines": "an order-line fact that another process keeps current (default: update the warehouse's first)",
    "pages": "the page fact that dwd_base_log keeps current (default: parse the source's log)",
    "additions": "the log that dwd_trade_cart_add keeps current (default: parse the source's changes)",
    "lake": "the table that cart_lake_merge keeps current (default: update the warehouse's first)",
    "database": "the source database whose changes are applied (default: shop)",
    "dimensions": "the tables that dim_load keeps current (default: the source's dim_store)",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<36}{_get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(options, name) for name in _get_parameter_types(options.job)
    }
    if options.every and not job_kwargs.get("output"):
        raise SystemExit(
            "--every needs --output, so that each run can resume from the one before"
        )
    spark = build_session()
    result_df = options.job(spark, options.source, **job_kwargs)
    while options.every:
        time.sleep(options.every)
        options.job(spark, options.source, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _show_table(options: argparse.Namespace) -> None:
    open_table(build_session(), options.table).read().filter(options.where).show(
        options.rows, truncate=False
    )


def _publish(options: argparse.Namespace) -> None:
    query = start_publishing(
        open_table(build_session(), options.table),
        ConnectorConfig(options.format, dict(options.option)),
        options.checkpoint,
        f"{options.every} seconds" if options.every else None,
        options.topic_column,
        options.value_column,
    )
    query.awaitTermination()


def _list_superseded_folders(options: argparse.Namespace) -> None:
    spark = build_session()
    for table_path in options.tables:
        for folder in superseded_folders(spark, table_path):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A streaming warehouse for an online shop."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        metavar="JOB", required=True
    )
    for name, job in discover_jobs().items():
        _add_job_options(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    show = subparsers.add_parser(
        "show", help="show the current rows of a table that a streaming job keeps"
    )
    show.add_argument("table", help="the table's folder")
    show.add_argument("--where", default="true", help="a condition in SQL")
    show.add_argument(
        "--rows", type=int, default=_DEFAULT_SHOW_ROWS, help="how many rows to show"
    )
    show.set_defaults(command=_show_table)

    publish = subparsers.add_parser(
        "publish", help="send what is written to such a table to another system"
    )
    publish.add_argument("table", help="the table's folder")
    publish.add_argument(
        "--format",
        required=True,
        help="a format of Spark's writer: kafka, jdbc, json, console",
    )
    publish.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    publish.add_argument(
        "--checkpoint",
        required=True,
        help="the folder that remembers what has been sent",
    )
    publish.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep following the table"
    )
    publish.add_argument(
        "--topic-column", help="for Kafka: the column that names each row's topic"
    )
    publish.add_argument(
        "--value-column", help="for Kafka: the column to send instead of the whole row"
    )
    publish.set_defaults(command=_publish)

    superseded = subparsers.add_parser(
        "superseded", help="list the folders that such tables no longer need"
    )
    superseded.add_argument("tables", nargs="+", help="the tables' folders")
    superseded.set_defaults(command=_list_superseded_folders)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--source", required=True, help="the folder of the raw inputs")
    for name, param_type in _get_parameter_types(job).items():
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if param_type is bool
            else {"type": param_type}
        )
        default = inspect.signature(job).parameters[name].default
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag,
            default=default,
            help=_OPTION_HELP.get(name, f"default: {default}"),
            **type_kwargs,
        )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--rows",
        type=int,
        default=_DEFAULT_SHOW_ROWS,
        help="how many rows of the result to show",
    )
    mode_group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder, as Parquet"
    )
    mode_group.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="run again and again, with this pause",
    )
    parser.set_defaults(command=_run_job, job=job)


def _get_parameter_types(job: Job) -> dict[str, type]:
    """Return the type of each optional job parameter that can be set on the command line."""
    return {
        name: param_type
        for name, param in inspect.signature(job, eval_str=True).parameters.items()
        for param_type in (bool, int, str)
        if param.default is not param.empty
        and param_type in (param.annotation, *get_args(param.annotation))
    }


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
