"""Command-line interface with one subcommand for each scheduled or manually run job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime

from wharfinger import commands
from wharfinger.jobs.receivables import ALL_EXTRACTS, TRACKED_EXTRACTS
from wharfinger.queries.catalog import all_queries
from wharfinger.session import build_session
from wharfinger.sinks.warehouse import PROD


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wharfinger").setLevel(logging.INFO)
    failed_count = args.command(build_session(settings=_build_spark_conf(args)), args)
    if failed_count and args.strict:
        raise SystemExit(
            f"{failed_count} files or requests could not be loaded; everything else is done"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wharfinger", description="Turn vendor feeds into clean, versioned tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, *arg_groups in (
        (
            "readership",
            commands.run_readership,
            _add_warehouse_args,
            _add_landing_args,
            _add_strict_arg,
            _add_time_format_arg,
        ),
        (
            "receivables",
            commands.run_receivables,
            _add_warehouse_args,
            _add_landing_args,
            _add_strict_arg,
            _add_file_filter_args,
        ),
        (
            "receivables-backfill",
            commands.backfill_receivables,
            _add_warehouse_args,
            _add_landing_args,
            _add_strict_arg,
            _add_extract_arg,
            _add_date_range_args,
        ),
        (
            "receivables-corrections",
            commands.correct_receivables,
            _add_warehouse_args,
            _add_landing_args,
            _add_strict_arg,
        ),
        (
            "rebuild-history",
            commands.rebuild_history,
            _add_warehouse_args,
            _add_extract_arg,
        ),
        ("ads", commands.run_ads, _add_warehouse_args, _add_api_args, _add_strict_arg),
        (
            "ads-backfill",
            commands.backfill_ads,
            _add_warehouse_args,
            _add_api_args,
            _add_strict_arg,
            _add_date_range_args,
        ),
        ("stream-files", commands.stream_files, _add_warehouse_args, _add_landing_args),
        ("stream-ads", commands.stream_ads, _add_warehouse_args),
        ("check-files", commands.check_files, _add_warehouse_args, _add_landing_args),
        (
            "intake",
            commands.take_in_files,
            _add_warehouse_args,
            _add_landing_args,
            _add_strict_arg,
        ),
        (
            "withdraw",
            commands.withdraw,
            _add_warehouse_args,
            _add_raw_table_arg,
            _add_files_arg,
        ),
        ("compact", commands.compact, _add_warehouse_args, _add_raw_tables_arg),
        ("repair", commands.repair_table, _add_warehouse_args, _add_raw_table_arg),
        (
            "report-collections",
            commands.report_collections,
            _add_warehouse_args,
            _add_date_range_args,
        ),
        ("report-audience", commands.report_audience, _add_warehouse_args),
        ("report-ads", commands.report_ads, _add_warehouse_args, _add_date_range_args),
        ("report-loads", commands.report_loads, _add_warehouse_args),
        (
            "learn-payments",
            commands.learn_payments,
            _add_warehouse_args,
            _add_cut_off_arg,
        ),
        (
            "recommend",
            commands.recommend_reports,
            _add_warehouse_args,
            _add_cut_off_arg,
        ),
        ("forecast", commands.forecast_spend, _add_warehouse_args, _add_cut_off_arg),
        ("obsolete", commands.list_obsolete, _add_warehouse_args),
        ("query", commands.run_query, _add_query_args),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_args in (*arg_groups, _add_session_args):
            add_args(subparser)
    return parser


def _add_session_args(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--catalog",
        choices=("in-memory", "hive"),
        help="with hive, views go to the metastore and outlive the job",
    )
    add(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )


def _build_spark_conf(args: Namespace) -> dict[str, str]:
    catalog_conf = (
        {"spark.sql.catalogImplementation": args.catalog} if args.catalog else {}
    )
    return catalog_conf | dict(args.conf)


def _add_warehouse_args(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="holds the tables of all environments",
    )
    add(
        "--env",
        default=PROD,
        help="the environment; only %(default)s, the default, publishes views",
    )
    add(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time, UTC without an offset; default now",
    )
    add(
        "--inherit",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="earlier rows of a table",
    )
    add(
        "--view-database",
        default="replica",
        help="where views are published; default %(default)s",
    )


def _add_landing_args(parser: ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--landing",
        type=_parse_key_value,
        action="append",
        metavar="AREA=FOLDER",
        help="for the areas a to e and receivables",
    )
    add("--landing-table", metavar="PATH", help="a Parquet table of landed files")


def _add_api_args(parser: ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--api-url",
        help=f"the reporting endpoint; its token is read from {commands.TOKEN_VARIABLE}",
    )
    add(
        "--responses",
        metavar="PATH",
        help="a Parquet table of saved responses to answer from instead",
    )
    parser.add_argument(
        "--accounts",
        metavar="PATH",
        help="a Parquet table of account_id and the API's own api_id",
    )


def _add_strict_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="end with an error if any input could not be loaded",
    )


def _add_file_filter_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extracts", nargs="+", choices=ALL_EXTRACTS, default=ALL_EXTRACTS
    )
    parser.add_argument("--token", help="load only the files whose names contain this")


def _add_extract_arg(parser: ArgumentParser) -> None:
    parser.add_argument("extract", choices=TRACKED_EXTRACTS)


def _add_raw_table_arg(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=commands.FEEDS_BY_TABLE)


def _add_raw_tables_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=commands.FEEDS_BY_TABLE,
        default=list(commands.FEEDS_BY_TABLE),
    )


def _add_files_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "files", nargs="+", metavar="FILE", help="a file's name as the ledger has it"
    )


def _add_time_format_arg(parser: ArgumentParser) -> None:
    help_text = (
        "a Spark datetime pattern for times in none of the known forms; repeatable"
    )
    parser.add_argument(
        "--time-form", action="append", default=[], metavar="PATTERN", help=help_text
    )


def _add_date_range_args(parser: ArgumentParser) -> None:
    for name in ("--first-day", "--last-day"):
        parser.add_argument(
            name, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )


def _add_cut_off_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        required=True,
        help="learn only from before this day",
    )


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds each input table as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder to write the result to, as Parquet",
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not (key and value):
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value
