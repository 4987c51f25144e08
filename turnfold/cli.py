"""Aggregate bot logs into session rows and load them.

A TABLE is a path, or table:NAME for a table in the Spark catalog. Commands exit with a non-zero status on failure.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from turnfold.catalog import discover_queries
from turnfold.ingest.lines import ingest_lines
from turnfold.plans.backfill import backfill
from turnfold.plans.loads import (
    daily_load,
    reload_days,
    build_report_between,
    upsert_sessions,
)
from turnfold.sessions.report import build_session_report
from turnfold.sources.log_lines import read_log_files
from turnfold.sources.tables import CatalogTable, FileTable, Table
from turnfold.sources.target import CATALOG_PREFIX, dated_target
from turnfold.streaming.feed import Feed
from turnfold.streaming.live_tables import (
    FallbackAlerts,
    HourlyTraffic,
    SessionState,
    TransferContext,
)
from turnfold.streaming.loads import ingest_log_files, keep_unique_entries
from turnfold.streaming.profiles import maintain_profiles
from turnfold.streaming.warehouse import incremental_load, load_files

STREAM_JOBS = {
    "load": incremental_load,
    "files": load_files,
    "entries": keep_unique_entries,
    "lines": ingest_log_files,
    "sessions": SessionState().maintain,
    "traffic": HourlyTraffic().maintain,
    "alerts": FallbackAlerts().maintain,
    "transfers": TransferContext().maintain,
    "profiles": maintain_profiles,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("turnfold").setLevel(logging.INFO)
    args.action(args)


def _cmd_list(_: argparse.Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a query on a data directory and show or write the result."""
    result = discover_queries()[args.query](_get_spark_session(), args.data_dir)
    if args.output:
        args.output.append(result)
    else:
        result.show()


def _cmd_report(args: argparse.Namespace) -> None:
    """Write the full 28-column report for a log table."""
    args.output.append(
        build_session_report(
            _get_source_table(args).read(_get_spark_session()),
            args.quarantine,
            args.strip_prefix,
        )
    )


def _cmd_daily_load(args: argparse.Namespace) -> None:
    """Stage one day's report as CSV and append it to the target."""
    result = daily_load(
        _get_spark_session(),
        _get_source_table(args),
        args.staging_root,
        args.target,
        args.day,
    )
    print(f"{result.day}: {result.status}, {result.sessions} sessions")


def _cmd_reload(args: argparse.Namespace) -> None:
    """Overwrite a date range in a date-partitioned target."""
    session_count = reload_days(
        _get_spark_session(),
        _get_source_table(args),
        args.first_day,
        args.last_day,
        args.target,
    )
    print(f"{session_count} sessions written")


def _cmd_upsert(args: argparse.Namespace) -> None:
    """Upsert the sessions for a date range into a date-partitioned target."""
    result = upsert_sessions(
        build_report_between(
            _get_source_table(args).read(_get_spark_session()),
            args.first_day,
            args.last_day,
        ),
        args.target,
    )
    if args.actions:
        args.actions.append(result.actions)
    print(f"{result.inserted} sessions inserted, {result.updated} updated")


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Backfill a date range, resuming where a previous run stopped."""
    ledger = backfill(
        _get_spark_session(),
        _get_source_table(args),
        args.first_day,
        args.last_day,
        args.target,
        args.ledger,
    )
    for row in (
        ledger.where(ledger["load_date"].between(args.first_day, args.last_day))
        .sort("load_date")
        .collect()
    ):
        print(f"{row.load_date}: {row.status}, {row.sessions} sessions")


def _cmd_ingest(args: argparse.Namespace) -> None:
    """Ingest a directory of JSON Lines files into a log table and quarantine invalid lines."""
    ingest_lines(
        read_log_files(_get_spark_session(), args.files), args.output, args.quarantine
    )


def _cmd_stream(args: argparse.Namespace) -> None:
    """Incrementally update a table from new files in a directory."""
    file_format = args.format or (
        "text" if args.job in ("files", "lines") else "parquet"
    )
    STREAM_JOBS[args.job](
        _get_spark_session(),
        Feed(args.source, args.checkpoint, file_format, args.interval),
        args.output,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="turnfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    table_kwargs = {"type": _table, "metavar": "TABLE"}

    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", required=True, metavar="TABLE", help="the log table"
    )
    source_parser.add_argument(
        "--format", default="parquet", help="its Spark data source"
    )
    source_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of that source",
    )
    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--first-day", required=True, type=date.fromisoformat
    )
    date_range_parser.add_argument("--last-day", required=True, type=date.fromisoformat)
    date_range_parser.add_argument(
        "--target", required=True, type=dated_target, metavar="TABLE"
    )

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_command("list", _cmd_list)
    add_argument = add_command("run", _cmd_run)
    add_argument("query", choices=discover_queries(), metavar="QUERY")
    add_argument("--data-dir", required=True)
    add_argument("--output", **table_kwargs)
    add_argument = add_command("report", _cmd_report, source_parser)
    add_argument("--output", required=True, **table_kwargs)
    add_argument(
        "--quarantine", help="takes the entries without a usable time", **table_kwargs
    )
    add_argument(
        "--strip-prefix",
        action="store_true",
        help="also find fields whose keys repeat the payload's name",
    )
    add_argument = add_command("daily-load", _cmd_daily_load, source_parser)
    add_argument("--day", type=date.fromisoformat, help="today in UTC by default")
    add_argument("--staging-root", required=True)
    add_argument("--target", required=True, **table_kwargs)
    add_command("reload", _cmd_reload, source_parser, date_range_parser)
    add_argument = add_command("upsert", _cmd_upsert, source_parser, date_range_parser)
    add_argument(
        "--actions",
        help="takes the list of inserted and updated sessions",
        **table_kwargs,
    )
    add_argument = add_command(
        "backfill", _cmd_backfill, source_parser, date_range_parser
    )
    add_argument("--ledger", required=True, metavar="PATH")
    add_argument = add_command("ingest", _cmd_ingest)
    add_argument("--files", required=True, metavar="PATH")
    add_argument("--output", required=True, **table_kwargs)
    add_argument("--quarantine", required=True, **table_kwargs)
    add_argument = add_command("stream", _cmd_stream)
    add_argument("job", choices=STREAM_JOBS)
    for name in ("--source", "--checkpoint"):
        add_argument(name, required=True, metavar="PATH")
    add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="for load and files also table:NAME",
    )
    add_argument("--format", help="text for files and lines, else parquet")
    add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    return parser


def _table(
    name: str, file_format: str = "parquet", options: Sequence[str] = ()
) -> Table:
    if name.startswith(CATALOG_PREFIX):
        return CatalogTable(name.removeprefix(CATALOG_PREFIX))
    return FileTable(
        name, file_format, dict(option.split("=", 1) for option in options)
    )


def _get_source_table(args: argparse.Namespace) -> Table:
    return _table(args.source, args.format, args.option)


def _get_spark_session() -> SparkSession:
    """Return the session configured by ``spark-submit``. The web UI is disabled because plans can expose session ids."""
    return (
        SparkSession.builder.appName("turnfold")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
