"""Run a usage-statistics job from the command line or from a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyspan.functions.lookback import DEFAULT_WINDOWS, in_date_range
from tallyspan.plans import (
    daily,
    deliveries,
    incremental,
    ingest,
    removal,
    results,
    screening,
    stores,
    views,
    year,
)
from tallyspan.sources.minute_files import read_files_in_range, stream_files
from tallyspan.sources.tables import TABLE_SCHEMAS, is_packed
from tallyspan.spans import Span
from tallyspan.storage.csv_export import export_results
from tallyspan.storage.housekeeping import list_obsolete_folders
from tallyspan.storage.warehouse import Warehouse
from tallyspan.streaming.minute_files import ingest_files
from tallyspan.streaming.runner import run_available

Command = Callable[[Warehouse, argparse.Namespace], None]

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "folder of the tables that the jobs keep",
    },
    "--input": {
        "required": True,
        "help": "root of the minute files, or a .parquet table of them",
    },
    "--events": {"required": True, "help": "Parquet table of typed events"},
    "--tenants": {
        "required": True,
        "help": "Parquet table of clients and their time zones",
    },
    "--requests": {"required": True, "help": "Parquet table of erasure requests"},
    "--as-of": {
        **_DATE_OPTION,
        "required": True,
        "help": "run date; windows end the day before",
    },
    "--first-run": {
        **_DATE_OPTION,
        "required": True,
        "help": "first run date that was missed",
    },
    "--from-day": {
        **_DATE_OPTION,
        "default": date.min,
        "help": "first day to read (default: all)",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "UTC time of the run",
    },
    "--windows": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_WINDOWS,
        "help": "lengths in days",
    },
    "--csv-snapshots": {"help": "root of yearly CSV snapshots from which to continue"},
    "--export-to": {
        "help": "root of the CSV result folders (default: in the warehouse)"
    },
    "--output": {
        "help": "new folder for the whole result as CSV (default: print the first rows)"
    },
    "statement": {
        "help": "SQL over analytics, usage_results and the view of each measure"
    },
}


def _run_daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Roll the yearly snapshot forward, publish the measures and export them as CSV."""
    daily.run_daily(
        warehouse,
        args.input,
        args.as_of,
        args.windows,
        args.csv_snapshots,
        args.export_to,
    )


def _run_daily_local(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish and export the measures using each client's local time zone."""
    tenants = _read_table(warehouse, "tenants", args.tenants)
    daily.run_daily_local(
        warehouse,
        args.input,
        tenants,
        args.run_at,
        args.windows,
        args.from_day,
        args.export_to,
    )


def _run_incremental(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the measures from the last run's state and the events that arrived since."""
    incremental.run_incremental(
        warehouse, _read_events(warehouse, args), args.as_of, args.windows
    )


def _run_catch_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill results for every incomplete run date in a range."""
    results.catch_up(
        warehouse,
        _read_events(warehouse, args),
        args.first_run,
        args.as_of,
        args.windows,
    )


def _run_restate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Restate the results of an incremental run to include late-arriving events."""
    events = _read_events(warehouse, args)
    run_at = incremental.get_run_cutoff(args.as_of)
    results.restate(warehouse, events, args.as_of, run_at, args.windows)


def _run_rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the yearly snapshot from the raw files, including late-arriving ones."""
    year.rebuild_year(warehouse, args.input, args.as_of)


def _run_export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the published results for a run date as CSV."""
    published = results.read_published_results(warehouse, args.as_of)
    export_results(
        published, args.export_to or warehouse.export_root, lambda client: args.as_of
    )


def _run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact minute files into a typed event table and quarantine corrupt documents."""
    ingest.compact_files(
        warehouse, read_files_in_range(warehouse.spark, args.input, args.from_day)
    )


def _run_pack(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add the minute files that landed since the last call to <warehouse>/minute_files.parquet."""
    ingest.pack_files(warehouse, args.input, args.from_day)


def _run_ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream the minute files that landed since the last call into the counted usage store."""
    spark, packed_path = warehouse.spark, args.input
    if not is_packed(packed_path):
        _run_pack(warehouse, args)
        packed_path = warehouse.packed_files
    run_available(spark, ingest_files(warehouse, stream_files(spark, packed_path)))


def _run_legacy_reports(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the three legacy reports as CSV directly from the minute files."""
    root = args.export_to or f"{warehouse.root}/older_reports"
    deliveries.export_legacy_reports(
        warehouse.spark, args.input, root, args.as_of, args.windows
    )


def _run_screen(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Quarantine events from users whose activity rate indicates automation."""
    screening.screen_automated_users(warehouse, _read_events(warehouse, args))


def _run_expire_states(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Expire saved states needed only by runs before the given run date."""
    incremental.expire_states(warehouse, args.as_of)


def _run_build_usage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build or overwrite date partitions in the daily usage store."""
    events = _read_events(warehouse, args).filter(
        in_date_range(args.from_day, date.max)
    )
    stores.build_daily_usage(warehouse, events)


def _run_retention(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Drop date partitions older than a year from the event-level stores."""
    for store in (warehouse.deliveries, warehouse.compacted_events):
        removal.apply_retention(store, args.as_of)


def _run_erase(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove users from the daily usage store and the last-seen state."""
    removal.erase_users(
        warehouse, _read_table(warehouse, "erasure_requests", args.requests), args.as_of
    )


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run SQL over the snapshot and the results of a daily run."""
    events = warehouse.snapshot(Span.year_before(args.as_of)).read()
    views.register_views(warehouse, events, args.as_of)
    result = warehouse.spark.sql(args.statement)
    if args.output:
        result.write.csv(args.output, header=True)
    else:
        result.show(100, truncate=False)


def _run_list_obsolete(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders that are no longer used and may be purged."""
    for folder in list_obsolete_folders(warehouse):
        print(folder)


_COMMANDS: dict[str, tuple[Command, str]] = {
    "daily": (_run_daily, "--input --as-of --windows --csv-snapshots --export-to"),
    "daily-local": (
        _run_daily_local,
        "--input --tenants --run-at --windows --from-day --export-to",
    ),
    "incremental": (_run_incremental, "--events --as-of --windows"),
    "catch-up": (_run_catch_up, "--events --first-run --as-of --windows"),
    "restate": (_run_restate, "--events --as-of --windows"),
    "rebuild": (_run_rebuild, "--input --as-of"),
    "export": (_run_export, "--as-of --export-to"),
    "compact": (_run_compact, "--input --from-day"),
    "pack": (_run_pack, "--input --from-day"),
    "ingest": (_run_ingest, "--input --from-day"),
    "older-reports": (_run_legacy_reports, "--input --as-of --windows --export-to"),
    "screen": (_run_screen, "--events"),
    "expire-states": (_run_expire_states, "--as-of"),
    "build-usage": (_run_build_usage, "--events --from-day"),
    "retain": (_run_retention, "--as-of"),
    "erase": (_run_erase, "--requests --as-of"),
    "sql": (_sql, "--as-of --output statement"),
    "obsolete": (_run_list_obsolete, ""),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the scheduler can detect failures."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyspan").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tallyspan {args.name}").getOrCreate()
    args.command(Warehouse(spark, args.warehouse), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyspan", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ("--warehouse", *options.split()):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _read_table(warehouse: Warehouse, table: str, path: str) -> DataFrame:
    return warehouse.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _read_events(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return _read_table(warehouse, "usage_events", args.events)
