"""Load, repair and report on a hospital warehouse."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardhouse.catalog import JOBS
from wardhouse.days import business_day, day_range, format_days
from wardhouse.errors import ValidationFailed, WarehouseError
from wardhouse.hospital import DIMENSIONS, ENTITIES, FACTS
from wardhouse.ingest.detected import DetectedCsvSource
from wardhouse.plans import erasure, merges, reloads, repairs, runs
from wardhouse.plans.contents import table_totals
from wardhouse.plans.warehouse import Warehouse
from wardhouse.quality.integrity import audit
from wardhouse.session import build_session
from wardhouse.sources.filesystem import Location
from wardhouse.sources.raw import CsvSource, ParquetSource, Source
from wardhouse.streaming.feeds import Feed
from wardhouse.streaming.gold import stream_events_to_facts, stream_exports_to_dimension

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}
_SOURCES = {
    "csv": CsvSource,
    "csv-lines": partial(CsvSource, multi_line=False),
    "csv-auto": DetectedCsvSource,
    "parquet": ParquetSource,
}

_ARGUMENTS = {
    "day": {"type": business_day, "help": "a date, or a run timestamp"},
    "first": {"type": business_day, "help": "the first day"},
    "last": {"type": business_day, "help": "the last day, included"},
    "table": {"choices": runs.STEPS},
    "dimension": {"choices": _DIMENSIONS},
    "name": {"choices": JOBS, "metavar": "name", "help": "one of: %(choices)s"},
    "query": {"help": "a Spark SQL statement"},
    "patients": {"help": "a Parquet table with cleaned ids in its column patient_id"},
    "persons": {"help": "a Parquet table with the columns patient_id and person"},
    "--source": {"help": "the folder of raw files"},
    "--format": {
        "choices": _SOURCES,
        "default": "csv",
        "help": "of the raw files (default: csv)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any rejected or repeated row",
    },
    "--replace": {
        "action": "store_true",
        "help": "let a late export replace stored gold rows",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "skip rows received before this time",
    },
    "--landing": {
        "required": True,
        "help": "a folder with a subfolder of Parquet per entity",
    },
    "--output": {
        "help": "a new folder for the whole result, instead of showing its first rows"
    },
    "--conf": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "a Spark setting; repeatable",
    },
}
_SOURCE_ARGUMENTS = ("--source", "--format")


def _create_source(warehouse: Warehouse, args: Namespace) -> Source:
    if args.source is None:
        raise WarehouseError(f"{args.command} needs --source")
    return _SOURCES[args.format](warehouse.spark, args.source)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def run(warehouse: Warehouse, args: Namespace) -> None:
    """Load one day into all tables, resume that day's run, or ingest its late export."""
    source = _create_source(warehouse, args)
    runs.run_day(warehouse, source, args.day, strict=args.strict, replace=args.replace)


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load a date range with one job per table."""
    source = _create_source(warehouse, args)
    date_range = (args.first, args.last)
    runs.backfill(
        warehouse, source, *date_range, strict=args.strict, replace=args.replace
    )


def load_table(warehouse: Warehouse, args: Namespace) -> None:
    """Load one day into one table; gold tables reject days that are already loaded."""
    source = _create_source(warehouse, args) if args.source else None
    runs.load_table(warehouse, args.table, args.day, source, strict=args.strict)


def follow(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally update the gold tables from files that have landed since the last run."""
    landed_entities = Location(warehouse.spark, args.landing).names()
    feeds = {
        table: Feed(
            warehouse.spark, table.entity, f"{args.landing}/{table.entity.name}"
        )
        for table in (*DIMENSIONS, *FACTS)
        if table.entity.name in landed_entities
    }
    with warehouse.writing():
        for dimension in filter(feeds.__contains__, DIMENSIONS):
            stream_exports_to_dimension(warehouse, dimension, feeds[dimension])
        stream_events_to_facts(
            warehouse, [feeds[fact] for fact in FACTS if fact in feeds]
        )


def reload(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the events of already loaded days with the current source data."""
    reloads.reload_events(
        warehouse, _create_source(warehouse, args), day_range(args.first, args.last)
    )


def reload_late(warehouse: Warehouse, args: Namespace) -> None:
    """Reload the days affected by events that arrived after their nightly load."""
    reloads.reload_late_days(warehouse, _create_source(warehouse, args), args.since)


def rewind(warehouse: Warehouse, args: Namespace) -> None:
    """Roll a dimension back to before the given day and mark downstream data as stale."""
    reloads.rewind_dimension(warehouse, _DIMENSIONS[args.dimension], args.day)


def withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back a faulty export and replay subsequent loads."""
    reloads.withdraw_export(warehouse, _DIMENSIONS[args.dimension], args.day)


def rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild both dimensions from all snapshots, then the facts and the aggregate."""
    with warehouse.writing():
        repairs.rebuild_dimensions(warehouse)
        runs.refresh(warehouse)


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Reload all stale days."""
    runs.refresh(warehouse, _create_source(warehouse, args) if args.source else None)


def close_versions(warehouse: Warehouse, args: Namespace) -> None:
    """Repair a dimension in which superseded versions were left active."""
    repairs.close_unclosed_versions(warehouse, _DIMENSIONS[args.dimension])


def recover(warehouse: Warehouse, args: Namespace) -> None:
    """Load quarantined encounters whose patient records arrived late."""
    print(f"recovered {repairs.recover_late_patients(warehouse).count()} encounters")


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge each person's IDs into one patient and recompute the aggregate."""
    merges.merge_patients(warehouse, warehouse.spark.read.parquet(args.persons))


def erase(warehouse: Warehouse, args: Namespace) -> None:
    """Permanently delete patients from all tables and exclude them from future loads."""
    erasure.erase_patients(warehouse, warehouse.spark.read.parquet(args.patients))


def status(warehouse: Warehouse, args: Namespace) -> None:
    """Show each table's row counts and monetary totals for a date range, and any stale days."""
    days = day_range(args.first, args.last)
    totals_df = table_totals(warehouse, days).orderBy("day", "table_name")
    totals_df.show(len(days) * len(runs.STEPS), truncate=False)
    for table in runs.STEPS:
        if stale_days := warehouse.journal(table).stale():
            print(f"{table} awaits a refresh of {format_days(stale_days)}")


def check(warehouse: Warehouse, args: Namespace) -> None:
    """Validate the gold table constraints and fail on any violation."""
    results = audit(warehouse).collect()
    for table, rule, violation_count, passed in results:
        print(
            f"{table:22}{rule:24}{'ok' if passed else f'{violation_count} violations'}"
        )
    if not all(result.passed for result in results):
        raise ValidationFailed("the warehouse breaks its constraints")


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report, check, model or trial load on a warehouse or on raw Parquet tables."""
    _write_or_show(JOBS[args.name](warehouse.spark, args.folder), args)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query on the gold and bronze tables."""
    warehouse.create_views(
        entity for entity in ENTITIES if entity.bronze_table in args.query.lower()
    )
    _write_or_show(warehouse.spark.sql(args.query), args)


_COMMANDS: dict[Callable[[Warehouse, Namespace], None], tuple[str, ...]] = {
    run: ("day", *_SOURCE_ARGUMENTS, "--strict", "--replace"),
    backfill: ("first", "last", *_SOURCE_ARGUMENTS, "--strict", "--replace"),
    load_table: ("table", "day", *_SOURCE_ARGUMENTS, "--strict"),
    follow: ("--landing",),
    reload: ("first", "last", *_SOURCE_ARGUMENTS),
    reload_late: (*_SOURCE_ARGUMENTS, "--since"),
    rewind: ("dimension", "day"),
    withdraw: ("dimension", "day"),
    rebuild: (),
    refresh: _SOURCE_ARGUMENTS,
    close_versions: ("dimension",),
    recover: (),
    merge: ("persons",),
    erase: ("patients",),
    status: ("first", "last"),
    check: (),
    report: ("name", "--output"),
    sql: ("query", "--output"),
}
_COMMANDS_WITHOUT_WAREHOUSE = (run, backfill, load_table, follow, report)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for action, arguments in _COMMANDS.items():
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("folder", help="the warehouse folder")
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on ``WarehouseError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardhouse").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf or [])
    try:
        warehouse = Warehouse(build_session(settings=settings), args.folder)
        if args.action not in _COMMANDS_WITHOUT_WAREHOUSE and not warehouse.exists():
            raise WarehouseError(f"there is no warehouse in {args.folder}")
        args.action(warehouse, args)
    except WarehouseError as error:
        print(f"wardhouse: {error}", file=sys.stderr)
        return 1
    return 0
