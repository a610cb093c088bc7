"""Measure the traffic between institutions from sampled flow records."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flowloom import catalog, settings
from flowloom.days import DayRange, today
from flowloom.operators.matrix import MatrixOptions
from flowloom.operators.summaries import SummaryOptions
from flowloom.plans.daily import CaptureJobs, RunResult
from flowloom.plans.discard import discard_days
from flowloom.plans.history import load_deliveries
from flowloom.plans.importing import import_files
from flowloom.plans.publish import publish_from_warehouse
from flowloom.plans.registry import store_registry_from_files
from flowloom.schemas import FLOWS
from flowloom.session import get_session
from flowloom.sources.capture_files import RouterFolders
from flowloom.sources.captures import Archive
from flowloom.sources.lists import read_interface_filters, read_list
from flowloom.sources.registry_files import (
    read_optional_registry_lines,
    read_registry_lines,
)
from flowloom.sources.streams import watch_parquet
from flowloom.sources.summary_files import read_deliveries, watch_deliveries
from flowloom.sources.warehouse import Warehouse
from flowloom.streaming.alerts import CaptureGaps, ThresholdAlerts
from flowloom.streaming.captures import CaptureFollower
from flowloom.streaming.loading import SummaryLoader
from flowloom.streaming.repeats import RouterOverlap, UniqueFlows
from flowloom.streaming.totals import DailySummaries, SlidingRates

FLOW_STREAMS = {
    "daily-summaries": DailySummaries,
    "sliding-rates": SlidingRates,
    "threshold-alerts": ThresholdAlerts,
    "capture-gaps": CaptureGaps,
    "drop-repeats": UniqueFlows,
    "router-overlap": RouterOverlap,
}


def import_captures(spark: SparkSession, args: Namespace) -> None:
    """Add captures decoded to CSV to the Parquet archive that the other commands read."""
    entries = import_files(
        Archive(spark, args.captures), _build_router_folders(spark, args)
    )
    print(f"imported {entries.count()} capture(s)")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Import captures as they arrive, redo the days they touch and keep the matrix current."""
    folders = _build_router_folders(spark, args)
    follower = CaptureFollower(_build_capture_jobs(spark, args), folders)
    follower.start(folders.watch(), args.every).awaitTermination()
    print(
        f"waiting for their first capture: {follower.waiting().count()} router-day(s)"
    )


def registry(spark: SparkSession, args: Namespace) -> None:
    """Build the AS registry anew from the public and private files."""
    warehouse = Warehouse(spark, args.warehouse)
    keywords = read_list(spark, args.keywords) if args.keywords else None
    entries = store_registry_from_files(warehouse, args.public, args.private, keywords)
    print(f"stored {entries.count()} AS numbers")


def run_day(spark: SparkSession, args: Namespace) -> None:
    """Summarise and load one day, then publish the matrix."""
    _print_status_counts(
        _build_capture_jobs(spark, args).run_day(args.day, args.routers)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Summarise and load a month, then publish the matrix. Run it again after a stop."""
    jobs = _build_capture_jobs(spark, args)
    _print_status_counts(
        jobs.backfill_month(args.month.year, args.month.month, args.routers)
    )


def redo(spark: SparkSession, args: Namespace) -> None:
    """Summarise and load a range of days again, then publish the matrix."""
    jobs = _build_capture_jobs(spark, args)
    changes = jobs.redo_days(DayRange(args.first, args.last), args.routers or None)
    jobs.publish()
    for action, count in sorted(changes.groupBy("action").count().collect()):
        print(f"{action}: {count} router-day(s)")


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Start over from the captures. Days whose captures are gone leave the history."""
    jobs = _build_capture_jobs(spark, args)
    captures = jobs.captures()
    complete = captures.router_days().rows.where(jobs.summary_options.is_ready())
    if not args.allow_empty and complete.isEmpty():
        raise ValueError(
            f"{args.captures} has no complete router-day; see --allow-empty"
        )
    _print_status_counts(replace(jobs, base=captures).rebuild())


def discard(spark: SparkSession, args: Namespace) -> None:
    """Take days that were run with wrong settings out of the cache, history and ledger."""
    days = DayRange(args.first, args.last)
    report = discard_days(Warehouse(spark, args.warehouse), days, args.routers or None)
    print(f"discarded {report.where('discarded').count()} router-day(s)")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load delivered summary files, each name once."""
    lines = read_deliveries(spark, args.files)
    entries = load_deliveries(Warehouse(spark, args.warehouse), lines, today())
    print(f"loaded {entries.count()} file(s)")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load the summary files that arrive in a folder."""
    loader = SummaryLoader(Warehouse(spark, args.warehouse))
    loader.start(watch_deliveries(spark, args.inbox), args.every).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current while flow records arrive; a new call carries on."""
    job = FLOW_STREAMS[args.job](spark, args.state)
    job.start(watch_parquet(spark, args.captures, FLOWS), args.every).awaitTermination()
    job.result().show(truncate=60)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the matrix of what is loaded, or of a range of days."""
    warehouse = Warehouse(spark, args.warehouse)
    days = DayRange(*args.days) if args.days else None
    publish_from_warehouse(
        warehouse, _build_matrix_options(spark, args), args.site, days, args.by_receiver
    )
    print(f"published to {args.site or warehouse.site}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold each table's changes together and list the paths that are no longer needed."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables:
        table.compact()
        for folder in table.superseded():
            print(folder)
    for (name,) in warehouse.summaries.discarded.read().toLocalIterator():
        print(f"{warehouse.summaries.path}/{name}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset folder."""
    result = catalog.QUERIES[args.name](spark, args.dataset)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_router_folders(spark: SparkSession, args: Namespace) -> RouterFolders:
    return RouterFolders(
        spark, args.source, args.routers or None, args.suffix or (".csv",)
    )


def _build_capture_jobs(spark: SparkSession, args: Namespace) -> CaptureJobs:
    if args.keywords:
        registry(spark, args)
    summary_options = SummaryOptions(
        limit=args.daily_cut or None,
        predicate=args.where,
        interfaces=(
            read_interface_filters(spark, args.interfaces) if args.interfaces else None
        ),
        require_first_slot=not args.incomplete_days,
    )
    return CaptureJobs(
        Warehouse(spark, args.warehouse),
        args.captures,
        read_registry_lines(spark, args.public),
        read_optional_registry_lines(spark, args.private),
        summary_options,
        _build_matrix_options(spark, args),
    )


def _build_matrix_options(spark: SparkSession, args: Namespace) -> MatrixOptions:
    return MatrixOptions(
        pinned=read_list(spark, args.pinned) if args.pinned else (),
        ranked_senders=args.ranked_senders,
        min_bytes=args.min_bytes,
        sampling_rate=args.sampling_rate,
        research_only=args.research_only,
        countries=args.country,
        excluded_senders=args.exclude_sender,
    )


def _print_status_counts(result: RunResult) -> None:
    for status, count in sorted(result.report.groupBy("status").count().collect()):
        print(f"{status}: {count} router-day(s)")


def _make_date_parser(form: str) -> Callable[[str], date]:
    def calendar_date(text: str) -> date:
        parsed = datetime.strptime(text, form).date()
        if parsed.strftime(form) != text:
            raise ValueError(text)
        return parsed

    return calendar_date


def _add_warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that keeps all results"
    )


def _add_interval(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='such as "5 minutes"; without it, stop once caught up'
    )


def _add_registry_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--public", required=True, help="CSV file of the public AS registry"
    )
    parser.add_argument(
        "--private", help="CSV file of own additions; it may be missing"
    )
    parser.add_argument(
        "--keywords", help="text file of research keywords to use from now on"
    )


def _add_router_folders(parser: ArgumentParser) -> None:
    parser.add_argument(
        "source", help="folder of <router>[/ipv4]/nfcapd.<YYYYMMDDhhmm>.csv"
    )
    parser.add_argument("routers", nargs="*", help="all, if none is given")
    parser.add_argument(
        "--suffix", action="append", help="instead of .csv, as .csv.gz; repeatable"
    )


def _add_summary_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("summaries").add_argument
    add("--captures", required=True, help="Parquet archive or table of flow records")
    add(
        "--daily-cut",
        type=int,
        default=settings.DAILY_ROW_LIMIT,
        help="rows per router-day, 0 for all",
    )
    add("--where", help="SQL condition that flow records must meet")
    add(
        "--interfaces",
        help="CSV file of router,if_index: the incoming interfaces to collect",
    )
    add(
        "--incomplete-days",
        action="store_true",
        help="also take days without a first capture",
    )


def _add_matrix_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("matrix").add_argument
    add("--pinned", help="text file of labels that always get a node, one per line")
    add(
        "--ranked-senders",
        type=int,
        default=settings.RANKED_SENDERS,
        help="nodes by rank",
    )
    add(
        "--min-bytes",
        type=int,
        default=settings.NOISE_THRESHOLD,
        help="smaller cells become 0",
    )
    add(
        "--sampling-rate",
        type=int,
        default=settings.SAMPLING_RATE,
        help="packets per sample",
    )
    add(
        "--research-only",
        action="store_true",
        help="both ends must be research networks",
    )
    add(
        "--country",
        action="append",
        default=[],
        help="one end must be here; repeatable",
    )
    add(
        "--exclude-sender",
        action="append",
        type=int,
        default=[],
        help="AS number; repeatable",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("flowloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": _make_date_parser("%Y%m%d"), "metavar": "YYYYMMDD"}
    pipeline = (
        _add_warehouse,
        _add_registry_files,
        _add_summary_options,
        _add_matrix_options,
    )

    def command(run: Callable, *option_groups: Callable, **texts) -> Callable:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **texts
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)
        return subparser.add_argument

    add = command(import_captures, _add_router_folders)
    add("--captures", required=True, help="the archive")

    command(follow, _add_router_folders, *pipeline, _add_interval)

    command(registry, _add_warehouse, _add_registry_files)

    add = command(run_day, *pipeline)
    add("day", **day)
    add("routers", nargs="+")

    add = command(backfill, *pipeline)
    add("month", type=_make_date_parser("%Y%m"), metavar="YYYYMM")
    add("routers", nargs="+")

    for add in (command(redo, *pipeline), command(discard, _add_warehouse)):
        add("first", **day, help="first day")
        add("last", **day, help="last day")
        add("routers", nargs="*", help="all, if none is given")

    add = command(rebuild, *pipeline)
    add(
        "--allow-empty",
        action="store_true",
        help="go on even if that leaves no history at all",
    )

    add = command(load, _add_warehouse)
    add("files", nargs="+", help="files, folders or patterns")

    add = command(watch, _add_warehouse, _add_interval)
    add("inbox")

    add = command(stream, _add_interval)
    add("job", choices=FLOW_STREAMS)
    add(
        "--captures",
        required=True,
        help="folder in which Parquet files of flow records arrive",
    )
    add("--state", required=True, help="folder for the job's checkpoint and tables")

    add = command(publish, _add_warehouse, _add_matrix_options)
    add("--days", nargs=2, **day, help="first and last day")
    add("--by-receiver", action="store_true", help="make receivers the rows")
    add("--site", help="folder for the two files, instead of the warehouse's own")

    command(compact, _add_warehouse)

    listing = "\n".join(
        f"  {name}: {catalog.get_query_description(name)}" for name in catalog.QUERIES
    )
    add = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add("name", choices=catalog.QUERIES, metavar="NAME")
    add("dataset", help="folder of <table>.parquet")
    add(
        "--output",
        help="new folder for the result as Parquet; without it, show the first rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(get_session(), args)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"flowloom: {str(error).splitlines()[0]}\n")
