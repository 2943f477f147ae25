"""Command line entry points: ``python -m requited <command>``, or the same through ``spark-submit``."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from requited import schemas
from requited.operators import compaction, erasure, lake_queries, lake_repair, records
from requited.operators.daily_matching import DailyMatcher
from requited.operators.enrichment import UserDimension
from requited.operators.outages import find_outages
from requited.operators.user_history import UserHistory
from requited.plans.index import JOBS
from requited.session import build_session, local_session
from requited.sources.catalog import CatalogLake
from requited.sources.inputs import read_source, read_users
from requited.sources.lake import FILE_FORMATS, Lake, RowCountError
from requited.sources.logs import EARLIEST, LATEST, MATCH_TOPIC, SWIPE_TOPIC, open_log
from requited.sources.scratch import scratch_scope
from requited.sources.tables import (
    MAX_BATCH_BYTES,
    Batch,
    SnapshotTable,
    WriteConflictError,
)
from requited.sources.warehouse import Warehouse
from requited.streaming import consumers, counters, end_to_end
from requited.streaming.arrival_matcher import ArrivalMatcher
from requited.streaming.dashboard import Dashboard
from requited.streaming.hot_keys import HotKeys
from requited.streaming.matcher import LikeExpiry, start_matcher
from requited.streaming.retries import RetryFilter
from requited.streaming.runtime import (
    DEFAULT_INTERVAL,
    StreamJob,
    StreamRun,
    await_queries,
)
from requited.streaming.sessions import Sessions
from requited.streaming.trending import TrendingTargets
from requited.streaming.wait_state import WaitPolicy

LOCAL_WAREHOUSE = "warehouse"

REQUEST_STREAMS: dict[str, Callable[[SparkSession, str], StreamJob]] = {
    "client_hours": counters.client_hour_counters,
    "expired_likes": LikeExpiry,
    "hot_keys": HotKeys,
    "latest_decisions": counters.latest_decisions,
    "sessions": Sessions,
    "trending_targets": TrendingTargets,
    "without_retries": RetryFilter,
}

Command = Callable[[Warehouse, Namespace], Any]
Option = tuple[str, dict[str, Any]]

_COMMANDS: list[tuple[Command, Sequence[Option]]] = []

_USERS = (
    "--users",
    {
        "required": True,
        "help": "the user dimension: a Parquet location or a catalog table",
    },
)
_REQUESTS = ("requests", {"help": "Parquet location of swipe requests"})
_DELIVERIES = ("deliveries", {"help": "Parquet location of received notifications"})
_START_OFFSET = (
    "--start",
    {
        "choices": [LATEST, EARLIEST],
        "default": LATEST,
        "help": "where a new checkpoint begins",
    },
)
_TABLE = ("--table", {"help": "a catalog table; default: the warehouse's lake"})
_TIME_RANGE = [
    (name, {"type": datetime.fromisoformat, "help": "UTC time"})
    for name in ("start", "end")
]
_GRACE = (
    "--grace-days",
    {
        "type": float,
        "default": WaitPolicy().grace.days,
        "help": "keep expired waits this long (default: %(default)s)",
    },
)
_USERS_MAX_AGE = timedelta(minutes=5)
_HANDLED_ERRORS = (
    lake_queries.UnreadableTableError,
    records.UndecodableRecordError,
    RowCountError,
    WriteConflictError,
)


def _trigger_options(default: str = DEFAULT_INTERVAL) -> tuple[Option, Option]:
    return (
        (
            "--every",
            {
                "default": default,
                "help": "time between micro-batches (default: %(default)s)",
            },
        ),
        (
            "--once",
            {
                "dest": "every",
                "action": "store_const",
                "const": None,
                "help": "catch up, then stop",
            },
        ),
    )


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it. Its docstring is the help text and its result is printed."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


@command(
    (
        "--reset-lake",
        {"action": "store_true", "help": "drop the lake and its checkpoint first"},
    )
)
def setup(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create the lake and the timeline if they do not exist."""
    warehouse.set_up(args.reset_lake)
    return warehouse.describe()


@command(
    _REQUESTS,
    ("--follow", {"action": "store_true", "help": "keep publishing new files"}),
    *_trigger_options(),
)
def publish_swipes(warehouse: Warehouse, args: Namespace) -> None:
    """Publish swipe requests to the swipe log."""
    if args.follow:
        run = StreamRun(warehouse.checkpoint("intake"), args.every)
        await_queries(
            consumers.publish_swipes(
                _read_request_stream(warehouse, args), warehouse.swipe_log, run
            )
        )
    else:
        consumers.publish_swipes(
            warehouse.spark.read.parquet(args.requests), warehouse.swipe_log
        )


@command(_DELIVERIES)
def publish_matches(warehouse: Warehouse, args: Namespace) -> None:
    """Publish a table of matches to the match log, for a replay."""
    consumers.publish_deliveries(
        warehouse.spark.read.parquet(args.deliveries), warehouse.match_log
    )


@command(
    _START_OFFSET,
    ("--checkpoint", {"help": "default: inside the warehouse"}),
    (
        "--strict",
        {
            "action": "store_true",
            "help": "fail on an undecodable record instead of setting it aside",
        },
    ),
    _GRACE,
    *_trigger_options(),
)
def match(warehouse: Warehouse, args: Namespace) -> None:
    """Run the streaming matcher from the swipe log to the match log."""
    run = StreamRun(args.checkpoint or warehouse.checkpoint("matcher"), args.every)
    quarantine = None if args.strict else warehouse.quarantine("matcher")
    await_queries(
        start_matcher(
            warehouse.swipe_log,
            warehouse.match_log,
            run,
            args.start,
            _policy(args),
            quarantine,
        )
    )


@command(("--start", {**_START_OFFSET[1], "default": EARLIEST}), *_trigger_options())
def match_on_arrival(warehouse: Warehouse, args: Namespace) -> None:
    """Run the streaming matcher on processing time instead of record timestamps, and store each like's outcome."""
    run = StreamRun(warehouse.checkpoint("arrival-matcher"), args.every)
    await_queries(ArrivalMatcher(warehouse).follow(run, args.start))


@command(
    ("day", {"type": date.fromisoformat, "help": "UTC date, such as 2025-03-01"}),
    _REQUESTS,
)
def match_day(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the daily batch matcher for one day."""
    matcher = DailyMatcher(warehouse.spark, warehouse.table_location("daily_waits"))
    matcher.run_day(args.day, warehouse.spark.read.parquet(args.requests))
    summary = matcher.summary()
    return summary.filter(summary.run_date == args.day)


@command(
    ("--restore", {"help": "Parquet location of timeline items to load first"}),
    *_trigger_options(),
)
def consume_matches(warehouse: Warehouse, args: Namespace) -> None:
    """Write matches to both users' timelines, then send notifications."""
    if args.restore:
        warehouse.timeline.restore(warehouse.spark.read.parquet(args.restore))
    await_queries(consumers.start_match_consumer(warehouse, args.every))


@command(*_trigger_options())
def dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Keep the dashboard's tables up to date from the match log."""
    dashboard_job = Dashboard(warehouse.spark, warehouse.table_location("dashboard"))
    run = StreamRun(warehouse.checkpoint("dashboard"), args.every)
    await_queries(
        dashboard_job.start(
            records.as_deliveries(warehouse.match_log.subscribe(run.checkpoint)), run
        )
    )
    return dashboard_job.read()


@command(
    ("table", {"choices": REQUEST_STREAMS}), _REQUESTS, *_trigger_options("1 minute")
)
def track(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Keep one analytics table up to date from a stream of requests."""
    job = REQUEST_STREAMS[args.table](
        warehouse.spark, warehouse.table_location(args.table)
    )
    await_queries(
        job.start(
            _read_request_stream(warehouse, args),
            StreamRun(warehouse.checkpoint(args.table), args.every),
        )
    )
    return job.read()


@command(_REQUESTS, _GRACE, *_trigger_options())
def live_path(warehouse: Warehouse, args: Namespace) -> None:
    """Run the swipe publisher, matcher and match consumer together."""
    run = StreamRun(warehouse.checkpoints.uri, args.every)
    end_to_end.run_live_pipeline(
        warehouse, _read_request_stream(warehouse, args), run, _policy(args)
    )


@command(_USERS, *_trigger_options())
def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream the swipe log into the lake."""
    users = UserDimension(
        lambda: read_users(warehouse.spark, args.users),
        _USERS_MAX_AGE if args.every else None,
    )
    await_queries(consumers.start_lake_ingestion(warehouse, users, args.every))


@command(
    ("catalog_namespace", {"help": "such as my_catalog.raw"}),
    (
        "--format",
        {
            "default": "parquet",
            "help": "the table format, such as iceberg (default: %(default)s)",
        },
    ),
    _USERS,
    *_trigger_options(),
)
def ingest_to_catalog(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stream the swipe log into a catalog table of the given format instead of the warehouse's lake."""
    lake = CatalogLake(warehouse.spark, args.catalog_namespace, args.format)
    lake.set_up()
    run = StreamRun(warehouse.checkpoint(lake.table), args.every)
    await_queries(
        consumers.start_catalog_ingestion(
            warehouse.swipe_log, read_users(warehouse.spark, args.users), lake, run
        )
    )
    return lake.trends()


@command(_USERS)
def analytics_path(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Catch up on ingestion, compact and verify the lake, and show the trends."""
    return end_to_end.run_analytics_pipeline(
        warehouse, UserDimension(lambda: read_users(warehouse.spark, args.users))
    )


@command(("history", {"help": "Parquet location of lake rows"}))
def load_lake(warehouse: Warehouse, args: Namespace) -> None:
    """Load historical data into the lake. Each location is loaded only once."""
    warehouse.lake.store(
        warehouse.spark.read.parquet(args.history), Batch(args.history, 0)
    )


@command(
    ("table", {"help": "a catalog name, such as raw.swipes"}),
    (
        "--location",
        {
            "help": "a folder on any of Hadoop's file systems; default: where the lake is now"
        },
    ),
    (
        "--format",
        {
            "choices": FILE_FORMATS,
            "default": "parquet",
            "help": "with --location (default: %(default)s)",
        },
    ),
)
def reset_lake(warehouse: Warehouse, args: Namespace) -> None:
    """Drop a table and its checkpoint, and recreate it as an empty lake. Its trends view is preserved."""
    lake = (
        Lake.at(warehouse.spark, args.table, args.location, args.format)
        if args.location
        else _resolve_lake(warehouse, args)
    )
    lake.reset()


@command(
    (
        "--file-bytes",
        {
            "type": int,
            "default": compaction.TARGET_FILE_BYTES,
            "help": "target file size",
        },
    ),
    _TABLE,
)
def compact(warehouse: Warehouse, args: Namespace) -> compaction.CompactionReport:
    """Daily maintenance: compact the lake's changed partitions in Z-order."""
    return compaction.compact(_resolve_lake(warehouse, args), args.file_bytes)


@command(_TABLE)
def layout(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the lake's partitions in descending order of file count."""
    return compaction.layout_report(_resolve_lake(warehouse, args)).orderBy(
        "files", ascending=False
    )


@command()
def retired(warehouse: Warehouse, _args: Namespace) -> str:
    """List the folders that the warehouse's tables no longer use."""
    dashboard_job = Dashboard(warehouse.spark, warehouse.table_location("dashboard"))
    tables = [
        warehouse.lake,
        warehouse.timeline.changes,
        dashboard_job.velocity.table.changes,
    ]
    tables += [warehouse.deliveries, _get_user_history(warehouse).changes]
    return "\n".join(folder for table in tables for folder in table.retired_folders())


@command(
    (
        "table",
        {
            "nargs": "?",
            "help": "a catalog table or a Parquet location; default: the warehouse's lake",
        },
    )
)
def verify(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count a lake's rows and show five. A missing or unreadable table is an error."""
    return lake_queries.verify_lake(_read_lake(warehouse, args))


@command(
    *_TIME_RANGE,
    ("--region", {"action": "append", "help": "can be repeated; default: all"}),
    _TABLE,
)
def slice_lake(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the swipes ingested within a time range."""
    return lake_queries.filter_swipes(
        _read_lake(warehouse, args), args.start, args.end, args.region
    )


@command(_USERS, *_TIME_RANGE, _TABLE)
def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a time range of the lake from the swipe log."""
    users = read_users(warehouse.spark, args.users)
    lake_repair.backfill(
        _resolve_lake(warehouse, args),
        warehouse.swipe_log.read(),
        users,
        args.start,
        args.end,
    )


@command(_USERS, _TABLE)
def reenrich(warehouse: Warehouse, args: Namespace) -> None:
    """Fill in the tier and region of swipers who were unknown at ingest."""
    lake_repair.reenrich(
        _resolve_lake(warehouse, args), read_users(warehouse.spark, args.users)
    )


@command(
    _USERS,
    (
        "as_of",
        {
            "type": datetime.fromisoformat,
            "help": "UTC time from which the dimension holds",
        },
    ),
    _TABLE,
)
def user_history(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge the user dimension into the tier and region history. The first run bootstraps the history from the lake."""
    history = _get_user_history(warehouse)
    history.load(_read_lake(warehouse, args))
    history.merge(read_users(warehouse.spark, args.users), args.as_of)
    return history.read()


@command(_DELIVERIES)
def load_deliveries(warehouse: Warehouse, args: Namespace) -> None:
    """Add received notifications to the notification history. Each location is loaded only once."""
    warehouse.deliveries.add(
        warehouse.spark.read.parquet(args.deliveries), batch=Batch(args.deliveries, 0)
    )


@command(
    (
        "--seconds",
        {
            "type": float,
            "default": 60,
            "help": "the delay that is allowed (default: %(default)s)",
        },
    )
)
def outages(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the periods when notifications were overdue, most recent first."""
    outages_df = find_outages(
        warehouse.deliveries.read(), timedelta(seconds=args.seconds)
    )
    return outages_df.orderBy("started_at", ascending=False)


@command(
    (
        "open_accounts",
        {
            "nargs": "+",
            "help": "Parquet locations or catalog tables with the user_id of each",
        },
    )
)
def erase_closed(warehouse: Warehouse, args: Namespace) -> str:
    """Erase accounts not listed as open from the lake, timeline and notification history, and write a receipt."""
    open_account_dfs = [
        read_source(warehouse.spark, source).select("user_id")
        for source in args.open_accounts
    ]
    remaining_folders = erasure.erase_closed_accounts(
        warehouse, reduce(DataFrame.union, open_account_dfs)
    )
    return (
        "\n".join(["Not complete until you remove these folders:", *remaining_folders])
        if remaining_folders
        else "Complete."
    )


@command(("output", {"help": "where to store the decoded swipes"}))
def decode_strict(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Decode the swipe log up to each partition's first bad record, and fail if there is one."""
    output = SnapshotTable(warehouse.spark, args.output, records.POSITIONED_SWIPE)
    report = records.decode_until_failure(warehouse.swipe_log.read(), output)
    records.raise_on_failure(report)
    return report


@command(("statement", {}))
def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run SQL on the namespace's swipes, timeline and daily_swipe_trends."""
    warehouse.set_up()
    return warehouse.spark.sql(args.statement)


@command(
    ("job", {"choices": JOBS, "metavar": "job", "help": "one of: %(choices)s"}),
    ("tables", {"help": "folder with the input tables"}),
    ("--output", {"help": "new Parquet location for the whole result"}),
)
def run_job(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run a predefined job over a folder of tables."""
    result = JOBS[args.job](warehouse.spark, args.tables)
    return result.write.parquet(args.output) if args.output else result


def _read_request_stream(warehouse: Warehouse, args: Namespace) -> DataFrame:
    reader = warehouse.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.schema(schemas.SWIPE_REQUEST).parquet(args.requests)


def _get_user_history(warehouse: Warehouse) -> UserHistory:
    return UserHistory(warehouse.spark, warehouse.table_location("user_history"))


def _policy(args: Namespace) -> WaitPolicy:
    return WaitPolicy(grace=timedelta(days=args.grace_days))


def _resolve_lake(warehouse: Warehouse, args: Namespace) -> Lake:
    return (
        warehouse.lake
        if args.table in (None, warehouse.lake.table)
        else Lake.named(warehouse.spark, args.table)
    )


def _read_lake(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.table in (None, warehouse.lake.table) and warehouse.lake.exists():
        return warehouse.lake.read()
    return lake_queries.read_lake(
        warehouse.spark, args.table or warehouse.lake.root.uri
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="requited",
        description="Matching, storage and analytics for likes and passes.",
    )
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--warehouse", help="root folder of tables and checkpoints, on shared storage"
    )
    location_group.add_argument(
        "--local",
        action="store_true",
        help=f"run on this machine, in ./{LOCAL_WAREHOUSE}",
    )
    parser.add_argument("--namespace", default="raw", help="default: %(default)s")
    for log_flag in ("--swipe-log", "--match-log"):
        parser.add_argument(
            log_flag,
            help="a folder or kafka://host:port[/topic][?acks=1&...]; default: in the warehouse",
        )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    app_name = f"requited {args.function.__name__}"
    if args.local:
        spark, location = local_session(app_name), str(Path(LOCAL_WAREHOUSE).resolve())
    else:
        spark, location = build_session(app_name), args.warehouse
    addresses = {SWIPE_TOPIC: args.swipe_log, MATCH_TOPIC: args.match_log}
    logs = [
        address and open_log(spark, address, topic)
        for topic, address in addresses.items()
    ]
    try:
        with scratch_scope():
            result = args.function(
                Warehouse(spark, location, args.namespace, *logs), args
            )
            if isinstance(result, DataFrame):
                result.show(truncate=False)
            elif result:
                print(result)
    except _HANDLED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
