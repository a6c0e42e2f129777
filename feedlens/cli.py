"""Run feed jobs and queries with configurable sources and sinks."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from feedlens import schemas
from feedlens.functions.times import HALF_HOUR
from feedlens.plans.catalog import QUERIES
from feedlens.plans.consumer.archiving import archive_topics, seed_archive
from feedlens.plans.consumer.comparison import run_consumer
from feedlens.plans.consumer.existing_database import (
    continue_archives,
    continue_core_table,
    database_report,
)
from feedlens.plans.line_feed.delivery import CORE_TOPIC, run_line_feed
from feedlens.plans.producer.publishing import publish_new_posts, publish_polls
from feedlens.session import build_session
from feedlens.sources.connections import Connections
from feedlens.sources.dataset import stream_parquet
from feedlens.sources.landing import land_listings, scan_listings, stream_listings
from feedlens.sources.lines import is_socket, ingest_lines, stream_lines
from feedlens.sources.tables import Table
from feedlens.streaming.windows import TimeWindows
from feedlens.workspace import Workspace


def query(args: Namespace, places: Connections) -> DataFrame:
    """Run a query against a directory of tables."""
    query_fn = QUERIES[args.name]
    parameters = inspect.signature(query_fn).parameters
    kwargs = {"work_dir": args.work} if "work_dir" in parameters else {}
    if "database" in parameters and places.database_options:
        kwargs["database"] = places.database()
    return query_fn(places.spark, args.data, **kwargs)


def land(args: Namespace, places: Connections) -> None:
    """Add a Parquet table of polled listings to the landing zone."""
    land_listings(
        places.spark.read.schema(schemas.LISTING).parquet(args.polled), args.listings
    )


def publish(args: Namespace, places: Connections) -> None:
    """Publish the latest posts from each poll, deduplicated within each poller run."""
    spark = places.spark
    polls = spark.read.schema(schemas.POLL).parquet(args.polls)
    routes = spark.read.schema(schemas.ROUTE).parquet(args.routes)
    listings = scan_listings(spark, args.listings)
    publish_polls(listings, polls, routes, places.topics(args.topics), args.label)


def produce(args: Namespace, places: Connections) -> None:
    """Stream from the landing zone and publish the first occurrence of each routed post."""
    spark = places.spark
    routes = spark.read.schema(schemas.ROUTE).parquet(args.routes)
    seen_ids = None
    if args.seen_ids:
        seen_ids = stream_parquet(spark, args.seen_ids, schemas.SEEN_ID, at_once=True)
    with Workspace(spark, args.work).streams(args.minutes) as streams:
        listings = stream_listings(spark, args.listings)
        publish_new_posts(
            streams, listings, routes, seen_ids, places.topics(args.topics)
        )


def archive(args: Namespace, places: Connections) -> None:
    """Subscribe to topics and append each topic's posts to its archive table."""
    archives = _resolve_archive_tables(args, places)
    workspace = Workspace(places.spark, args.work)
    with workspace.streams(args.minutes) as streams:
        archive_topics(streams, _subscribe_to_topics(args, places, workspace), archives)


def append(args: Namespace, places: Connections) -> None:
    """Stream topics, a line feed or both into the plain post tables of an existing database."""
    if bool(args.topics) != bool(args.archive) or bool(args.source) != bool(
        args.core_table
    ):
        raise SystemExit(
            "--topics goes with --archive, and --source with --core-table."
        )
    if args.source and is_socket(args.source):
        raise SystemExit("A socket cannot be resumed; record it with `lines` instead.")
    workspace = Workspace(places.spark, args.work)
    database = places.database()
    with workspace.streams(args.minutes) as streams:
        if args.topics:
            topic_stream = _subscribe_to_topics(args, places, workspace)
            tables = dict(args.archive)
            continue_archives(
                streams, topic_stream, database, tables, workspace.path("written")
            )
        if args.source:
            feed = stream_lines(places.spark, args.source)
            continue_core_table(
                streams, feed, database, args.core_table, workspace.path("written")
            )


def report(args: Namespace, places: Connections) -> DataFrame:
    """Report averages, core statistics and the latest log rows from plain database tables."""
    return database_report(
        places.database(), args.post_table, args.core_table, args.log_table
    )


def adopt(args: Namespace, places: Connections) -> None:
    """Seed an archive with posts from an externally populated database table."""
    posts = places.database().scan(args.plain_table, args.split_by)
    seed_archive(
        places.table(args.table), posts.withColumnRenamed("timestamp", "ingest_time")
    )


def consume(args: Namespace, places: Connections) -> DataFrame:
    """Archive topics and log running averages, then compare them with the batch averages."""
    archives = _resolve_archive_tables(args, places)
    topic_stream = places.topics(args.topics).subscribe(*archives)
    workspace = Workspace(places.spark, args.work)
    return run_consumer(
        workspace, topic_stream, archives, places.table(args.log), args.minutes
    )


def lines(args: Namespace, places: Connections) -> DataFrame:
    """Deliver a line feed and compute windowed statistics, then validate them in batch."""
    if is_socket(args.source) and not args.minutes:
        raise SystemExit(
            "A socket has no end, so say with --minutes how long to listen."
        )
    workspace = Workspace(places.spark, args.work)
    recorded_lines = workspace.table("recorded_lines")
    recorded_lines.create(schemas.LINE)
    run_feed = partial(
        run_line_feed,
        workspace,
        recorded_lines.stream(),
        places.topics(args.topics),
        places.table(args.table),
        args.topic,
        TimeWindows("received_at", args.window_minutes, lateness=args.lateness_minutes),
    )
    with workspace.streams(args.minutes) as ingest_streams:
        ingest_lines(places.spark, ingest_streams, args.source, recorded_lines)
        if args.minutes:
            run_feed(duration=args.minutes)
    # Ingestion has stopped, so this final run drains all remaining lines.
    return run_feed()


def rows(args: Namespace, places: Connections) -> DataFrame:
    """Print a table, or export it to Parquet as query input."""
    return places.table(args.table).read()


def messages(args: Namespace, places: Connections) -> DataFrame:
    """Print topic messages, or export them to Parquet as query input."""
    return places.topics(args.topics).read()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name}: {_get_doc_summary(query_fn)}")
        return
    result = args.run(args, Connections.load(build_session(), args.connections))
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _resolve_archive_tables(args: Namespace, places: Connections) -> dict[str, Table]:
    return {topic: places.table(location) for topic, location in args.archive}


def _subscribe_to_topics(
    args: Namespace, places: Connections, workspace: Workspace
) -> DataFrame:
    topics = places.topics(args.topics)
    topic_names = dict(args.archive)
    if args.start == "newest":
        return topics.subscribe_at_newest(workspace.path("joined"), *topic_names)
    return topics.subscribe(*topic_names)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _topic_and_table(text: str) -> tuple[str, str]:
    topic, _, table = text.partition("=")
    if not (topic and table):
        raise ArgumentTypeError(f"expected TOPIC=TABLE, not {text!r}")
    return topic, table


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


_ARGUMENT_SPECS = {
    "archive": dict(
        action="append",
        type=_topic_and_table,
        metavar="TOPIC=TABLE",
        help="once for each topic",
    ),
    "connections": dict(
        type=Path, help="TOML file with [database] and [kafka] options"
    ),
    "core-table": dict(help="plain database table of posts with four fields"),
    "data": dict(help="folder of tables called NAME.parquet"),
    "label": dict(
        help="name of this load; a second load of that name is not seen twice"
    ),
    "lateness-minutes": dict(
        type=_minutes, help="close windows this long after their end"
    ),
    "listings": dict(help="landing zone: JSON listings in one folder per day"),
    "log": dict(help="table of snapshots: a folder, or db:NAME"),
    "log-table": dict(help="plain database table of snapshots"),
    "minutes": dict(
        type=_minutes, help="run this long, and not only over what has arrived"
    ),
    "output": dict(help="new folder for the result, which is otherwise printed"),
    "plain-table": dict(help="name of the table in the database"),
    "polled": dict(help="Parquet table of listings"),
    "polls": dict(help="Parquet table of polls"),
    "post-table": dict(
        action="append", default=[], help="once for each plain table of posts"
    ),
    "routes": dict(help="Parquet table of subreddits and their topics"),
    "rows": dict(
        type=int, default=50, help="how many rows to print (default: %(default)s)"
    ),
    "seen-ids": dict(help="Parquet table of post ids that were published earlier"),
    "source": dict(help="folder of text files, or socket://HOST:PORT"),
    "split-by": dict(help="integer column by which to read the table in parallel"),
    "start": dict(
        choices=("oldest", "newest"), help="where a new job starts (default: oldest)"
    ),
    "table": dict(help="a folder, or db:NAME"),
    "topic": dict(
        default=CORE_TOPIC, help="topic to publish to (default: %(default)s)"
    ),
    "topics": dict(help="a folder, or kafka://HOST:PORT"),
    "window-minutes": dict(
        type=_minutes, default=HALF_HOUR, help="window size (default: 30)"
    ),
    "work": dict(help="folder for the job's progress; name it again to resume"),
}

# One entry per subcommand: (handler, required arguments, optional arguments).
_COMMANDS = (
    (query, ["data"], ["work", "output", "rows"]),
    (land, ["polled", "listings"], []),
    (publish, ["listings", "polls", "routes", "topics"], ["label"]),
    (produce, ["listings", "routes", "topics", "work"], ["seen-ids", "minutes"]),
    (archive, ["topics", "archive", "work"], ["start", "minutes"]),
    (
        append,
        ["work"],
        ["topics", "archive", "start", "source", "core-table", "minutes"],
    ),
    (report, [], ["post-table", "core-table", "log-table", "output", "rows"]),
    (adopt, ["plain-table", "table"], ["split-by"]),
    (consume, ["topics", "archive", "log", "work"], ["minutes", "output", "rows"]),
    (
        lines,
        ["source", "topics", "table", "work"],
        ["topic", "window-minutes", "lateness-minutes", "minutes", "output", "rows"],
    ),
    (rows, ["table"], ["output", "rows"]),
    (messages, ["topics"], ["output", "rows"]),
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for handler, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__,
            help=_get_doc_summary(handler),
            description=_get_doc_summary(handler),
        )
        subparser.set_defaults(run=handler)
        if handler is query:
            subparser.add_argument(
                "name", choices=QUERIES, metavar="NAME", help="see `list`"
            )
        for name in (*required, *optional, "connections"):
            subparser.add_argument(
                f"--{name}", required=name in required, **_ARGUMENT_SPECS[name]
            )
    return parser
