"""Load marketplace feeds into a lake and query it."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart import registry
from ordermart.jobs.control_totals import output_totals
from ordermart.jobs.daily import run_daily
from ordermart.jobs.database_copy import append_delivery, copy_raw_tables
from ordermart.jobs.database_warehouse import publish_warehouse, published_totals
from ordermart.jobs.ingest import ingest_files
from ordermart.jobs.rebuild_diff import diff_against_rebuild
from ordermart.jobs.task_log import RetryPolicy
from ordermart.plans.mart import open_mart
from ordermart.session import build_session
from ordermart.sources.bulk_endpoint import HttpEndpoint
from ordermart.sources.catalog import publish_views
from ordermart.sources.database import Database
from ordermart.sources.lake import Lake, RawTables
from ordermart.sources.landing import DEFAULT_ALIASES
from ordermart.streaming.base import POLL_SECONDS, raw_streams
from ordermart.streaming.documents import DocumentStream
from ordermart.streaming.ingest import FILES_PER_POLL, FolderWatcher
from ordermart.streaming.items import ItemFactStream
from ordermart.streaming.revenue import RevenueStream
from ordermart.streaming.staging import LoadMonitor, StagingStream
from ordermart.streaming.star import StarStream

PLAIN_STREAMS = {"orders": StagingStream, "monitor": LoadMonitor}
MART_STREAMS = {
    "items": ItemFactStream,
    "revenue": RevenueStream,
    "documents": DocumentStream,
    "star": StarStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is list_queries:
        list_queries()
        return
    if args.run is stream and args.job in MART_STREAMS and not args.warehouse:
        parser.error(f"the {args.job} stream needs --warehouse")
    if args.run is stream and args.index_url and args.job != "documents":
        parser.error("only the documents stream takes --index-url")
    if args.run is query:
        try:
            args.options = registry.parse_options(
                registry.QUERIES[args.name], args.options
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    args.run(build_session(), args)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV files from a landing directory into a lake's raw tables."""
    lake = Lake(spark, args.lake)
    aliases = DEFAULT_ALIASES | dict(args.alias)
    if args.watch:
        watcher = FolderWatcher(
            args.folder, lake, args.poll_seconds, args.files_per_poll, aliases
        )
        _await_queries([watcher.query])
    else:
        ingest_files(args.folder, lake, aliases=aliases)


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run staging, warehouse, reports and export, and print their control totals."""
    lake = Lake(spark, args.lake)
    run_daily(
        RawTables(spark, args.raw),
        lake,
        strict=args.mode == "strict",
        run_id=args.run_id,
        retry=RetryPolicy(args.retries, args.retry_seconds),
        endpoint=HttpEndpoint(args.index_url) if args.index_url else None,
        new_loads_only=args.new_loads_only,
    )
    if args.catalog is not None:
        publish_views(lake, args.catalog)
    output_totals(lake).orderBy("output_name").show(truncate=False)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table as Parquet files arrive in a directory of raw tables."""
    if args.job in MART_STREAMS:
        options = {"endpoint": HttpEndpoint(args.index_url)} if args.index_url else {}
        mart = open_mart(spark, args.warehouse)
        job = MART_STREAMS[args.job](spark, args.output, mart, **options)
    else:
        job = PLAIN_STREAMS[args.job](spark, args.output)
    raw = raw_streams(spark, args.raw, job.feeds)
    _await_queries(job.start(raw, args.poll_seconds if args.watch else None))


def copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw feeds into a database and reconcile them, or append a named delivery."""
    raw = RawTables(spark, args.raw)
    database = _database_from_args(args)
    if args.delivery:
        append_delivery(spark, raw, database, args.delivery, args.prefix)
    else:
        copy_raw_tables(spark, raw, database, args.prefix).show(40, False)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync a lake's warehouse and reports to a database, and print its control totals."""
    database = _database_from_args(args)
    publish_warehouse(Lake(spark, args.lake), database)
    published_totals(spark, database).orderBy("output_name").show(truncate=False)


def diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the stored warehouse values that a full rebuild would change."""
    _save_or_show(diff_against_rebuild(Lake(spark, args.lake)), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a lake or a directory of raw tables."""
    _save_or_show(
        registry.QUERIES[args.name](spark, args.location, **args.options), args
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the tables of a lake."""
    Lake(spark, args.lake).register_views()
    _save_or_show(spark.sql(args.statement), args)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directories no longer referenced by a lake's latest versions."""
    for layer in Lake(spark, args.lake).layers:
        for folder in layer.unused_folders():
            print(folder)


def list_queries() -> None:
    """Print the named queries and their options."""
    for name, query_fn in registry.QUERIES.items():
        options = registry.options(query_fn).values()
        defaults = (f"[{option.name}={option.default}]" for option in options)
        print(name, *defaults, f"\n    {query_fn.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ordermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, **positionals: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for positional, help_text in positionals.items():
            sub.add_argument(positional, help=help_text)
        return sub

    raw_help = "a lake, or a folder of raw_<feed>.parquet tables"
    lake_help = "the folder of the lake"

    sub = add_command("ingest", ingest, folder="the drop folder", lake=lake_help)
    sub.add_argument(
        "--alias",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="STEM=FEED",
    )
    sub.add_argument("--files-per-poll", type=int, default=FILES_PER_POLL)
    _add_polling_args(sub)

    sub = add_command("daily", daily, raw=raw_help, lake=lake_help)
    sub.add_argument("--mode", choices=("quarantine", "strict"), default="quarantine")
    sub.add_argument(
        "--new-loads-only", action="store_true", help="skip what earlier runs did"
    )
    sub.add_argument("--run-id", help="resume the failed run of this id")
    sub.add_argument("--retries", type=int, default=RetryPolicy.retries)
    sub.add_argument("--retry-seconds", type=float, default=RetryPolicy.wait_seconds)
    sub.add_argument(
        "--index-url", help="also send the documents to this search system"
    )
    sub.add_argument(
        "--catalog", nargs="?", const="", metavar="PREFIX", help="publish SQL views"
    )

    sub = add_command("stream", stream)
    sub.add_argument("job", choices=[*PLAIN_STREAMS, *MART_STREAMS])
    sub.add_argument("raw", help="a folder of raw_<feed>.parquet folders")
    sub.add_argument("output", help="the folder for the job's tables and progress")
    sub.add_argument(
        "--warehouse", help="the lake that supplies dimensions and known orders"
    )
    sub.add_argument("--index-url", help="send touched documents to this search system")
    _add_polling_args(sub)

    sub = add_command("copy", copy, raw=raw_help, url="a JDBC URL")
    sub.add_argument(
        "--prefix", default="raw_", help="what precedes the feed in a table's name"
    )
    sub.add_argument("--delivery", help="append the rows once under this name")
    _add_properties_arg(sub)

    _add_properties_arg(
        add_command("publish", publish, lake=lake_help, url="a JDBC URL")
    )
    _add_output_args(add_command("diff", diff, lake=lake_help))

    sub = add_command("query", query)
    sub.add_argument(
        "name", choices=registry.QUERIES, metavar="name", help="see the list command"
    )
    sub.add_argument("location", help=raw_help)
    sub.add_argument("options", nargs="*", metavar="option=value")
    _add_output_args(sub)

    _add_output_args(
        add_command(
            "sql", sql, lake=lake_help, statement="a query on the lake's tables"
        )
    )
    add_command("unused", unused, lake=lake_help)
    add_command("list", list_queries)
    return parser


def _add_polling_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--watch", action="store_true", help="keep running and poll for new files"
    )
    parser.add_argument("--poll-seconds", type=float, default=POLL_SECONDS)


def _add_properties_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--properties", type=open, help="a file of lines such as user=..."
    )


def _database_from_args(args: argparse.Namespace) -> Database:
    lines = args.properties.read().splitlines() if args.properties else []
    return Database(
        args.url, dict(_parse_key_value(line) for line in lines if line.strip())
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, raising as soon as any of them fails."""
    while queries:
        queries = [q for q in queries if not q.awaitTermination(1)]
