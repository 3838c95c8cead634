"""The command line: ``python -m basketline <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from basketline import schemas
from basketline.jobs import rebuild, upload
from basketline.jobs.load import import_history
from basketline.jobs.publish import publish_files
from basketline.jobs.refresh import METRICS, Outputs
from basketline.jobs.status import get_category_status
from basketline.operators.events import RejectedInputError
from basketline.plans import (
    analysis,
    files,
    ledger,
    messages,
    modelling,
    reports,
    steps,
)
from basketline.session import build_session, create_empty_df
from basketline.sources.catalog import CatalogError, read_catalog
from basketline.sources.landing import LandingFolder
from basketline.sources.loads import LoadedTables
from basketline.sources.tables import CATALOG_CONFIG_KEY, TableFolder
from basketline.sources.topics import FILES_PER_BATCH, KafkaTopics, MessageFolder
from basketline.sources.warehouse import ALL_TABLES, Warehouse
from basketline.streaming import consumer, feeds, monitor, watcher

QUERIES = {
    name: query
    for module in (files, messages, steps, reports, ledger, analysis, modelling)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
STREAM_RESULTS = {
    "revisions": lambda tables: tables.read(feeds.NEW_REVISIONS),
    "alerts": lambda tables: tables.read(feeds.ALERTS),
    "pairs": lambda tables: tables.read(feeds.SOURCE_PAIRS),
    "traffic": lambda tables: tables.read(monitor.HOURLY_TRAFFIC),
    "runs": monitor.publishing_runs,
}
STREAM_TABLES = (*feeds.ALL_TABLES, *monitor.ALL_TABLES)
WAREHOUSE_TABLES = {table.name: table for table in ALL_TABLES}


class UsageError(ValueError):
    """Options that do not go together."""


USER_ERRORS = (
    AnalysisException,
    CatalogError,
    FileExistsError,
    FileNotFoundError,
    RejectedInputError,
    UsageError,
)


class Site:
    """Everything that the commands keep under one root folder."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.root = args.root.rstrip("/")
        self.catalog = read_catalog(spark, args.catalog)
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.outputs = Outputs(spark, f"{self.root}/outputs")
        self.log_folder = f"{self.root}/log"
        if args.kafka:
            limit = (
                {"maxOffsetsPerTrigger": str(args.batch_size)}
                if args.batch_size
                else {}
            )
            self.topics = KafkaTopics(spark, args.kafka, limit)
        else:
            limit = args.batch_size or FILES_PER_BATCH
            self.topics = MessageFolder(spark, f"{self.root}/topics", limit)

    def stream_tables(self, stream: str) -> LoadedTables:
        return LoadedTables(self.spark, f"{self.root}/streams/{stream}")

    def read(self, name: str) -> DataFrame:
        """A warehouse table, the metrics, or the result of a stream."""
        if name in STREAM_RESULTS:
            return STREAM_RESULTS[name](self.stream_tables(name))
        if name == METRICS.name:
            return self.outputs.metrics()
        return self.warehouse.read(WAREHOUSE_TABLES[name])


def _publish(site: Site, args: argparse.Namespace) -> int:
    """Publish landed files as events on their topics."""
    folder = LandingFolder(site.spark, args.landing)
    result = publish_files(
        folder,
        site.catalog,
        site.topics,
        site.log_folder,
        args.file,
        args.source,
        args.strict,
    )
    print(result)
    return 1 if result.missing_files else 0


def _upload(site: Site, args: argparse.Namespace) -> int:
    """Publish one category of one file."""
    folder, names = upload.prepare_single_upload(site.spark, args.file, args.category)
    job = (folder, site.catalog, site.topics, site.log_folder)
    if args.refresh:
        audit = upload.upload_and_refresh(*job, site.warehouse, site.outputs, names)
    else:
        audit = upload.upload_files(*job, names)
    outcome = audit.first()
    print(outcome)
    return 0 if outcome.success else 1


def _submit(site: Site, args: argparse.Namespace) -> int:
    """Load one category of one file directly, refresh, and show how that ended."""
    folder, names = upload.prepare_single_upload(site.spark, args.file, args.category)
    stores = (site.warehouse, site.outputs, site.log_folder)
    log = upload.load_uploads(folder, site.catalog, *stores, names)
    log.drop("file_id").orderBy("source_series_id").show(truncate=False)
    return int(log.filter("entry = 'refreshed'").isEmpty())


def _load(site: Site, args: argparse.Namespace) -> int:
    """Load a landing folder directly, then refresh the metrics and reports."""
    folder = LandingFolder(site.spark, args.landing)
    loaded, reported = rebuild.rebuild_reports_from_files(
        folder, site.catalog, site.warehouse, site.outputs, args.strict
    )
    print(loaded, reported, sep="\n")
    return 0 if loaded.processed else 1


def _consume(site: Site, args: argparse.Namespace) -> None:
    """Keep the warehouse up with both topics."""
    job = (site.topics, site.warehouse)
    options = (args.once, args.strict)
    if args.refresh == "metrics":
        stream = consumer.consume_into_metrics(*job, site.outputs, *options)
    elif args.refresh == "reports":
        stream = consumer.consume_into_reports(
            *job, site.outputs, site.catalog, *options
        )
    else:
        stream = consumer.consume(*job, *options)
    stream.awaitTermination()
    print(f"{site.warehouse.notes().get('processed', 0)} events processed in all")
    if args.refresh and not site.outputs.is_current(site.warehouse):
        print("The metrics are behind the ledger; run refresh.")


def _watch(site: Site, args: argparse.Namespace) -> None:
    """Load every file that lands, exactly once."""
    folder = LandingFolder(site.spark, args.landing)
    watcher.watch(folder, site.catalog, site.warehouse, args.once).awaitTermination()


def _follow(site: Site, args: argparse.Namespace) -> None:
    """Keep a feed or monitor of the topics in ROOT/streams/STREAM."""
    tables = site.stream_tables(args.stream)
    known = create_empty_df(site.spark, schemas.LEDGER_SCHEMA)
    if args.known:
        known = TableFolder(site.spark, args.known).ledger()
    start = {
        "revisions": lambda: feeds.feed_new_revisions(
            site.topics, known, tables, args.once
        ),
        "alerts": lambda: feeds.feed_alerts(site.topics, known, tables, args.once),
        "pairs": lambda: feeds.stream_source_pairs(site.topics, tables, args.once),
        "traffic": lambda: monitor.monitor_traffic(site.topics, tables, args.once),
        "runs": lambda: monitor.track_runs(site.topics, tables, args.once),
    }
    start[args.stream]().awaitTermination()


def _refresh(site: Site, _args: argparse.Namespace) -> None:
    """Replace the metrics, the reports and the chart datasets."""
    print(site.outputs.refresh(site.warehouse, site.catalog))


def _import(site: Site, args: argparse.Namespace) -> None:
    """Start the warehouse from the ledger and archive in a folder of tables."""
    tables = TableFolder(site.spark, args.tables)
    import_history(site.warehouse, tables.ledger(), tables.archive())


def _snapshot(site: Site, args: argparse.Namespace) -> None:
    """Write the warehouse and the catalog as a folder of tables, for queries."""
    rebuild.snapshot(site.warehouse, site.catalog, TableFolder(site.spark, args.tables))


def _compact(site: Site, _args: argparse.Namespace) -> None:
    """Merge the tables' many small loads, and list the folders that may then be removed."""
    groups = [(site.warehouse, ALL_TABLES), (site.outputs.tables, [METRICS])]
    groups += [(site.stream_tables(name), STREAM_TABLES) for name in STREAM_RESULTS]
    for tables, layouts in groups:
        for folder in rebuild.compact(tables, *layouts):
            print(folder)


def _show(site: Site, args: argparse.Namespace) -> None:
    """Show or export a stored table as it stands."""
    _write_or_show(site.read(args.table), args.out)


def _status(site: Site, args: argparse.Namespace) -> None:
    """Show the record counts, newest value and inflation of a category's series."""
    _write_or_show(
        get_category_status(site.warehouse, site.catalog, args.category, args.series),
        args.out,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, or on the live warehouse under a root."""
    query = QUERIES[args.name]
    path = args.tables or f"{args.root.rstrip('/')}/warehouse"
    given = {name: vars(args)[name] for name in ("series", "category", "top")}
    options = {name: value for name, value in given.items() if value is not None}
    try:
        inspect.signature(query).bind(spark, path, **options)
    except TypeError:
        raise UsageError(
            f"{args.name} does not take --{' and --'.join(options)}"
        ) from None
    spark.conf.set(CATALOG_CONFIG_KEY, args.catalog or "")
    _write_or_show(query(spark, path, **options), args.out)


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described by its function."""
    parser = argparse.ArgumentParser(prog="basketline")
    commands = parser.add_subparsers(dest="command", required=True)
    shared = {
        "landing": {"help": "the folder in which files land"},
        "tables": {"help": "a folder with one Parquet table per name"},
        "--strict": {
            "action": "store_true",
            "help": "fail on bad input, do not quarantine it",
        },
        "--once": {"action": "store_true", "help": "stop when caught up"},
        "--batch-size": {
            "type": int,
            "help": "most message files, or Kafka messages, per batch",
        },
        "--catalog": {"help": "a Parquet or CSV catalog; default: six US series"},
        "--series": {"help": "only the series of this name"},
        "--out": {
            "help": "write all rows here as Parquet; default: print the first few"
        },
    }

    def job(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run, batch_size=None)
        command.add_argument(
            "--root", required=True, help="where topics, tables and outputs go"
        )
        command.add_argument(
            "--kafka", metavar="SERVERS", help="use Kafka, not ROOT/topics"
        )
        for name in ("--catalog", *arguments):
            command.add_argument(name, **shared[name])
        return command

    command = job(_publish, "landing", "--strict")
    command.add_argument(
        "--file", action="append", help="only this file; may be repeated"
    )
    command.add_argument(
        "--source", choices=schemas.SOURCES, help="only this source's files"
    )
    command = job(_upload)
    command.add_argument("file")
    command.add_argument("--category", default=schemas.DEFAULT_CATEGORY)
    command.add_argument(
        "--refresh", action="store_true", help="also consume it, and refresh"
    )
    command = job(_submit)
    command.add_argument("file")
    command.add_argument("--category", default=schemas.DEFAULT_CATEGORY)
    job(_load, "landing", "--strict")
    command = job(_consume, "--once", "--strict", "--batch-size")
    command.add_argument(
        "--refresh", choices=["metrics", "reports"], help="after each load"
    )
    job(_watch, "landing", "--once")
    command = job(_follow, "--once", "--batch-size")
    command.add_argument("stream", choices=STREAM_RESULTS)
    command.add_argument(
        "--known", metavar="TABLES", help="the ledger before the first message"
    )
    job(_refresh)
    job(_import, "tables")
    job(_snapshot, "tables")
    job(_compact)
    command = job(_status, "--series", "--out")
    command.add_argument("--category", default=schemas.DEFAULT_CATEGORY)
    command = job(_show, "--out")
    command.add_argument(
        "table", choices=[*WAREHOUSE_TABLES, METRICS.name, *STREAM_RESULTS]
    )

    commands.add_parser("queries", help="List the ready-made queries.")
    command = commands.add_parser("query", help=_query.__doc__)
    command.add_argument("name", choices=QUERIES, metavar="name")
    place = command.add_mutually_exclusive_group(required=True)
    place.add_argument("tables", nargs="?", **shared["tables"])
    place.add_argument(
        "--root", help="read this root's warehouse in place, with --catalog"
    )
    command.add_argument("--category", help="only the series of this category")
    command.add_argument("--top", type=int, help="how many periods to list")
    for name in ("--catalog", "--series", "--out"):
        command.add_argument(name, **shared[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.command == "query":
            _query(spark, args)
            return 0
        return args.run(Site(spark, args), args) or 0
    except USER_ERRORS as error:
        print(f"basketline {args.command}: {error}", file=sys.stderr)
        return 1
