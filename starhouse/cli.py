"""Load, update and query a sales warehouse."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans import audit, incremental, loads
from starhouse.registry import QUERIES
from starhouse.runtime import scratch_scope, session_builder
from starhouse.sources import feeds
from starhouse.sources.schemas import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES, to_ddl
from starhouse.sources.warehouse import Warehouse
from starhouse.streaming import jobs

MERGE_FEEDS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": SALES}

# Maps each job name to its builder function and input feed.
STREAMING_JOBS = {
    "fact": (jobs.extend_fact, SALES),
    "daily-sales": (jobs.track_daily_sales, SALES),
    "customers": (jobs.track_latest_customers, CUSTOMERS),
    "segments": (jobs.track_customer_segments, SALES),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.run is _list:
        return _list()
    spark = session_builder().getOrCreate()
    with scratch_scope(spark):
        return options.run(spark, options) or 0


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Load all three layers from a source folder, and run both quality suites."""
    run_id = options.run_id or audit.new_run_id()
    print(f"run {run_id}")
    result = loads.refresh_warehouse(
        spark,
        options.source,
        options.warehouse,
        options.as_of,
        reset=options.reset,
        run_id=run_id,
        typed=options.typed,
        sales_by_month=options.sales_by_month,
    )
    checks = (
        result.silver_checks.union(result.gold_checks).orderBy("check_name").collect()
    )
    for check in checks:
        print(f"{check.check_name:<22}{check.findings:>12} findings")
    return int(options.fail_on_findings and not all(check.passed for check in checks))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the gold layer from silver, regenerating surrogate keys."""
    loads.load_gold(Warehouse(spark, options.warehouse), options.as_of)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch into all layers, preserving surrogate keys. Fails on a malformed line."""

    def read_batch(feed: str, path: str) -> DataFrame:
        if options.typed:
            return spark.read.schema(to_ddl(BRONZE_SCHEMAS[feed])).parquet(path)
        return feeds.read_feed(spark, path, BRONZE_SCHEMAS[feed], strict=True)

    if options.kind == "all":
        feed_paths = {feed: f"{options.source}/{feed}" for feed in MERGE_FEEDS.values()}
    else:
        feed_paths = {MERGE_FEEDS[options.kind]: options.source}
    feed_dfs = {feed: read_batch(feed, path) for feed, path in feed_paths.items()}
    incremental.apply_delivery(
        Warehouse(spark, options.warehouse), feed_dfs, options.as_of
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that have landed in a folder since the job last ran."""
    warehouse = Warehouse(spark, options.warehouse)
    limits = {"maxFilesPerTrigger": options.files_per_batch}
    if options.job == "ingest":
        job = jobs.ingest_sales(
            warehouse, feeds.stream_lines(spark, options.source, **limits)
        )
    else:
        build_job, feed = STREAMING_JOBS[options.job]
        job = build_job(
            warehouse, jobs.stream_rows(spark, options.source, feed, **limits)
        )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.drain()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query, and show its first rows or write it all to a new Parquet folder."""
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {"as_of": options.as_of} if "as_of" in query_params else {}
    if options.store:
        if "warehouse" not in query_params or not Warehouse.is_at(
            spark, options.location
        ):
            raise SystemExit(
                "--store needs a query that stores tables, and a loaded warehouse."
            )
        kwargs["warehouse"] = Warehouse(spark, options.location)
    result_df = query(spark, options.location, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """Print the data folders that are no longer referenced by any table."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _list() -> int:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    refresh, publish, merge, stream, query, unused, _ = (
        _add_command(subparsers, handler)
        for handler in (_refresh, _publish, _merge, _stream, _query, _unused, _list)
    )
    merge.add_argument(
        "kind", choices=[*MERGE_FEEDS, "all"], help="all: a folder per CRM feed"
    )
    stream.add_argument("job", choices=["ingest", *STREAMING_JOBS])
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("location", help="a loaded warehouse or a folder of extracts")
    for command in (refresh, merge, stream):
        command.add_argument("source", help="the folder of incoming files")
    for command in (refresh, publish, merge, stream, unused):
        command.add_argument("warehouse", help="the warehouse's folder")

    for command in (refresh, publish, merge, query):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="the reporting day",
        )
    for command in (refresh, merge):
        command.add_argument(
            "--typed", action="store_true", help="the source is Parquet, not text"
        )
    refresh.add_argument(
        "--reset", action="store_true", help="drop all existing objects first"
    )
    refresh.add_argument(
        "--sales-by-month", action="store_true", help="partition for cheap merges"
    )
    refresh.add_argument(
        "--run-id", help="repeat a failed run's id to load only what it missed"
    )
    refresh.add_argument(
        "--fail-on-findings", action="store_true", help="exit with 1 on findings"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, as in '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    query.add_argument("--output", help="a new folder for the whole result")
    query.add_argument(
        "--store", action="store_true", help="keep its tables in the warehouse"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def _add_command(subparsers, handler) -> ArgumentParser:
    name = handler.__name__.lstrip("_")
    command = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    command.set_defaults(run=handler)
    return command
