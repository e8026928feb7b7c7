"""Run the warehouse jobs, streams and queries from the command line."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from farelake.jobs.accounting import RunRefused
from farelake.jobs.archive import archive_bronze
from farelake.jobs.backfill import backfill_route_report
from farelake.jobs.compaction import compact
from farelake.jobs.daily import run_bronze, run_daily, run_gold, run_silver
from farelake.jobs.database import copy_to_database, database_feeds
from farelake.jobs.dimensions import DimensionFiles, refresh_dimensions
from farelake.jobs.erasure import erase_cards
from farelake.jobs.export import export_reports
from farelake.jobs.gold import REPORTS
from farelake.jobs.incremental import refresh_card_type_report
from farelake.jobs.inventory import layer_totals
from farelake.jobs.seed import seed_sources, validate_records
from farelake.plans.bronze import BUS, SHELTER, SOURCE_TABLES, Feed
from farelake.plans.run import Run
from farelake.plans.silver import CARD
from farelake.queries.catalog import QUERIES, get_query_summary
from farelake.schemas import ERASURE_REQUESTS, WAREHOUSE_TABLES
from farelake.session import build_session
from farelake.sources.csv_files import MalformedFile, MissingColumns, read_csv
from farelake.sources.jdbc import Database
from farelake.sources.warehouse import Warehouse
from farelake.streaming import LIVE_TABLES

log = logging.getLogger(__name__)

# Read from the environment, so that they show in no process list.
_CREDENTIALS = {"user": "FARELAKE_JDBC_USER", "password": "FARELAKE_JDBC_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the result is 1 if its input was refused."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    options = _parser().parse_args(arguments)
    try:
        options.command(options)
    except (RunRefused, MalformedFile, MissingColumns) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def _init(options: Namespace) -> None:
    """Create the warehouse tables that do not exist yet."""
    created = _open_warehouse(options).create_missing(WAREHOUSE_TABLES)
    log.info("created %d tables", len(created))


def _seed(options: Namespace) -> None:
    """Replace the source tables' rows with those of tap CSV files."""
    seed_sources(
        _open_warehouse(options),
        _feed_paths(options),
        not options.single_line,
        options.strict,
    )


def _validate(options: Namespace) -> None:
    """Tell how many records of tap CSV files a load would refuse, and why."""
    warehouse = _open_warehouse(options)
    records = {
        feed: read_csv(warehouse.spark, path, SOURCE_TABLES[feed])
        for feed, path in _feed_paths(options).items()
    }
    validate_records(warehouse, records).orderBy("sumber", "outcome").show(
        truncate=False
    )


def _daily(options: Namespace) -> None:
    """Take the source tables through Bronze, Silver and Gold to the exported reports."""
    run = Run(options.run_id)
    files = _dimension_files(options)
    feeds = _read_database_feeds(options)
    run_daily(
        _open_warehouse(options), run, files, options.export_dir, feeds, options.strict
    )


def _bronze(options: Namespace) -> None:
    """Land the source tables as one run, and replace the dimensions."""
    files = _dimension_files(options)
    feeds = _read_database_feeds(options)
    run_bronze(_open_warehouse(options), Run(options.run_id), files, feeds)


def _silver(options: Namespace) -> None:
    """Merge a run that Bronze holds into Silver, without extracting again."""
    run_silver(_open_existing_warehouse(options), Run(options.run_id), options.strict)


def _gold(options: Namespace) -> None:
    """Recompute the reports from stored Silver and the stored dimensions."""
    run_gold(_open_existing_warehouse(options), Run(options.run_id), options.strict)


def _dimensions(options: Namespace) -> None:
    """Replace the three dimensions, and nothing else."""
    refresh_dimensions(
        _open_warehouse(options), _dimension_files(options), Run(options.run_id)
    )


def _backfill(options: Namespace) -> None:
    """Recompute the route report for a range of days with the stored dimensions."""
    days = map(date.fromisoformat, (options.first_day, options.last_day))
    moved = backfill_route_report(
        _open_existing_warehouse(options), Run(options.run_id), *days
    )
    log.info("%d groups were added, removed or changed", moved)


def _archive(options: Namespace) -> None:
    """Fold the Bronze runs into the history of tap versions, and expire the old ones."""
    expired = archive_bronze(_open_existing_warehouse(options), options.keep_runs)
    log.info("expired %d runs", len(expired))


def _erase(options: Namespace) -> None:
    """Erase the cards in a CSV file of requests, and print the old folders left to delete."""
    warehouse = _open_existing_warehouse(options)
    requests = read_csv(
        warehouse.spark, options.requests, ERASURE_REQUESTS, required=(CARD,)
    )
    if left_over := erase_cards(warehouse, requests).left_over:
        log.warning("the erasure is complete only when these old versions are deleted")
        print(*left_over, sep="\n")


def _refresh(options: Namespace) -> None:
    """Update the incremental card type report for the days that have changed in Silver."""
    days = refresh_card_type_report(
        _open_existing_warehouse(options), Run(options.run_id)
    )
    log.info("rewrote %d days", len(days))


def _export(options: Namespace) -> None:
    """Export the stored Gold reports as CSV."""
    export_reports(
        _open_existing_warehouse(options), options.export_dir, Run(options.run_id)
    )


def _copy(options: Namespace) -> None:
    """Copy the Gold reports, or other tables, into a relational database."""
    warehouse = _open_existing_warehouse(options)
    stored = {table.name: table for table in warehouse.tables()}
    if unknown := [name for name in options.tables if name not in stored]:
        raise SystemExit(f"the warehouse has no table {', '.join(unknown)}")
    copy_to_database(
        warehouse,
        _build_database_config(options),
        [stored[name] for name in options.tables],
    )


def _stream(options: Namespace) -> None:
    """Keep a table current from folders into which Parquet files of taps are delivered."""
    live = LIVE_TABLES[options.table]
    inboxes = _feed_paths(options)
    stream = live.start(
        _open_warehouse(options), inboxes, options.every, options.files_per_batch
    )
    stream.awaitTermination()


def _status(options: Namespace) -> None:
    """Show the rows, successful taps and revenue that each layer holds per run."""
    _write_or_show(
        layer_totals(_open_existing_warehouse(options)).orderBy("etl_run_id", "layer"),
        options,
    )


def _compact(options: Namespace) -> None:
    """Rewrite the days that are spread over many small files."""
    for table, days in compact(_open_existing_warehouse(options)).items():
        log.info("%s: rewrote %d days", table, days)


def _sql(options: Namespace) -> None:
    """Run Spark SQL over the warehouse tables."""
    warehouse = _open_existing_warehouse(options)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(options: Namespace) -> None:
    """Run a ready-made query on a dataset folder."""
    _write_or_show(QUERIES[options.name](build_session(), options.data), options)


def _list(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:36}{get_query_summary(query)}")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None], *required: str) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.set_defaults(command=command)
        for option in required:
            own.add_argument(f"--{option}", required=True)
        return own

    add(_init, "warehouse")
    seed = add(_seed, "warehouse")
    validate = add(_validate, "warehouse")
    seed.add_argument(
        "--single-line", action="store_true", help="no field holds a line break"
    )

    run = ("warehouse", "run-id")
    files = ("routes", "shelters", "assignments")
    daily = add(_daily, *run, *files, "export-dir")
    bronze = add(_bronze, *run, *files)
    for checks in (seed, daily, add(_silver, *run), add(_gold, *run)):
        checks.add_argument(
            "--strict", action="store_true", help="fail instead of quarantining"
        )
    for extracts in (daily, bronze):
        extracts.add_argument(
            "--jdbc-url", help="read the source tables from this database"
        )
    copy = add(_copy, "warehouse", "jdbc-url")
    copy.add_argument(
        "--tables", nargs="+", default=[report.table.name for report in REPORTS]
    )
    for connects in (daily, bronze, copy):
        connects.add_argument("--connections", type=int, default=Database.connections)
    add(_compact, "warehouse")
    add(_refresh, *run)
    add(_export, *run, "export-dir")
    add(_dimensions, *run, *files)
    add(_backfill, *run, "first-day", "last-day")
    add(_archive, "warehouse").add_argument("--keep-runs", type=int, default=1)
    add(_erase, "warehouse", "requests")

    stream = add(_stream, "warehouse")
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--every", help='such as "15 minutes"; by default stop when caught up'
    )
    stream.add_argument("--files-per-batch", type=int)
    for takes_feeds in (seed, validate, stream):
        takes_feeds.add_argument("--bus", help="path of the bus feed")
        takes_feeds.add_argument("--shelter", help="path of the shelter feed")

    sql = add(_sql, "warehouse")
    query = add(_query, "data")
    sql.add_argument("statement")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    for has_result in (add(_status, "warehouse"), sql, query):
        has_result.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        has_result.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    add(_list)
    return parser


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _open_existing_warehouse(options: Namespace) -> Warehouse:
    warehouse = _open_warehouse(options)
    if not warehouse.tables():
        raise SystemExit(f"there is no warehouse at {options.warehouse}")
    return warehouse


def _build_database_config(options: Namespace) -> Database:
    login = {
        key: os.environ[name]
        for key, name in _CREDENTIALS.items()
        if name in os.environ
    }
    return Database(options.jdbc_url, login, options.connections)


def _read_database_feeds(options: Namespace) -> dict[Feed, DataFrame] | None:
    return (
        database_feeds(build_session(), _build_database_config(options))
        if options.jdbc_url
        else None
    )


def _dimension_files(options: Namespace) -> DimensionFiles:
    return DimensionFiles(options.routes, options.shelters, options.assignments)


def _feed_paths(options: Namespace) -> dict[Feed, str]:
    paths = {BUS: options.bus, SHELTER: options.shelter}
    if not any(paths.values()):
        raise SystemExit("give --bus, --shelter or both")
    return {feed: path for feed, path in paths.items() if path}


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
