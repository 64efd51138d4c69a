"""Run the scheduled jobs against a warehouse, or a named query against a snapshot."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from barrelbook import schemas
from barrelbook.calendars.coverage import DEFAULT_FILE_TEMPLATE, build_fetch_manifest
from barrelbook.catalog import TOPICS, get_named_queries
from barrelbook.plans import (
    calendars,
    metastore,
    reports,
    settlements,
    spot,
    trades,
    views,
)
from barrelbook.plans.nightly import NightlyInputs, nightly_refresh
from barrelbook.session import build_session
from barrelbook.sources import landing, sheets
from barrelbook.sources.exports import write_csv
from barrelbook.storage.warehouse import SETTLEMENTS, SPOT, TRADES, Warehouse
from barrelbook.streaming import activity, alerts
from barrelbook.streaming import prices as price_streams
from barrelbook.streaming import trades as trade_streams
from barrelbook.volumes.monthly import monthly_volumes

_QUERY_PARAMETERS = {
    "as_of": date.fromisoformat,
    "start": date.fromisoformat,
    "end": date.fromisoformat,
    "cutoff": date.fromisoformat,
    "threshold": Decimal,
}
_PATH_OPTIONS = {
    "warehouse": "folder of the stored tables",
    "settlement-files": "folder of landed settlement files",
    "trade-downloads": "folder of landed trade downloads",
    "bid-weeks": "historical bid windows, as CSV or Parquet",
    "notice-sheet": "the published roll calendar, as CSV or Parquet",
    "holiday-sheet": "exchange holidays, as CSV or Parquet",
    "benchmarks": "WTI and Brent quotes, as CSV or Parquet",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barrelbook").setLevel(logging.INFO)
    options.run(options)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for topic in TOPICS:
        print(topic)
        for name, query in get_named_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a named query on a snapshot."""
    query = get_named_queries().get(options.name)
    if query is None:
        raise SystemExit(f"no query is named {options.name}; see the list command")
    values = vars(options)
    query_kwargs = {
        name: values[name] for name in _QUERY_PARAMETERS if values[name] is not None
    }
    if unknown := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unknown))}")
    _output_result(
        query(build_session(options.master), options.data, **query_kwargs), options
    )


def _sql(options: Namespace) -> None:
    """Run SQL over the core tables and the two price views."""
    warehouse = _open_warehouse(options)
    quotes = sheets.scan_benchmark_prices(warehouse.spark, options.benchmarks)
    views.register_tables(warehouse)
    views.register_views(warehouse.read(SPOT), warehouse.read(SETTLEMENTS), quotes)
    _output_result(warehouse.spark.sql(options.statement), options)


def _publish(options: Namespace) -> None:
    """Register the core tables and the price views in the session's metastore."""
    metastore.publish_database(
        _open_warehouse(options), options.database, options.quotes_table
    )


def _init(options: Namespace) -> None:
    """Create the core tables, optionally from existing Parquet history."""
    warehouse = _open_warehouse(options)
    if options.settlements:
        history = warehouse.spark.read.schema(schemas.SETTLEMENTS).parquet(
            options.settlements
        )
        settlements.import_settlements(warehouse, history)
    if options.trades:
        history = warehouse.spark.read.schema(schemas.TRADES).parquet(options.trades)
        trades.import_trades(warehouse, history)
    warehouse.create_tables()


def _calendars(options: Namespace) -> None:
    """Overwrite the roll calendar, holiday and trading day tables."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    calendars.refresh_trading_days(
        warehouse,
        sheets.scan_bid_windows(spark, options.bid_weeks),
        sheets.scan_notice_sheet(spark, options.notice_sheet),
        sheets.scan_holiday_sheet(spark, options.holiday_sheet),
    )
    if options.restate_spot:
        spot.restate_spot(warehouse, calendars.require_calendar(warehouse))


def _manifest(options: Namespace) -> None:
    """List the settlement files that still have to be fetched."""
    stored_settlements = _open_warehouse(options).read(SETTLEMENTS)
    manifest = build_fetch_manifest(stored_settlements, options.as_of, options.template)
    _output_result(manifest.orderBy("settlement_date"), options)


def _daily_prices(options: Namespace) -> None:
    """Load the missing settlement dates and append to the spot table."""
    warehouse = _open_warehouse(options)
    calendar = calendars.require_calendar(warehouse)
    spot.run_daily_prices(
        warehouse,
        _scan_requested_settlements(warehouse, options),
        calendar,
        options.as_of,
    )
    if options.backfill:
        spot.backfill_spot(warehouse, calendar)


def _load_settlements(options: Namespace) -> None:
    """Load every landed settlement file and update the spot table to match."""
    warehouse = _open_warehouse(options)
    calendar = calendars.require_calendar(warehouse)
    lines = landing.scan_settlements(warehouse.spark, options.settlement_files)
    if options.latest_wins:
        settlements.merge_corrections(warehouse, lines)
        spot.rebuild_spot(warehouse, calendar)
    else:
        settlements.load_files(warehouse, lines)
        spot.backfill_spot(warehouse, calendar)


def _load_trades(options: Namespace) -> None:
    """Load new trades from unprocessed files and quarantine malformed records."""
    warehouse = _open_warehouse(options)
    trades.load_trade_files(
        warehouse, landing.list_files(warehouse.spark, options.trade_downloads)
    )


def _volume_reports(options: Namespace) -> None:
    """Export the by-market and total volume reports as CSV."""
    warehouse = _open_warehouse(options)
    volumes = monthly_volumes(
        warehouse.read(TRADES), options.inclusive, options.first_month_only
    )
    reports.export_volume_reports(warehouse, volumes)


def _nightly(options: Namespace) -> None:
    """Run all loads, views and reports in order."""
    warehouse = _open_warehouse(options)
    spark = warehouse.spark
    inputs = NightlyInputs(
        settlement_exports=_scan_requested_settlements(warehouse, options),
        trade_exports=landing.list_files(spark, options.trade_downloads),
        benchmark_prices=sheets.scan_benchmark_prices(spark, options.benchmarks),
        bid_weeks=sheets.scan_bid_windows(spark, options.bid_weeks),
        notice_sheet=sheets.scan_notice_sheet(spark, options.notice_sheet),
        holiday_sheet=sheets.scan_holiday_sheet(spark, options.holiday_sheet),
    )
    nightly_refresh(warehouse, inputs, options.as_of, trades.load_trade_files).show(
        truncate=False
    )


def _stream_trades(options: Namespace) -> None:
    """Consume new trade downloads and update the activity, alert and volume tables."""
    warehouse = _open_warehouse(options)
    feed = landing.file_feed(
        warehouse.spark,
        options.trade_downloads,
        options.files_per_batch,
        options.archive,
    )
    monitors = [
        activity.update_hourly_activity,
        activity.update_bursts,
        alerts.update_alerts,
        reports.update_monthly_volumes,
    ]
    trade_streams.stream_trades(warehouse, feed, monitors, trades.load_trade_files)


def _stream_settlements(options: Namespace) -> None:
    """Consume new settlement files and update spot prices, curve prices and the price board."""
    warehouse = _open_warehouse(options)
    calendars.require_calendar(warehouse)
    feed = landing.settlement_feed(
        warehouse.spark,
        options.settlement_files,
        options.files_per_batch,
        options.archive,
    )
    price_streams.stream_settlements(warehouse, feed, price_streams.ALL_STEPS)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse)


def _scan_requested_settlements(warehouse: Warehouse, options: Namespace) -> DataFrame:
    missing_days = settlements.find_missing_days(warehouse, options.as_of)
    return landing.scan_settlements(
        warehouse.spark, options.settlement_files, missing_days
    )


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output is None:
        result.show(options.show, truncate=False)
    elif options.csv:
        write_csv(result, options.output)
    else:
        result.write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="barrelbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=_PATH_OPTIONS[option]
            )
        return subparser

    add_command("list", _list)
    query = add_command("query", _query)
    sql = add_command("sql", _sql, "warehouse", "benchmarks")
    publish = add_command("publish", _publish, "warehouse")
    init = add_command("init", _init, "warehouse")
    sheet_options = ("bid-weeks", "notice-sheet", "holiday-sheet")
    calendar = add_command("calendars", _calendars, "warehouse", *sheet_options)
    manifest = add_command("manifest", _manifest, "warehouse")
    daily = add_command("daily-prices", _daily_prices, "warehouse", "settlement-files")
    full_load = add_command(
        "load-settlements", _load_settlements, "warehouse", "settlement-files"
    )
    add_command("load-trades", _load_trades, "warehouse", "trade-downloads")
    volumes = add_command("volume-reports", _volume_reports, "warehouse")
    nightly = add_command("nightly", _nightly, *_PATH_OPTIONS)
    stream_parsers = (
        add_command("stream-trades", _stream_trades, "warehouse", "trade-downloads"),
        add_command(
            "stream-settlements", _stream_settlements, "warehouse", "settlement-files"
        ),
    )

    query.add_argument("name", help="a name from the list command")
    query.add_argument(
        "--data", required=True, metavar="PATH", help="folder of the snapshot"
    )
    for name, parse in _QUERY_PARAMETERS.items():
        query.add_argument(
            f"--{name.replace('_', '-')}", type=parse, help="if the query takes it"
        )
    sql.add_argument("statement")
    publish.add_argument("--database", required=True, help="created if absent")
    publish.add_argument("--quotes-table", help="catalog table of WTI and Brent quotes")
    init.add_argument(
        "--settlements", metavar="PATH", help="typed settlements to import"
    )
    init.add_argument("--trades", metavar="PATH", help="typed trades to import")
    calendar.add_argument(
        "--restate-spot", action="store_true", help="correct spot to match"
    )
    manifest.add_argument(
        "--template", default=DEFAULT_FILE_TEMPLATE, help="default: %(default)s"
    )
    daily.add_argument(
        "--backfill", action="store_true", help="also add late days to spot"
    )
    full_load.add_argument(
        "--latest-wins", action="store_true", help="accept price corrections"
    )
    volumes.add_argument(
        "--inclusive", action="store_true", help="count the start date as a day"
    )
    volumes.add_argument(
        "--first-month-only", action="store_true", help="count each trade once"
    )
    for subparser in (manifest, daily, nightly):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for subparser in stream_parsers:
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have landed"
        )
        subparser.add_argument(
            "--archive", metavar="PATH", help="move consumed files here"
        )
    for subparser in (query, sql, manifest):
        subparser.add_argument(
            "--output", metavar="PATH", help="new folder for the whole result"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="write CSV instead of Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="rows to print otherwise"
        )
    return parser
