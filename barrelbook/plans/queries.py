"""Entry points that run each batch job against a snapshot.

Snapshots are read-only. Each job runs in a fresh scratch warehouse, which uses the snapshot's
stored tables as its history, and returns the resulting data.
"""

from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook import schemas
from barrelbook.calendars.queries import roll_calendar
from barrelbook.plans import (
    calendars,
    database,
    index,
    reports,
    settlements,
    spot,
    views,
)
from barrelbook.plans.nightly import NightlyInputs, nightly_refresh
from barrelbook.prices.queries import prompt_settlements
from barrelbook.sources import sheets
from barrelbook.sources.snapshot import (
    DEFAULT_AS_OF,
    read_table,
    snapshot_warehouse,
    table_path,
)
from barrelbook.storage.scratch import materialize
from barrelbook.storage.warehouse import SETTLEMENTS, SPOT, TRADES, Warehouse
from barrelbook.volumes.monthly import monthly_volume_by_market, monthly_volume_total


def roll_calendar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the historical bid windows and the notice sheet into the stored roll calendar."""
    return calendars.refresh_roll_calendar(
        Warehouse.scratch(spark),
        sheets.scan_bid_windows(spark, table_path(data_dir, "bid_weeks")),
        sheets.scan_notice_sheet(spark, table_path(data_dir, "notice_sheet")),
    )


def holiday_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the holiday sheet into the stored table of full holidays and early closes."""
    sheet = sheets.scan_holiday_sheet(spark, table_path(data_dir, "holiday_sheet"))
    return calendars.refresh_holidays(Warehouse.scratch(spark), sheet)


def index_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and store the exchange's published bid-window index."""
    exports = read_table(spark, data_dir, "index_exports")
    return index.load_index_prices(Warehouse.scratch(spark), exports)


def settlement_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed settlement files and record each as valid, empty, invalid or missing."""
    lines = read_table(spark, data_dir, "settlement_exports")
    return settlements.publish_file_status(Warehouse.scratch(spark), lines).drop("path")


def settlement_first_load(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Create the tables and run the initial settlement load for a date range (default: all)."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_tables()
    settlements.load_date_range(
        warehouse, read_table(spark, data_dir, "settlement_exports"), start, end
    )
    return warehouse.read(SETTLEMENTS).select(schemas.SETTLEMENTS.names)


def settlement_daily_load(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load the landed files for missing days, and return the settlement table."""
    warehouse = snapshot_warehouse(spark, data_dir)
    lines = read_table(spark, data_dir, "settlement_exports")
    settlements.load_missing_days(warehouse, lines, as_of)
    return warehouse.read(SETTLEMENTS).select(schemas.SETTLEMENTS.names)


def settlement_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prices, and return the settlement table with each row's outcome."""
    warehouse = Warehouse.scratch(spark)
    settlements.import_settlements(
        warehouse, read_table(spark, data_dir, "settlements")
    )
    lines = read_table(spark, data_dir, "settlement_exports")
    outcomes_df = settlements.merge_corrections(warehouse, lines).select(
        *SETTLEMENTS.key, "outcome"
    )
    merged_df = warehouse.read(SETTLEMENTS).select(schemas.SETTLEMENTS.names)
    return merged_df.join(outcomes_df, list(SETTLEMENTS.key), "left").fillna(
        {"outcome": "unchanged"}
    )


def spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored prompt-month series of every market from all settlements."""
    return spot.rebuild_spot(
        snapshot_warehouse(spark, data_dir), roll_calendar(spark, data_dir)
    )


def daily_prices_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the daily job, and return the spot table with new rows flagged as ``appended``."""
    warehouse = snapshot_warehouse(spark, data_dir)
    calendar = materialize(roll_calendar(spark, data_dir))
    spot.rebuild_spot(warehouse, calendar)
    lines = read_table(spark, data_dir, "settlement_exports")
    _, append_result = spot.run_daily_prices(warehouse, lines, calendar, as_of)
    is_appended = F.coalesce(
        F.col("settlement_date") > F.lit(append_result.mark), F.lit(True)
    )
    return warehouse.read(SPOT).withColumn("appended", is_appended)


def spot_backfill(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill late-arriving days that the daily job skipped, and return the inserted spot rows."""
    warehouse = snapshot_warehouse(spark, data_dir)
    calendar = materialize(roll_calendar(spark, data_dir))
    spot.rebuild_spot(warehouse, calendar)
    lines = read_table(spark, data_dir, "settlement_exports")
    spot.run_daily_prices(warehouse, lines, calendar, as_of)
    return spot.backfill_spot(warehouse, calendar)


def spot_calendar_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot table changes caused by replacing estimated with published notice dates."""
    warehouse = snapshot_warehouse(spark, data_dir)
    bid_weeks = read_table(spark, data_dir, "bid_weeks")
    notices = read_table(spark, data_dir, "notice_sheet")
    estimated_calendar = calendars.refresh_roll_calendar(
        warehouse, bid_weeks, notices.limit(0)
    )
    spot.rebuild_spot(warehouse, estimated_calendar)
    published_calendar = calendars.refresh_roll_calendar(warehouse, bid_weeks, notices)
    return spot.restate_spot(warehouse, published_calendar)


def implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of each grade's outright price: prompt differential plus base price."""
    settlements_df = read_table(spark, data_dir, "settlements")
    return views.register_implied_view(
        prompt_settlements(spark, data_dir), settlements_df
    )


def prices_with_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view that joins implied prices to the same day's WTI and Brent quotes."""
    registered_views = views.register_views(
        prompt_settlements(spark, data_dir),
        read_table(spark, data_dir, "settlements"),
        read_table(spark, data_dir, "benchmark_prices"),
    )
    return registered_views[views.BENCHMARK_VIEW]


def volume_report_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export traded barrels per day by delivery month and market."""
    volumes = monthly_volume_by_market(read_table(spark, data_dir, "trades"))
    return reports.export_volume_csv(
        Warehouse.scratch(spark), reports.BY_MARKET_REPORT, volumes
    )


def volume_report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export traded barrels per day by delivery month, summed across all markets."""
    volumes = monthly_volume_total(read_table(spark, data_dir, "trades"))
    return reports.export_volume_csv(
        Warehouse.scratch(spark), reports.TOTAL_REPORT, volumes
    )


def nightly_market_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run all loads, views and reports in order, and summarise the published datasets."""
    warehouse = snapshot_warehouse(spark, data_dir)
    spot.rebuild_spot(warehouse, roll_calendar(spark, data_dir))
    input_dfs = (
        read_table(spark, data_dir, field.name) for field in fields(NightlyInputs)
    )
    return nightly_refresh(warehouse, NightlyInputs(*input_dfs), as_of)


def database_table_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored tables to a database, load the feeds into it and return the row counts."""
    with database.configured_database(spark) as target_db:
        database.import_history(
            target_db,
            read_table(spark, data_dir, "settlements"),
            read_table(spark, data_dir, "trades"),
        )
        counts_by_table = database.load_feeds(
            target_db,
            read_table(spark, data_dir, "settlement_exports"),
            read_table(spark, data_dir, "trade_exports"),
        )
        return database.summarise_loads(target_db, counts_by_table)
