"""The nightly pipeline, which runs every load, view and report in order."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.plans.calendars import refresh_holidays, refresh_roll_calendar
from barrelbook.plans.reports import export_volume_reports
from barrelbook.plans.spot import run_daily_prices
from barrelbook.plans.trades import load_downloads
from barrelbook.plans.views import register_views
from barrelbook.schemas import DATE
from barrelbook.storage.warehouse import CORE_TABLES, Warehouse
from barrelbook.volumes.monthly import monthly_volumes


@dataclass(frozen=True)
class NightlyInputs:
    """Landed source data. Each field has the schema of the snapshot table of the same name."""

    settlement_exports: DataFrame
    trade_exports: DataFrame
    benchmark_prices: DataFrame
    bid_weeks: DataFrame
    notice_sheet: DataFrame
    holiday_sheet: DataFrame


def nightly_refresh(
    warehouse: Warehouse,
    inputs: NightlyInputs,
    as_of: date,
    load_trades: Callable[[Warehouse, DataFrame], object] = load_downloads,
) -> DataFrame:
    """Refresh the warehouse, and return each published dataset's row count and latest date.

    Each stage determines its remaining work from the stored tables, so an interrupted run can be
    resumed by rerunning it. If ``trade_exports`` lists files rather than their rows, pass
    :func:`barrelbook.plans.trades.load_trade_files` as ``load_trades``.
    """
    calendar = refresh_roll_calendar(warehouse, inputs.bid_weeks, inputs.notice_sheet)
    refresh_holidays(warehouse, inputs.holiday_sheet)
    run_daily_prices(warehouse, inputs.settlement_exports, calendar, as_of)
    load_trades(warehouse, inputs.trade_exports)

    tables = {layout.name: warehouse.read(layout) for layout in CORE_TABLES}
    views = register_views(
        tables["spot"], tables["settlements"], inputs.benchmark_prices
    )
    reports = export_volume_reports(warehouse, monthly_volumes(tables["trades"]))
    summaries = (
        _summarise_dataset(name, df) for name, df in (tables | views | reports).items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarise_dataset(name: str, df: DataFrame) -> DataFrame:
    latest_date = (
        F.max("settlement_date") if "settlement_date" in df.columns else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("dataset"),
        F.count("*").alias("row_count"),
        latest_date.cast(DATE).alias("latest_date"),
    )
