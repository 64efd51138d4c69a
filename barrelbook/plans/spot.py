"""Build and incrementally update the spot (prompt-month) table."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barrelbook.operators.keys import filter_new_keys
from barrelbook.plans.settlements import SettlementLoadResult, load_missing_days
from barrelbook.prices.spot import diff_spot_tables, build_spot_prices
from barrelbook.storage.scratch import materialize, write_scratch_table
from barrelbook.storage.warehouse import SETTLEMENTS, SPOT, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SpotAppendResult:
    """The spot table's high-water mark before a run, if any, and the number of rows appended."""

    mark: date | None
    added: int


def rebuild_spot(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Overwrite the spot table with the prompt rows of all stored settlements and return it."""
    settlements = warehouse.open(SETTLEMENTS).read()
    return warehouse.open(SPOT).replace(build_spot_prices(settlements, calendar)).read()


def append_after_high_water_mark(
    warehouse: Warehouse, calendar: DataFrame
) -> SpotAppendResult:
    """Append rows dated after the spot table's high-water mark, or all rows if it is empty.

    Only settlement months from the high-water mark onwards are read. Late-arriving data dated on
    or before it is skipped; use :func:`backfill_spot` to load those rows.
    """
    spot = warehouse.open(SPOT)
    settlements = warehouse.open(SETTLEMENTS)
    latest_date = spot.high_water_mark("settlement_date")
    new_rows = (
        settlements.read()
        if latest_date is None
        else settlements.read_after(latest_date)
    )
    added_count = spot.append(build_spot_prices(new_rows, calendar))
    log.info("spot: %d added after %s", added_count, latest_date)
    return SpotAppendResult(latest_date, added_count)


def backfill_spot(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Insert and return all prompt rows missing from the spot table, regardless of date."""
    spot = warehouse.open(SPOT)
    expected = build_spot_prices(warehouse.open(SETTLEMENTS).read(), calendar)
    missing = materialize(filter_new_keys(expected, spot.read(), SPOT.key))
    log.info("spot: %d backfilled", spot.append(missing))
    return missing


def restate_spot(warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Reconcile the spot table with an updated calendar and return the changed rows.

    Stored rows are diffed against the rows expected under ``calendar``, so this works whichever
    calendar they were written with and is safe to rerun after an interruption. Unchanged months
    are not rewritten.
    """
    spot = warehouse.open(SPOT)
    expected = build_spot_prices(warehouse.open(SETTLEMENTS).read(), calendar)
    changes = write_scratch_table(diff_spot_tables(spot.read(), expected))
    is_deleted = changes.rows.change == "deleted"
    spot.amend(
        changes.rows.filter(~is_deleted), removed=changes.rows.filter(is_deleted)
    )
    log.info("spot: %d restated", changes.count)
    return changes.rows


def run_daily_prices(
    warehouse: Warehouse, lines: DataFrame, calendar: DataFrame, as_of: date
) -> tuple[SettlementLoadResult, SpotAppendResult]:
    """Run the daily job: load missing settlement days, then append to the spot table.

    The second step reads only stored tables, so if a run fails between the steps, the next run
    completes it even when there is nothing new to load.
    """
    load_result = load_missing_days(warehouse, lines, as_of)
    return load_result, append_after_high_water_mark(warehouse, calendar)
