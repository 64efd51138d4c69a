"""Load raw settlement files into the settlement table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.calendars.coverage import missing_dates
from barrelbook.feeds import settlements as feed
from barrelbook.operators.keys import LoadCounts
from barrelbook.quality.revisions import find_pending_corrections
from barrelbook.schemas import DATE, EXCHANGE_TIME, LONG, TEXT, schema
from barrelbook.storage.scratch import materialize
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import SETTLEMENTS, Warehouse

log = logging.getLogger(__name__)

FILE_STATUS = TableLayout(
    "settlement_file_status",
    schema(
        file_date=DATE,
        fetched_at=EXCHANGE_TIME,
        path=TEXT,
        status=TEXT,
        data_lines=LONG,
    ),
)


@dataclass(frozen=True)
class SettlementLoadResult:
    """Row counts for a load, and the dates of skipped files grouped by file status."""

    counts: LoadCounts
    skipped_days: dict[str, list[date]]


def import_settlements(warehouse: Warehouse, history: DataFrame) -> None:
    """Import historical settlements, which must already be typed and have one row per key."""
    warehouse.open(SETTLEMENTS).adopt(history)


def find_missing_days(warehouse: Warehouse, as_of: date) -> list[date]:
    """Return the weekdays with no stored settlement, looking back at most three months."""
    missing_df = missing_dates(warehouse.open(SETTLEMENTS).read(), as_of)
    return sorted(missing_df.agg(F.collect_list("settlement_date")).first()[0])


def load_missing_days(
    warehouse: Warehouse, lines: DataFrame, as_of: date
) -> SettlementLoadResult:
    """Load the files for :func:`find_missing_days`, pushing the date filter down to the scan."""
    missing_days = find_missing_days(warehouse, as_of)
    return load_files(
        warehouse, lines.filter(F.col("file_date").isin(missing_days)), missing_days
    )


def load_date_range(
    warehouse: Warehouse,
    lines: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> SettlementLoadResult:
    """Load all files from ``start`` to ``end``, including weekends. Both bounds are optional."""
    if start:
        lines = lines.filter(F.col("file_date") >= start)
    if end:
        lines = lines.filter(F.col("file_date") <= end)
    return load_files(warehouse, lines)


def load_files(
    warehouse: Warehouse, lines: DataFrame, expected_days: Sequence[date] | None = None
) -> SettlementLoadResult:
    """Insert new keys from all readable files, keeping the first row to arrive for each key.

    Existing rows are never overwritten. Unreadable files and ``expected_days`` with no file are
    reported without failing the load. By default, every weekday between the first and last file
    is expected.
    """
    files = feed.parse_settlement_files(lines)
    if expected_days is None:
        ordinals = [day.toordinal() for days in files.days.values() for day in days]
        dates = map(
            date.fromordinal, range(min(ordinals, default=0), max(ordinals, default=0))
        )
        expected_days = [day for day in dates if day.weekday() < 5]
    skipped_days = report_skipped_files(files, expected_days)
    counts = warehouse.open(SETTLEMENTS).insert_new(files.rows, feed.ARRIVAL_ORDER)
    return SettlementLoadResult(counts, skipped_days)


def report_skipped_files(
    files: feed.SettlementFiles, expected_days: Sequence[date] = ()
) -> dict[str, list[date]]:
    """Log and return the dates for each file status other than ``ok``, including ``missing``."""
    skipped_days = {
        status: days for status, days in files.days.items() if status != "ok"
    }
    if missing_days := sorted(set(expected_days).difference(*files.days.values())):
        skipped_days["missing"] = missing_days
    for status, dates in sorted(skipped_days.items()):
        log.warning(
            "settlement files skipped as %s: %s", status, ", ".join(map(str, dates))
        )
    return skipped_days


def merge_corrections(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert the latest published price for each key and return the inserted or updated rows."""
    table = warehouse.open(SETTLEMENTS)
    incoming = feed.parse_settlement_files(lines).rows
    changes = materialize(
        find_pending_corrections(incoming, table.read_around(incoming))
    )
    table.upsert(changes)
    return changes


def publish_file_status(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite and return the status table, covering every file and each weekday without one."""
    status = materialize(feed.file_status(feed.normalize_settlements(lines)))
    return warehouse.open(FILE_STATUS).replace(feed.build_load_status(status)).read()
