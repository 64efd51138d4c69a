"""The warehouse: a root directory containing all tables and exports."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barrelbook import schemas
from barrelbook.schemas import (
    EXCHANGE_TIME,
    LONG,
    SETTLEMENT_KEY,
    TEXT,
    TRADE_KEY,
    schema,
)
from barrelbook.storage.files import FileSystem
from barrelbook.storage.scratch import new_scratch_path
from barrelbook.storage.table import TableLayout, Table

# ``fetched_at``, ``exported_at`` and ``path`` identify the source file of non-historical rows.
SETTLEMENTS = TableLayout(
    "settlements",
    schema(*schemas.SETTLEMENTS, fetched_at=EXCHANGE_TIME),
    key=SETTLEMENT_KEY,
    month_of="settlement_date",
)
# ``load_no`` increases with every load, so derived tables can read new trades incrementally.
# Externally stored history is load 0.
TRADES = TableLayout(
    "trades",
    schema(*schemas.TRADES, exported_at=EXCHANGE_TIME, path=TEXT, load_no=LONG),
    key=TRADE_KEY,
    month_of="trade_ts",
    by_load=True,
)
SPOT = TableLayout("spot", schemas.SPOT, key=SETTLEMENT_KEY, month_of="settlement_date")
ROLL_CALENDAR = TableLayout("roll_calendar", schemas.ROLL_CALENDAR)
HOLIDAYS = TableLayout("holidays", schemas.HOLIDAYS)

CORE_TABLES = (SETTLEMENTS, TRADES, SPOT, ROLL_CALENDAR, HOLIDAYS)


class Warehouse:
    """A collection of tables under ``root``, each in a subdirectory named after the table.

    ``history`` maps table names to externally stored historical rows; see :class:`Table`.
    """

    def __init__(self, spark: SparkSession, root: str, **history: DataFrame) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._history = history

    @classmethod
    def scratch(cls, spark: SparkSession, **history: DataFrame) -> Self:
        """Create a temporary warehouse, kept until Spark exits, for running a job in isolation."""
        return cls(spark, new_scratch_path(spark, "warehouse"), **history)

    def open(self, layout: TableLayout) -> Table:
        """Open a table for writing, first completing any interrupted commit."""
        return self._table(layout).recover()

    def read(self, layout: TableLayout) -> DataFrame:
        """Return a table's current rows without performing any writes."""
        return self._table(layout).read()

    def create_tables(self) -> None:
        """Create any missing core tables, leaving existing ones unchanged."""
        for layout in CORE_TABLES:
            self.open(layout).create()

    def next_load_no(self) -> int:
        """Allocate the next monotonically increasing load number without scanning a table."""
        fs = FileSystem(self.spark, self.root)
        marker_dir = f"{self.root}/load_numbers"
        load_no = max(map(int, fs.names_in(marker_dir)), default=0) + 1
        fs.touch(f"{marker_dir}/{load_no}")
        return load_no

    def export_path(self, name: str) -> str:
        """Return the output directory of a CSV export."""
        return f"{self.root}/exports/{name}"

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint directory of a stream or derived table."""
        return f"{self.root}/progress/{stream_name}"

    def _table(self, layout: TableLayout) -> Table:
        path = f"{self.root}/{layout.name}"
        return Table(self.spark, path, layout, self._history.get(layout.name))
