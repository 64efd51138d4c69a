"""Jobs that refresh the calendar and holiday tables from their source sheets."""

from pyspark.sql import DataFrame

from barrelbook.calendars.holidays import build_holiday_table
from barrelbook.calendars.prompt import PROMPT_COLUMNS
from barrelbook.calendars.roll import roll_calendar
from barrelbook.calendars.trading_days import trading_days
from barrelbook.schemas import BOOLEAN, DATE, INT, TEXT, schema
from barrelbook.storage.table import TableLayout
from barrelbook.storage.warehouse import HOLIDAYS, ROLL_CALENDAR, Warehouse

TRADING_DAYS = TableLayout(
    "trading_days",
    schema(
        **dict.fromkeys(["calendar_date", *PROMPT_COLUMNS], DATE),
        day_type=TEXT,
        in_bid_window=BOOLEAN,
        trading_days_left=INT,
    ),
    key=("calendar_date",),
)


def refresh_roll_calendar(
    warehouse: Warehouse, bid_weeks: DataFrame, notice_sheet: DataFrame
) -> DataFrame:
    """Overwrite and return the roll calendar. A parse error raises and leaves it unchanged."""
    return (
        warehouse.open(ROLL_CALENDAR)
        .replace(roll_calendar(bid_weeks, notice_sheet))
        .read()
    )


def refresh_holidays(warehouse: Warehouse, holiday_sheet: DataFrame) -> DataFrame:
    """Overwrite and return the holiday table. A parse error raises and leaves it unchanged."""
    return warehouse.open(HOLIDAYS).replace(build_holiday_table(holiday_sheet)).read()


def refresh_trading_days(
    warehouse: Warehouse,
    bid_weeks: DataFrame,
    notice_sheet: DataFrame,
    holiday_sheet: DataFrame,
) -> DataFrame:
    """Refresh the roll calendar and holidays, then overwrite and return the trading days table.

    A parse error in any sheet raises before the trading days table is modified.
    """
    calendar = refresh_roll_calendar(warehouse, bid_weeks, notice_sheet)
    holidays = refresh_holidays(warehouse, holiday_sheet)
    return warehouse.open(TRADING_DAYS).replace(trading_days(calendar, holidays)).read()


def require_calendar(warehouse: Warehouse) -> DataFrame:
    """Return the stored roll calendar. Raise if it is empty, as prompt months depend on it."""
    calendar = warehouse.open(ROLL_CALENDAR).read()
    if calendar.isEmpty():
        raise RuntimeError("the roll calendar is empty; refresh it first")
    return calendar
