"""Compare expected settlement dates with loaded data to detect gaps."""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.calendars.holidays import with_holiday_flag
from barrelbook.functions.dates import is_weekday

# The exchange's retention period for settlement files and trade downloads.
LOOKBACK_MONTHS = 3
DEFAULT_FILE_TEMPLATE = "landing/YYYY-MM-DD/YYYY-MM-DD.csv"
_TEMPLATE_FORMATS = {"YYYY": "yyyy", "MM": "MM", "DD": "dd"}


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def lookback_window(as_of: date) -> tuple[date, date]:
    """Return the first and last date that a run on ``as_of`` can still fetch."""
    yesterday = as_of - timedelta(days=1)
    return subtract_months(yesterday, LOOKBACK_MONTHS), yesterday


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``settlement_date`` per day from ``start`` to ``end``, including weekends."""
    offsets = spark.range(0, max((end - start).days + 1, 0), numPartitions=1)
    settlement_date = F.date_add(F.lit(start), F.col("id").cast("int"))
    return offsets.select(settlement_date.alias("settlement_date"))


def lookback_weekdays(spark: SparkSession, as_of: date) -> DataFrame:
    """Return the weekdays in the :func:`lookback_window`."""
    return date_spine(spark, *lookback_window(as_of)).filter(
        is_weekday("settlement_date")
    )


def loaded_dates(settlements: DataFrame, start: date, end: date) -> DataFrame:
    """Return the distinct dates in the range that have at least one settlement row."""
    in_range = settlements.filter(F.col("settlement_date").between(start, end))
    return in_range.select("settlement_date").distinct()


def missing_dates(settlements: DataFrame, as_of: date) -> DataFrame:
    """Return lookback weekdays with no settlements. Holidays show as missing on every run."""
    loaded = loaded_dates(settlements, *lookback_window(as_of))
    expected = lookback_weekdays(settlements.sparkSession, as_of)
    # Safe to broadcast: at most one row per day in the lookback window.
    return expected.join(F.broadcast(loaded), "settlement_date", "left_anti")


def build_fetch_manifest(
    settlements: DataFrame, as_of: date, template: str = DEFAULT_FILE_TEMPLATE
) -> DataFrame:
    """Build a path per missing date by substituting ``YYYY``, ``MM`` and ``DD`` in ``template``."""
    path = F.lit(template)
    for token, pattern in _TEMPLATE_FORMATS.items():
        path = F.replace(path, F.lit(token), F.date_format("settlement_date", pattern))
    return missing_dates(settlements, as_of).withColumns(
        {"file_path": path, "first_load": F.lit(settlements.isEmpty())}
    )


def daily_coverage_report(
    settlements: DataFrame, holidays: DataFrame, start: date, end: date
) -> DataFrame:
    """Classify each date as ``loaded``, ``weekend``, ``holiday`` or ``missing``, with counts.

    ``previous_row_count`` is the previous loaded date's row count, which helps spot partial loads.
    """
    daily_counts = (
        settlements.filter(F.col("settlement_date").between(start, end))
        .groupBy("settlement_date")
        .agg(F.count("*").alias("rows"), F.count_distinct("market").alias("markets"))
    )
    dates = date_spine(settlements.sparkSession, start, end).join(
        daily_counts, "settlement_date", "left"
    )
    status = (
        F.when(F.col("rows").isNotNull(), "loaded")
        .when(~is_weekday("settlement_date"), "weekend")
        .when(F.col("is_holiday"), "holiday")
        .otherwise("missing")
    )
    # An unpartitioned window is safe here: the input has one row per date in the range.
    preceding_window = Window.orderBy("settlement_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return with_holiday_flag(dates, holidays, "settlement_date", "is_holiday").select(
        "settlement_date",
        status.alias("status"),
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.coalesce("markets", F.lit(0)).alias("market_count"),
        F.last("rows", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_row_count"),
    )
