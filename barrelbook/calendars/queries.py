"""Named calendar queries over a snapshot."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barrelbook.calendars import coverage, prompt, roll
from barrelbook.calendars.holidays import build_holiday_table
from barrelbook.sources.snapshot import DEFAULT_AS_OF, read_table


def roll_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid window and notice date of every delivery month."""
    return roll.roll_calendar(
        read_table(spark, data_dir, "bid_weeks"),
        read_table(spark, data_dir, "notice_sheet"),
    )


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange's full holidays and early closes."""
    return build_holiday_table(read_table(spark, data_dir, "holiday_sheet"))


def roll_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate months, and compare estimated with published notice dates."""
    return roll.audit_calendar(
        roll.parse_published_calendar(read_table(spark, data_dir, "notice_sheet")),
        roll.parse_historical_calendar(read_table(spark, data_dir, "bid_weeks")),
        holidays(spark, data_dir),
    )


def days_to_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days from each settlement date to the close of every bid window."""
    settlements = read_table(spark, data_dir, "settlements")
    return prompt.days_to_last_trade(settlements, roll_calendar(spark, data_dir))


def settlement_fetch_manifest(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the files to download: one per lookback weekday with no stored settlements."""
    return coverage.build_fetch_manifest(
        read_table(spark, data_dir, "settlements"), as_of
    )


def settlement_day_coverage(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = DEFAULT_AS_OF - timedelta(days=1),
) -> DataFrame:
    """Classify each date's settlement coverage as loaded, weekend, holiday or missing."""
    settlements = read_table(spark, data_dir, "settlements")
    return coverage.daily_coverage_report(
        settlements, holidays(spark, data_dir), start, end
    )
