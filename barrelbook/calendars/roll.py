"""The roll calendar: each delivery month's bid window and pipeline notice date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.calendars.holidays import with_holiday_flag
from barrelbook.functions import parsing
from barrelbook.functions.dates import month_number, month_start, next_weekday, span
from barrelbook.schemas import ROLL_CALENDAR


def parse_published_calendar(notice_sheet: DataFrame) -> DataFrame:
    """Parse the exchange's notice sheet into calendar rows. An invalid date fails the job."""
    date_cols = (
        parsing.parse_strict(
            parsing.iso_date, name, f"{name} in the notice sheet"
        ).alias(name)
        for name in ROLL_CALENDAR.names[1:]
    )
    return notice_sheet.select(F.col("sheet_year").alias("year"), *date_cols)


def parse_historical_calendar(bid_weeks: DataFrame) -> DataFrame:
    """Parse manually maintained bid windows into calendar rows. Fail on an invalid date or label.

    No notice dates were recorded, so each is estimated as the weekday after the window closes.
    ``year`` is the year in which trading starts, which for January delivery is the previous year.
    """
    delivery_month = parsing.parse_strict(
        parsing.delivery_label, "bid_week", "bid window label"
    )
    first_trade = parsing.parse_strict(
        parsing.us_date, "start_date", "bid window start"
    )
    last_trade = parsing.parse_strict(parsing.us_date, "end_date", "bid window end")
    bid_windows = bid_weeks.select(
        delivery_month.alias("delivery_month"),
        first_trade.alias("first_trade_date"),
        last_trade.alias("last_trade_date"),
    )
    return bid_windows.select(
        F.year("first_trade_date").alias("year"),
        "*",
        next_weekday("last_trade_date").alias("notice_date"),
    )


def merge_calendars(published: DataFrame, historical: DataFrame) -> DataFrame:
    """Combine all published rows with the historical rows before the first published month.

    If nothing is published, all historical rows are kept. Duplicates are not removed. Each sheet
    has about one row per month, so an unpartitioned window over their union is the cheapest plan.
    """
    is_published = F.col("is_published")
    month = F.col("delivery_month")
    first_published = F.min(F.when(is_published, month)).over(Window.partitionBy())
    is_kept = is_published | first_published.isNull() | (month < first_published)
    combined = _union_calendars(published, historical).withColumn("is_kept", is_kept)
    return combined.filter("is_kept").select(ROLL_CALENDAR.names)


def roll_calendar(bid_weeks: DataFrame, notice_sheet: DataFrame) -> DataFrame:
    """Build the merged roll calendar from the two raw sheets."""
    return merge_calendars(
        parse_published_calendar(notice_sheet), parse_historical_calendar(bid_weeks)
    )


def audit_calendar(
    published: DataFrame, historical: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Report each month's row count per source and the error in its estimated notice date.

    Months missing from both sources are included, since the prompt series would skip them.
    """
    is_published = F.col("is_published")
    combined = _union_calendars(published, historical).select(
        month_number("delivery_month").alias("month"), is_published, "notice_date"
    )
    month_range = combined.agg(span(F.min("month"), F.max("month")).alias("months"))
    by_month = (
        month_range.select(F.explode("months").alias("month"))
        .join(combined, "month", "left")
        .groupBy(month_start("month").alias("delivery_month"))
        .agg(
            F.count_if(~is_published).alias("history_rows"),
            F.count_if(is_published).alias("sheet_rows"),
            F.min(F.when(~is_published, F.col("notice_date"))).alias(
                "estimated_notice"
            ),
            F.min(F.when(is_published, F.col("notice_date"))).alias("published_notice"),
        )
        .withColumn("gap_days", F.datediff("published_notice", "estimated_notice"))
    )
    return with_holiday_flag(
        by_month, holidays, "estimated_notice", "estimate_on_holiday"
    )


def _union_calendars(published: DataFrame, historical: DataFrame) -> DataFrame:
    return published.withColumn("is_published", F.lit(True)).unionByName(
        historical.withColumn("is_published", F.lit(False))
    )
