"""The daily trading calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.calendars.holidays import FULL_HOLIDAY
from barrelbook.calendars.prompt import PROMPT_COLUMNS, attach_prompt
from barrelbook.functions.dates import is_weekday, span


def trading_days(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each date from the first bid window until the last notice date, with its prompt month.

    ``day_type`` is ``weekend``, ``holiday``, ``early_close`` or ``open``; the last two are trading
    days. ``trading_days_left`` counts the trading days from each date through the close of its bid
    window. It is zero after the window closes and null if the close date is unknown.
    """
    calendar_date = F.col("calendar_date")
    last_trade = F.col("last_trade_date")
    # A mistyped bid window may close after the last notice date; its days must still be counted.
    end_date = F.greatest(F.max("notice_date"), F.max(last_trade))
    date_range = calendar.agg(span(F.min("first_trade_date"), end_date).alias("days"))
    closures = holidays.groupBy(F.col("observed_date").alias("calendar_date")).agg(
        F.bool_or(F.col("holiday_type") == FULL_HOLIDAY).alias("is_closed")
    )
    day_type = (
        F.when(~is_weekday(calendar_date), "weekend")
        .when(F.col("is_closed"), "holiday")
        .when(~F.col("is_closed"), "early_close")
        .otherwise("open")
    )
    trading_day_flag = F.col("day_type").isin("early_close", "open").cast("int")
    # An unpartitioned window is safe here: the input has one narrow row per day.
    running_counts = (
        date_range.select(F.explode("days").alias("calendar_date"))
        .join(closures, "calendar_date", "left")
        .select(calendar_date, day_type.alias("day_type"))
        .withColumn(
            "so_far", F.sum(trading_day_flag).over(Window.orderBy(calendar_date))
        )
    )
    counts_at_close = running_counts.select(calendar_date, "so_far").toDF(
        "last_trade_date", "at_close"
    )
    in_bid_window = calendar_date.between(
        F.col("first_trade_date"), last_trade
    ).eqNullSafe(True)
    days_left = F.col("at_close") - F.col("so_far") + trading_day_flag
    return (
        attach_prompt(running_counts, calendar, "calendar_date")
        .filter(F.col("notice_date").isNotNull())
        .join(counts_at_close, "last_trade_date", "left")
        .select(
            calendar_date,
            *PROMPT_COLUMNS,
            "day_type",
            in_bid_window.alias("in_bid_window"),
            F.when(calendar_date > last_trade, 0)
            .otherwise(days_left)
            .cast("int")
            .alias("trading_days_left"),
        )
    )
