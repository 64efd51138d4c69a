"""Look up the prompt delivery month for a given date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import day_bucket
from barrelbook.operators.keys import first_row_per_key, nulls_last

PROMPT_COLUMNS = (
    "delivery_month",
    "first_trade_date",
    "last_trade_date",
    "notice_date",
)


def deduplicate_by_notice_date(calendar: DataFrame) -> DataFrame:
    """Keep one row per notice date, preferring the earliest month, then the earliest bid window."""
    valid_rows = calendar.filter(F.col("notice_date").isNotNull()).select(
        *PROMPT_COLUMNS
    )
    return first_row_per_key(
        valid_rows, ["notice_date"], [nulls_last(c) for c in PROMPT_COLUMNS[:3]]
    )


def prompt_month(calendar: DataFrame) -> DataFrame:
    """Add ``prompt_from``, the start of each row's prompt period, which ends at its notice date.

    The earliest row has a null ``prompt_from`` and covers all earlier dates.
    """
    previous_notice = F.lag("notice_date").over(Window.orderBy("notice_date"))
    return deduplicate_by_notice_date(calendar).withColumn(
        "prompt_from", previous_notice
    )


def attach_prompt(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str = "settlement_date",
    strict: bool = False,
) -> DataFrame:
    """Add the :data:`PROMPT_COLUMNS` of the nearest notice date strictly after ``date_col``.

    On a notice date the next month is already prompt. Dates on or after the last notice date get
    nulls, or fail the job if ``strict`` is set.

    This forward as-of join runs as a broadcast hash join on day buckets, so ``df`` is not shuffled
    and its rows do not fan out. The broadcast side has one fixed-width row per distinct notice date
    plus at most one per bucket, regardless of the size of the calendar table.
    """
    buckets = F.sequence(day_bucket("prompt_from"), day_bucket("notice_date"))
    periods = prompt_month(calendar).withColumn("_bucket", F.explode(buckets))
    join_condition = (
        (day_bucket(date_col) == F.col("_bucket"))
        & (F.col("prompt_from").isNull() | (F.col("prompt_from") <= F.col(date_col)))
        & (F.col(date_col) < F.col("notice_date"))
    )
    joined = df.join(F.broadcast(periods), join_condition, "left").drop(
        "prompt_from", "_bucket"
    )
    if not strict:
        return joined
    error_message = F.format_string(
        "the roll calendar does not reach %s", F.col(date_col).cast("string")
    )
    return joined.filter(
        F.assert_true(F.col("notice_date").isNotNull(), error_message).isNull()
    )


def days_to_last_trade(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the days from each distinct ``settlement_date`` to the close of every bid window.

    The result is intentionally a Cartesian product of dates and calendar rows. ``df`` is first
    aggregated to its set of distinct dates, so at most one value per day is transferred from it.
    """
    distinct_dates = df.agg(F.collect_set("settlement_date")).scalar()
    return (
        calendar.withColumn("days", distinct_dates)
        .select(
            F.explode("days").alias("settlement_date"),
            "delivery_month",
            "last_trade_date",
        )
        .withColumn("days_left", F.datediff("last_trade_date", "settlement_date"))
    )
