"""The spot table: daily settlements for the prompt (next to deliver) contract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.calendars.prompt import PROMPT_COLUMNS, attach_prompt
from barrelbook.functions.dates import month_number
from barrelbook.functions.instruments import is_monthly
from barrelbook.schemas import SETTLEMENT_KEY, SPOT


def filter_monthly_settlements(settlements: DataFrame) -> DataFrame:
    """Return settlements for single-month instruments."""
    return settlements.filter(is_monthly())


def build_spot_prices(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return monthly settlements starting in their date's prompt month, with its calendar dates.

    Scans ``settlements`` once, with no shuffle.
    """
    with_prompt = attach_prompt(filter_monthly_settlements(settlements), calendar)
    in_prompt_month = F.col("instrument_start_date") == F.col("delivery_month")
    return with_prompt.filter(in_prompt_month).select(SPOT.names)


def with_prompt_month(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each settlement with its date's prompt month and how many months later it starts."""
    months_ahead = month_number("instrument_start_date") - month_number(
        "delivery_month"
    )
    return attach_prompt(settlements, calendar).select(
        *SETTLEMENT_KEY,
        "settlement_value",
        *PROMPT_COLUMNS,
        months_ahead.alias("months_ahead"),
    )


def diff_spot_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows that were ``deleted``, ``inserted`` or had their calendar dates ``updated``.

    Each row holds the new values (the old ones if deleted), plus ``old_notice_date`` and ``change``.
    """
    key_columns = list(SETTLEMENT_KEY)
    dates = F.struct("first_trade_date", "last_trade_date", "notice_date")
    values = F.struct(*(name for name in SPOT.names if name not in key_columns))
    before, after = (
        df.select(*key_columns, values.alias(side), dates.alias(f"{side}_dates"))
        for side, df in (("old", old), ("new", new))
    )
    change_type = (
        F.when(F.col("new").isNull(), "deleted")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        before.join(after, key_columns, "full")
        .filter(~F.col("old_dates").eqNullSafe(F.col("new_dates")))
        .withColumn("shown", F.coalesce("new", "old"))
        .select(
            *key_columns,
            "shown.*",
            F.col("old.notice_date").alias("old_notice_date"),
            change_type.alias("change"),
        )
    )
