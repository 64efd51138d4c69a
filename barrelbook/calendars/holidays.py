"""Exchange holidays and early closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, parsing

FULL_HOLIDAY = "Holiday"
EARLY_CLOSE = "Early Close"


def parse_holiday_date(text: ColumnOrName) -> Column:
    """Parse a date like ``Monday, May 6, 2024``. Ignore the first word; fail on an invalid date."""
    date_text = F.regexp_replace(F.trim(text), r"\A[^ ]*", "")
    return parsing.parse_strict(parsing.long_date, date_text, "holiday date")


def holiday_type(name: ColumnOrName) -> Column:
    """Classify a holiday as an early close or a full holiday by its name (case-insensitive)."""
    return F.when(F.lower(name).contains(EARLY_CLOSE.lower()), EARLY_CLOSE).otherwise(
        FULL_HOLIDAY
    )


def build_holiday_table(holiday_sheet: DataFrame) -> DataFrame:
    """Parse each row of the holiday sheet into a typed row."""
    return holiday_sheet.select(
        F.col("sheet_year").alias("year"),
        "holiday_name",
        parse_holiday_date("observed_text").alias("observed_date"),
        holiday_type("holiday_name").alias("holiday_type"),
    )


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, date_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``date_col`` is a full holiday. Early closes are working days."""
    full_holidays = (
        holidays.filter(F.col("holiday_type") == FULL_HOLIDAY)
        .select(F.col("observed_date").alias(date_col), F.lit(True).alias(flag_col))
        .distinct()
    )
    # Safe to broadcast: at most one fixed-width row per calendar day.
    flagged = df.join(F.broadcast(full_holidays), date_col, "left")
    return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
