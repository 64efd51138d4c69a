"""Forward curves: a market's prices for successive delivery months on one day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.calendars.prompt import attach_prompt
from barrelbook.functions.dates import month_number, month_start
from barrelbook.operators.keys import nulls_last
from barrelbook.prices.spot import filter_monthly_settlements
from barrelbook.schemas import SETTLEMENT_KEY

CURVE_KEY = ("settlement_date", "market")
TENORS = ("m1", "m2", "m3", "m4", "m5", "m6")


def forward_curves(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pivot prices into tenors ``m1`` (prompt) to ``m6`` per date and market.

    ``shape`` compares the first two tenors: contango, backwardation or flat.
    """
    priced = filter_monthly_settlements(settlements).filter(
        F.col("settlement_value").isNotNull()
    )
    months_ahead = F.col("months_ahead")
    is_on_curve = months_ahead.between(0, len(TENORS) - 1) & (
        F.col("instrument_start_date") == F.add_months("delivery_month", months_ahead)
    )
    shortest_first = F.struct(nulls_last("instrument_end_date"), "instrument")
    tenor_prices = (
        F.min_by(
            "settlement_value", F.when(months_ahead == offset, shortest_first)
        ).alias(tenor)
        for offset, tenor in enumerate(TENORS)
    )
    shape = (
        F.when(F.col("m2") > F.col("m1"), "contango")
        .when(F.col("m2") < F.col("m1"), "backwardation")
        .when(F.col("m2") == F.col("m1"), "flat")
    )
    return (
        attach_prompt(priced, calendar)
        .withColumn(
            "months_ahead",
            month_number("instrument_start_date") - month_number("delivery_month"),
        )
        .filter(is_on_curve)
        .groupBy(*CURVE_KEY, F.col("delivery_month").alias("prompt_month"))
        .agg(*tenor_prices)
        .withColumn("shape", shape)
    )


def whole_month_quotes(settlements: DataFrame) -> DataFrame:
    """Return priced whole-month settlements with ``first_month`` and ``last_month`` numbers."""
    start = F.col("instrument_start_date")
    end = F.col("instrument_end_date")
    return settlements.filter(
        F.col("settlement_value").isNotNull()
        & ~F.col("instrument").contains("/")
        & (F.dayofmonth(start) == 1)
        & (end == F.last_day(end))
        & (start < end)
    ).select(
        *SETTLEMENT_KEY,
        "settlement_value",
        month_number(start).alias("first_month"),
        month_number(end).alias("last_month"),
    )


def compare_strips_to_months(settlements: DataFrame) -> DataFrame:
    """Compare each multi-month strip price with the day-weighted average of its monthly prices.

    The average is null unless every month in the strip is quoted on that date.
    """
    quotes = whole_month_quotes(settlements)
    month_count = F.col("last_month") - F.col("first_month") + 1
    monthly_prices = (
        quotes.filter(month_count == 1)
        .groupBy(*CURVE_KEY, F.col("first_month").alias("month"))
        .agg(F.min_by("settlement_value", "instrument").cast("double").alias("price"))
        .withColumn("days", F.dayofmonth(F.last_day(month_start("month"))))
    )
    strip_months = quotes.filter(month_count > 1).select(
        *SETTLEMENT_KEY,
        F.col("settlement_value").alias("strip_value"),
        month_count.alias("month_count"),
        F.explode(F.sequence("first_month", "last_month")).alias("month"),
    )
    months_quoted = F.count("price").cast("int")
    weighted_avg = F.sum(F.col("price") * F.col("days")) / F.sum("days")
    return (
        strip_months.join(monthly_prices, [*CURVE_KEY, "month"], "left")
        .groupBy(*SETTLEMENT_KEY, "strip_value", "month_count")
        .agg(
            months_quoted.alias("months_quoted"),
            F.when(months_quoted == F.col("month_count"), weighted_avg).alias(
                "monthly_average"
            ),
        )
    )
