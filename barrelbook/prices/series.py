"""Daily prompt price series per market, and time series statistics over them.

A series has one row per market and date, so each window partition holds at most one row per
calendar day, however skewed the settlement table is by market.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelbook.calendars.holidays import with_holiday_flag
from barrelbook.functions.dates import is_weekday, span
from barrelbook.functions.statistics import mean
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import first_row_per_key, nulls_last
from barrelbook.operators.series import with_exponential_mean
from barrelbook.prices.spot import filter_monthly_settlements
from barrelbook.schemas import PRICE_SUM
from barrelbook.storage.scratch import materialize

SERIES_KEY = ("market", "settlement_date")


def series_window() -> WindowSpec:
    """Return a window partitioned by market and ordered by settlement date."""
    return Window.partitionBy("market").orderBy("settlement_date")


def build_daily_series(spot: DataFrame) -> DataFrame:
    """Return one price per market and date, with a daily change that is null on contract rolls.

    If a market has several prompt instruments on a date, the shortest one is kept.
    """
    priced = spot.filter(F.col("settlement_value").isNotNull()).select(
        *SERIES_KEY,
        "instrument",
        F.col("instrument_start_date").alias("delivery_month"),
        F.col("settlement_value").alias("price"),
        "instrument_end_date",
    )
    shortest_first = [nulls_last("instrument_end_date"), "instrument"]
    same_month = F.col("delivery_month") == F.lag("delivery_month").over(
        series_window()
    )
    change = F.col("price") - F.lag("price").over(series_window())
    return (
        first_row_per_key(priced, SERIES_KEY, shortest_first)
        .drop("instrument_end_date")
        .withColumns(
            {
                "rolled": same_month.eqNullSafe(False),
                "price_change": F.when(same_month, change),
            }
        )
    )


def back_adjust_prices(series: DataFrame, settlements: DataFrame) -> DataFrame:
    """Back-adjust each price by the sum of all later roll gaps to give a continuous series.

    A roll gap is the new contract's price minus the old contract's on the day before the roll. If
    the new contract has no price that day, its first price in the series is used instead.
    """
    pre_roll_date = F.when(
        F.col("rolled"), F.lag("settlement_date").over(series_window())
    )
    previous_price = F.lag("price").over(series_window())
    lag_columns = {"roll_eve": pre_roll_date, "previous_price": previous_price}
    lagged = materialize(series.withColumns(lag_columns))
    pre_roll_prices = filter_monthly_settlements(settlements).select(
        "market",
        "instrument",
        F.col("settlement_date").alias("roll_eve"),
        F.col("settlement_value").alias("price_on_eve"),
    )
    # All markets roll together, so this small semi join drops most settlements before the shuffle.
    roll_keys = lagged.filter("rolled").select("instrument", "roll_eve").distinct()
    pre_roll_prices = join_lookup(
        pre_roll_prices, roll_keys, roll_keys.columns, "left_semi"
    )
    gap = F.coalesce("price_on_eve", "price") - F.col("previous_price")
    reverse_window = Window.partitionBy("market").orderBy(F.desc("settlement_date"))
    adjustment = F.sum("roll_gap").over(reverse_window) - F.col("roll_gap")
    return (
        lagged.join(pre_roll_prices, ["market", "instrument", "roll_eve"], "left")
        .select(
            *SERIES_KEY,
            "price",
            F.when(F.col("rolled"), gap).otherwise(0).alias("roll_gap"),
        )
        .withColumn("adjusted_price", (F.col("price") + adjustment).cast(PRICE_SUM))
    )


def compute_rolling_statistics(series: DataFrame, days: int = 30) -> DataFrame:
    """Compute the mean, range and volatility over a trailing window of ``days`` calendar days."""
    rolling_window = (
        Window.partitionBy("market")
        .orderBy(F.unix_date("settlement_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return series.select(
        *SERIES_KEY,
        F.count("*").over(rolling_window).alias("quote_count"),
        mean("price", rolling_window).alias("mean_price"),
        F.min("price").over(rolling_window).alias("min_price"),
        F.max("price").over(rolling_window).alias("max_price"),
        F.stddev_samp("price_change").over(rolling_window).alias("volatility"),
    )


def forward_fill_business_days(series: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forward-fill each price over business days until the market's next quote."""
    next_quote_date = F.lead("settlement_date").over(series_window())
    valid_until = F.coalesce(F.date_sub(next_quote_date, 1), "settlement_date")
    weekdays = (
        series.withColumn("stands_until", valid_until)
        .select(
            "market",
            F.explode(span("settlement_date", "stands_until")).alias("business_date"),
            F.col("settlement_date").alias("quoted_on"),
            "price",
        )
        .filter(is_weekday("business_date"))
        .withColumn("age_days", F.datediff("business_date", "quoted_on"))
    )
    flagged = with_holiday_flag(weekdays, holidays, "business_date", "is_holiday")
    return flagged.filter(~F.col("is_holiday")).drop("is_holiday")


def compute_ewma_volatility(series: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility, and each price change as a multiple of the prior volatility."""
    changes = series.filter(F.col("price_change").isNotNull()).select(
        *SERIES_KEY, "price_change"
    )
    change = F.col("price_change").cast("double")
    return (
        with_exponential_mean(
            changes, ["market"], "settlement_date", change * change, decay, "variance"
        )
        .select(*changes.columns, F.sqrt("variance").alias("volatility"))
        .withColumn(
            "shock", F.try_divide(change, F.lag("volatility").over(series_window()))
        )
    )
