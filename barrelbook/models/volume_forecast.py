"""Forecast a delivery month's final traded volume early in its bid window."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.statistics import sum_where
from barrelbook.storage.scratch import materialize

# Weight of the exchange-wide prior, expressed in months of a market's own history.
_PRIOR_MONTHS = 2


def forecast_volumes(
    daily_volumes: DataFrame, cutoff_month: date, day_of_month: int = 7
) -> DataFrame:
    """Forecast each month after ``cutoff_month`` as of ``day_of_month`` in the preceding month.

    ``daily_volumes`` holds the barrels per day added per market, delivery month and trade date.
    Months before ``cutoff_month`` are used to fit two estimates of the remaining volume: the
    market's own mean remaining volume, and the exchange-wide ratio of remaining to known volume.
    The longer a market's history, the more weight its own estimate gets.
    """
    forecast_date = F.date_add(F.add_months("delivery_month", -1), day_of_month - 1)
    monthly_volumes = materialize(
        daily_volumes.groupBy("market", "delivery_month").agg(
            sum_where(F.col("trade_date") <= forecast_date, "added").alias(
                "known_volume"
            ),
            sum_where(F.col("trade_date") > forecast_date, "added").alias("remainder"),
            F.max("trade_date").alias("last_trade_date"),
        )
    )
    known_volume = F.col("known_volume")
    is_training_row = (known_volume > 0) & (F.col("delivery_month") < cutoff_month)
    global_ratio, last_trade_date = monthly_volumes.agg(
        F.try_divide(
            sum_where(is_training_row, "remainder"),
            sum_where(is_training_row, known_volume),
        ),
        F.max("last_trade_date"),
    ).first()

    market_window = Window.partitionBy("market")
    market_remainder_sum = sum_where(is_training_row, "remainder").over(market_window)
    expected_remainder = (
        market_remainder_sum + _PRIOR_MONTHS * (global_ratio or 0.0) * known_volume
    ) / (F.count_if(is_training_row).over(market_window) + _PRIOR_MONTHS)
    return (
        monthly_volumes.filter(known_volume > 0)
        .select(
            "market",
            "delivery_month",
            known_volume,
            (known_volume + F.col("remainder")).alias("final_volume"),
            (known_volume + expected_remainder).alias("forecast_volume"),
        )
        .filter(
            (F.col("delivery_month") > cutoff_month)
            & (forecast_date <= F.lit(last_trade_date))
        )
    )
