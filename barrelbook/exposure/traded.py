"""Discount exposure metrics based on traded volume."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.dates import span
from barrelbook.functions.markets import is_differential, is_grade
from barrelbook.functions.prices import STEEP_DISCOUNT
from barrelbook.functions.quantities import (
    barrels,
    barrels_per_day,
    first_delivery_day,
    has_valid_quantity,
)
from barrelbook.functions.statistics import sum_where
from barrelbook.operators.keys import all_not_null
from barrelbook.operators.quantiles import weighted_quantiles
from barrelbook.operators.series import with_run_number
from barrelbook.schemas import SETTLEMENT_KEY
from barrelbook.volumes.monthly import (
    allocate_to_months,
    filter_reportable_trades,
    reported_rate,
    sum_by_period,
)


def discount_exposure(
    trades: DataFrame, settlements: DataFrame, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Return the barrels per day traded at a steep discount, by delivery month and market.

    A trade is exposed if its contract settled at or below ``threshold`` on the trade date, and
    unpriced if the contract had no settlement that day. Trades are pre-aggregated by contract and
    day, so a heavily traded contract contributes only a few rows to the join.
    """
    differential_trades = filter_reportable_trades(trades).filter(is_differential())
    differential_trades = differential_trades.withColumn(
        "settlement_date", F.to_date("trade_ts")
    )
    priced_rates = sum_by_period(
        differential_trades, SETTLEMENT_KEY, rate=reported_rate()
    ).join(
        settlements.select(*SETTLEMENT_KEY, "settlement_value"),
        list(SETTLEMENT_KEY),
        "left",
    )
    differential = F.col("settlement_value")
    rate = F.col("rate")
    return (
        allocate_to_months(priced_rates)
        .groupBy("delivery_month", "market")
        .agg(
            F.sum(rate).alias("total_bbl_per_day"),
            sum_where(differential <= threshold, rate).alias("exposed_bbl_per_day"),
            sum_where(differential.isNull(), rate).alias("unpriced_bbl_per_day"),
        )
    )


def discount_dollars(trades: DataFrame) -> DataFrame:
    """Return the total traded discount and premium in dollars, by delivery month and grade.

    A trade's barrels are prorated by its delivery days in each month to avoid double counting.
    """
    rate, price = barrels_per_day(), F.col("price")
    daily_metrics = {
        "barrels": rate,
        "discount_dollars": rate * F.greatest(-price, F.lit(0)),
        "premium_dollars": rate * F.greatest(price, F.lit(0)),
    }
    priced_trades = trades.filter(has_valid_quantity() & is_grade() & price.isNotNull())
    period_totals = sum_by_period(priced_trades, ["market"], **daily_metrics)
    days_in_month = 1 + F.datediff(
        F.least("end_date", F.last_day("delivery_month")),
        F.greatest(first_delivery_day(), "delivery_month"),
    )
    return (
        allocate_to_months(period_totals)
        .groupBy("delivery_month", "market")
        .agg(
            *(F.sum(F.col(name) * days_in_month).alias(name) for name in daily_metrics)
        )
    )


def discount_quantiles(trades: DataFrame) -> DataFrame:
    """Return the volume-weighted p10, p50 and p90 of grade differentials for each trade month."""
    grade_trades = trades.filter(
        has_valid_quantity() & is_grade() & all_not_null("price", "trade_ts")
    )
    grade_trades = grade_trades.withColumn(
        "trade_month", F.trunc(F.to_date("trade_ts"), "month")
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = weighted_quantiles(
        grade_trades, ["trade_month"], "price", barrels(), probabilities
    )
    return quantiles.withColumnRenamed("total_weight", "barrels")


def discount_episodes(
    series: DataFrame, trades: DataFrame, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Return each run of consecutive steep-discount quotes, with the barrels traded during it."""
    is_steep = F.col("price") <= threshold
    runs = with_run_number(
        series.filter(is_differential()),
        ["market"],
        "settlement_date",
        [is_steep],
        "run",
    )
    episodes = (
        runs.filter(is_steep)
        .groupBy("market", "run")
        .agg(
            F.min("settlement_date").alias("first_date"),
            F.max("settlement_date").alias("last_date"),
            F.count("*").alias("quote_count"),
            F.min("price").alias("worst_price"),
            F.min_by("settlement_date", F.struct("price", "settlement_date")).alias(
                "worst_date"
            ),
        )
        .drop("run")
    )
    daily_volumes = (
        trades.filter(has_valid_quantity())
        .groupBy("market", F.to_date("trade_ts").alias("day"))
        .agg(F.sum(barrels()).alias("barrels"))
    )
    # A market's episodes do not overlap, so both sides have at most one row per market and day.
    return (
        episodes.withColumn("day", F.explode(span("first_date", "last_date")))
        .join(daily_volumes, ["market", "day"], "left")
        .groupBy(episodes.columns)
        .agg(F.coalesce(F.sum("barrels"), F.lit(0.0)).alias("barrels_traded"))
    )
