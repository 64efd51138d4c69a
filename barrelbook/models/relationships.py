"""Per-market linear regressions on the base price, other markets and the lagged price."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.statistics import linear_fit
from barrelbook.prices.series import SERIES_KEY, series_window
from barrelbook.storage.scratch import materialize

MIN_POINTS = 30


def compute_base_sensitivity(
    implied_prices: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Estimate the change in each market's differential per dollar change in the base price."""
    fit = linear_fit("wti_cma", "differential")
    regressions = implied_prices.groupBy("market").agg(
        fit.points.alias("row_count"),
        fit.slope.alias("slope"),
        fit.intercept.alias("intercept"),
        F.pow(fit.correlation, 2).alias("r_squared"),
    )
    return regressions.filter(
        (F.col("row_count") >= min_points) & F.col("slope").isNotNull()
    )


def compute_hedge_correlations(
    series: DataFrame,
    trades: DataFrame,
    num_hedges: int = 10,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Correlate the daily price changes of the most traded markets with every other market."""
    top_markets = (
        trades.filter(F.col("market").isNotNull())
        .groupBy("market")
        .count()
        .orderBy(F.desc("count"), "market")
        .limit(num_hedges)
    )
    price_changes = materialize(series.select(*SERIES_KEY, "price_change").dropna())
    hedge_changes = price_changes.join(
        F.broadcast(top_markets), "market", "left_semi"
    ).withColumnsRenamed({"market": "hedge_market", "price_change": "hedge_change"})
    fit = linear_fit("hedge_change", "price_change")
    # The hedge side is safe to broadcast: it has at most ``num_hedges`` rows per calendar day.
    return (
        price_changes.join(F.broadcast(hedge_changes), "settlement_date")
        .filter(F.col("market") != F.col("hedge_market"))
        .groupBy("market", "hedge_market")
        .agg(
            fit.points.alias("day_count"),
            fit.correlation.alias("correlation"),
            fit.slope.alias("hedge_ratio"),
        )
        .filter(F.col("day_count") >= min_points)
    )


def forecast_mean_reversion(
    series: DataFrame, cutoff: date, min_points: int = MIN_POINTS
) -> DataFrame:
    """Forecast each price from ``cutoff`` on with an AR(1) model fitted to prices before that date.

    ``persistence`` is the AR(1) coefficient: near 1, shocks persist; near 0, they decay immediately.
    """
    is_before_cutoff = F.col("settlement_date") < cutoff
    previous_price = F.col("previous_price")
    fit = linear_fit(
        F.when(is_before_cutoff, previous_price), "price", Window.partitionBy("market")
    )
    return (
        series.withColumn("previous_price", F.lag("price").over(series_window()))
        .select(*SERIES_KEY, "previous_price", "price")
        .withColumns(
            {
                "persistence": F.when(fit.points >= min_points, fit.slope),
                "forecast": fit.intercept + fit.slope * previous_price,
            }
        )
        .filter(~is_before_cutoff & F.col("persistence").isNotNull())
    )
