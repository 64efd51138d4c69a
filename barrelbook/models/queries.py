"""Queries that fit models to a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelbook.models import (
    curve_factors,
    curve_fit,
    discount_index,
    fair_price,
    regimes,
    relationships,
    segments,
    trade_type,
    volume_forecast,
)
from barrelbook.prices.queries import (
    forward_curves,
    prompt_outright_prices,
    spot_daily_series,
)
from barrelbook.sources.snapshot import read_table
from barrelbook.volumes.flows import sum_volume_by_trade_date

# Default train/score split: models train on data before this date and score data from it onwards.
DEFAULT_CUTOFF = date(2024, 2, 1)


def monthly_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth monthly curve to each day's monthly, quarterly, half-year and annual prices."""
    return curve_fit.fit_monthly_curves(read_table(spark, data_dir, "settlements"))


def common_discount_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily index across all grades, adjusted for changes in which grades are quoted."""
    return discount_index.common_discount_index(spot_daily_series(spark, data_dir))


def forward_curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the differential curves."""
    return curve_factors.curve_factors(forward_curves(spark, data_dir))


def differential_base_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each grade's differential to the base price."""
    return relationships.compute_base_sensitivity(
        prompt_outright_prices(spark, data_dir)
    )


def hedge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily price changes of the ten most traded markets with every other market."""
    trades = read_table(spark, data_dir, "trades")
    return relationships.compute_hedge_correlations(
        spot_daily_series(spark, data_dir), trades
    )


def spot_mean_reversion_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate each prompt price's mean reversion and produce one-step-ahead forecasts."""
    return relationships.forecast_mean_reversion(
        spot_daily_series(spark, data_dir), cutoff
    )


def grade_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grades by the mean, standard deviation and quote count of their differential."""
    return segments.cluster_grades(spot_daily_series(spark, data_dir))


def trade_type_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each new or unlabelled trade is financial, not physical."""
    return trade_type.classify_trades(read_table(spark, data_dir, "trades"), cutoff)


def physical_volume_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate physical barrels per day by month and market, including unlabelled trades."""
    return trade_type.estimate_physical_volume(
        read_table(spark, data_dir, "trades"), cutoff
    )


def trade_fair_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict a price for each new trade, for imputing missing prices and detecting outliers."""
    trades = read_table(spark, data_dir, "trades")
    return fair_price.estimate_fair_prices(
        trades, read_table(spark, data_dir, "settlements"), cutoff
    )


def delivery_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast each delivery month's final volume as of the 7th of the preceding month."""
    daily_volumes = sum_volume_by_trade_date(read_table(spark, data_dir, "trades"))
    return volume_forecast.forecast_volumes(daily_volumes, cutoff)


def discount_regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each grade's calm and stressed regimes from its differentials and volumes."""
    trades = read_table(spark, data_dir, "trades")
    return regimes.detect_discount_regimes(spot_daily_series(spark, data_dir), trades)
