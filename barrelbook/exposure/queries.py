"""Named discount exposure queries over a snapshot."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from barrelbook.exposure import parties, production, traded
from barrelbook.functions.prices import STEEP_DISCOUNT
from barrelbook.prices.queries import spot_daily_series
from barrelbook.sources.snapshot import read_table


def discount_exposure(
    spark: SparkSession, data_dir: str, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Compute the traded barrels per day exposed to steep discounts, by month and market."""
    return traded.discount_exposure(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "settlements"),
        threshold,
    )


def traded_discount_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dollar value of discounts and premiums at traded prices, by month and grade."""
    return traded.discount_dollars(read_table(spark, data_dir, "trades"))


def barrel_weighted_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted 10th, 50th and 90th percentile differentials for each month."""
    return traded.discount_quantiles(read_table(spark, data_dir, "trades"))


def steep_discount_episodes(
    spark: SparkSession, data_dir: str, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Find the periods when a grade stayed at a steep discount, with the volume traded in each."""
    trades = read_table(spark, data_dir, "trades")
    return traded.discount_episodes(
        spot_daily_series(spark, data_dir), trades, threshold
    )


def off_exchange_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate off-exchange volume as production minus exchange volume."""
    return production.off_exchange_volume(
        read_table(spark, data_dir, "production"), read_table(spark, data_dir, "trades")
    )


def production_discount_exposure(
    spark: SparkSession, data_dir: str, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Compute barrel and dollar exposure of monthly production at each grade's prompt differential."""
    production_reports = read_table(spark, data_dir, "production")
    return production.production_exposure(
        production_reports, spot_daily_series(spark, data_dir), threshold
    )


def distinct_barrels_exposed(
    spark: SparkSession, data_dir: str, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Split production into exchange-priced and directly sold, counting resold barrels once."""
    return production.estimate_distinct_barrels(
        read_table(spark, data_dir, "production"),
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "settlements"),
        threshold,
    )


def company_net_positions(
    spark: SparkSession, data_dir: str, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Compute each company's physical sales, purchases and net position, by grade and month."""
    return parties.net_positions(_physical_flows(spark, data_dir, threshold))


def traced_barrels_exposed(
    spark: SparkSession, data_dir: str, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Compute traded volume net of resales, and the portion sold at a steep discount."""
    flows = _physical_flows(spark, data_dir, threshold)
    return parties.trace_resales(flows, read_table(spark, data_dir, "production"))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-side and buy-side market concentration, by grade and month."""
    return parties.concentration(company_net_positions(spark, data_dir))


def bilateral_bookouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsetting volumes between pairs of companies that need no physical delivery."""
    return parties.bookouts(_physical_flows(spark, data_dir, STEEP_DISCOUNT))


def _physical_flows(
    spark: SparkSession, data_dir: str, threshold: Decimal
) -> DataFrame:
    trades, trade_parties = (
        read_table(spark, data_dir, name) for name in ("trades", "trade_parties")
    )
    return parties.physical_flows(trades, trade_parties, threshold)
