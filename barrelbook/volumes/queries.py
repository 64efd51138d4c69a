"""Volume queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from barrelbook.sources.snapshot import read_table
from barrelbook.volumes import flows, liquidity, monthly


def trade_daily_rates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each trade's barrels per day and delivery month range."""
    return monthly.compute_daily_rates(read_table(spark, data_dir, "trades"), strict)


def contract_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traded barrels per day for each contract, as a measure of liquidity."""
    return monthly.compute_contract_volumes(read_table(spark, data_dir, "trades"))


def contract_volumes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each row of the volume report into barrels per day by contract."""
    return monthly.compute_monthly_contract_volumes(
        read_table(spark, data_dir, "trades")
    )


def monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute barrels per day by delivery month, per market and in total, in a single pass."""
    return monthly.monthly_volumes(read_table(spark, data_dir, "trades"))


def volume_report_conventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly volumes as reported, with inclusive day counts, and first-month-only."""
    return monthly.compare_conventions(read_table(spark, data_dir, "trades"))


def route_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up barrels by physical or financial type, carrier and delivery point, with subtotals."""
    return flows.rollup_by_route(read_table(spark, data_dir, "trades"))


def daily_delivery_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical barrels committed per carrier and delivery day."""
    return flows.compute_daily_flows(read_table(spark, data_dir, "trades"))


def delivery_volume_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily running total of traded volume for each delivery month."""
    return flows.compute_cumulative_volume(read_table(spark, data_dir, "trades"))


def volume_net_of_spread_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the all-markets volume from spreads that are double-counted in their first leg."""
    return flows.compute_volume_net_of_spread_legs(
        read_table(spark, data_dir, "trades")
    )


def liquidity_by_tenor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's traded barrels by tenor (time to delivery)."""
    return liquidity.compute_liquidity_by_tenor(read_table(spark, data_dir, "trades"))


def top_markets_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most traded markets per month, with their share of exchange volume."""
    return liquidity.rank_top_markets(read_table(spark, data_dir, "trades"))


def trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trade size quantiles for each market."""
    return liquidity.estimate_size_quantiles(read_table(spark, data_dir, "trades"))


def active_contract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct contracts traded per day and over the trailing 90 days."""
    return liquidity.estimate_active_contracts(read_table(spark, data_dir, "trades"))


def heavily_traded_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that account for at least 0.2% of all trades."""
    return liquidity.find_heavily_traded_contracts(
        read_table(spark, data_dir, "trades")
    )
