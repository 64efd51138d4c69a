"""Price queries over a data snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barrelbook.calendars.queries import holidays, roll_calendar
from barrelbook.prices import benchmarks, curves, implied, series, spot, spreads, traded
from barrelbook.sources.snapshot import DEFAULT_AS_OF, read_table


def monthly_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements for single-month instruments, the input to the spot table."""
    return spot.filter_monthly_settlements(read_table(spark, data_dir, "settlements"))


def base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base price per date and instrument, to which differentials are added."""
    return implied.select_base_prices(read_table(spark, data_dir, "settlements"))


def prompt_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of the spot table without writing them."""
    settlements = read_table(spark, data_dir, "settlements")
    return spot.build_spot_prices(settlements, roll_calendar(spark, data_dir))


def prompt_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published prompt differentials for all grades and spreads, even with no base price."""
    return implied.select_differentials(prompt_settlements(spark, data_dir))


def prompt_outright_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of the implied price view without registering it."""
    settlements = read_table(spark, data_dir, "settlements")
    return implied.implied_prices(prompt_settlements(spark, data_dir), settlements)


def settlements_with_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settlement with its date's prompt month and its offset from it in months."""
    settlements = read_table(spark, data_dir, "settlements")
    return spot.with_prompt_month(settlements, roll_calendar(spark, data_dir))


def prices_with_latest_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per implied price, joined to the latest WTI and Brent quotes."""
    quotes = read_table(spark, data_dir, "benchmark_prices")
    return benchmarks.join_latest_benchmarks(
        prompt_outright_prices(spark, data_dir), quotes
    )


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise differentials, outright prices and both benchmarks by grade and delivery month."""
    quotes = read_table(spark, data_dir, "benchmark_prices")
    return benchmarks.summarise_monthly_prices(
        prompt_outright_prices(spark, data_dir), quotes
    )


def spot_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prompt price per market and date, with daily changes excluding contract rolls."""
    return series.build_daily_series(prompt_settlements(spark, data_dir))


def back_adjusted_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prompt series back-adjusted to remove contract roll gaps."""
    settlements = read_table(spark, data_dir, "settlements")
    return series.back_adjust_prices(spot_daily_series(spark, data_dir), settlements)


def spot_rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling mean, range and volatility of each prompt series."""
    return series.compute_rolling_statistics(spot_daily_series(spark, data_dir))


def spot_business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prompt price per market and business day, forward-filling any gaps."""
    return series.forward_fill_business_days(
        spot_daily_series(spark, data_dir), holidays(spark, data_dir)
    )


def spot_weighted_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prompt series' EWMA volatility and each change relative to prior volatility."""
    return series.compute_ewma_volatility(spot_daily_series(spark, data_dir))


def forward_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's daily forward curve for the prompt month and the next five months."""
    settlements = read_table(spark, data_dir, "settlements")
    return curves.forward_curves(settlements, roll_calendar(spark, data_dir))


def strip_vs_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarter, half-year and year settlements with the months they cover."""
    return curves.compare_strips_to_months(read_table(spark, data_dir, "settlements"))


def spread_vs_leg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quoted spread with the difference between its two legs."""
    return spreads.compare_spreads_to_legs(read_table(spark, data_dir, "settlements"))


def spread_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grades that are connected by traded or quoted spreads."""
    quoted_markets = read_table(spark, data_dir, "settlements").select("market")
    traded_markets = read_table(spark, data_dir, "trades").select("market")
    return spreads.group_linked_markets(quoted_markets.union(traded_markets))


def spread_chain_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive differentials for grades with no settlement from chains of quoted spreads."""
    return spreads.derive_chain_prices(read_table(spark, data_dir, "settlements"))


def contract_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC prices and volume in barrels for each contract."""
    return traded.build_daily_bars(read_table(spark, data_dir, "trades"))


def bid_window_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's running volume-weighted index over its bid window."""
    trades = read_table(spark, data_dir, "trades")
    return traded.compute_bid_window_index(trades, roll_calendar(spark, data_dir))


def trade_outright_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each traded differential to an outright price using the latest base settlement."""
    trades = read_table(spark, data_dir, "trades")
    return traded.compute_outright_prices(
        trades, read_table(spark, data_dir, "settlements")
    )


def trade_mark_to_market(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Mark each trade to market at its contract's latest settlement."""
    trades = read_table(spark, data_dir, "trades")
    return traded.mark_to_market(
        trades, read_table(spark, data_dir, "settlements"), as_of
    )
