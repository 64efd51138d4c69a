"""Trade price aggregations and trade valuation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.calendars.prompt import attach_prompt
from barrelbook.functions.instruments import is_monthly
from barrelbook.functions.markets import is_grade
from barrelbook.functions.prices import outright_price, round_price
from barrelbook.functions.quantities import barrels, barrels_per_day, has_valid_quantity
from barrelbook.operators.joins import join_as_of, join_lookup
from barrelbook.operators.keys import all_not_null
from barrelbook.prices.implied import select_base_prices
from barrelbook.schemas import CONTRACT


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a valid quantity, contract, price and timestamp, and add ``trade_date``."""
    is_valid = has_valid_quantity() & all_not_null(*CONTRACT, "price", "trade_ts")
    return trades.filter(is_valid).withColumn("trade_date", F.to_date("trade_ts"))


def build_daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into daily OHLC prices and volume in barrels for each contract."""
    sort_key = F.struct("trade_ts", "ref_id")
    return (
        filter_priced_trades(trades)
        .groupBy("trade_date", *CONTRACT)
        .agg(
            F.min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", sort_key).alias("close_price"),
            F.count("*").alias("trade_count"),
            F.sum(barrels()).alias("barrels"),
        )
    )


def compute_bid_window_index(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each market's running volume-weighted price for prompt trades in the bid window."""
    in_bid_window = (F.col("start_date") == F.col("delivery_month")) & F.col(
        "trade_date"
    ).between(F.col("first_trade_date"), F.col("last_trade_date"))
    daily_totals = (
        attach_prompt(
            filter_priced_trades(trades).filter(is_monthly()), calendar, "trade_date"
        )
        .filter(in_bid_window)
        .groupBy("market", "delivery_month", F.col("trade_date").alias("as_of_date"))
        .agg(
            F.count("*").alias("trades"),
            F.sum(barrels_per_day()).alias("rate"),
            F.sum(barrels_per_day() * F.col("price")).alias("value"),
        )
    )
    running_window = Window.partitionBy("market", "delivery_month").orderBy(
        "as_of_date"
    )
    return daily_totals.select(
        "market",
        "delivery_month",
        "as_of_date",
        F.sum("trades").over(running_window).alias("trade_count"),
        F.sum("rate").over(running_window).alias("bbl_per_day"),
        (
            F.sum("value").over(running_window) / F.sum("rate").over(running_window)
        ).alias("avg_price"),
    )


def compute_outright_prices(trades: DataFrame, settlements: DataFrame) -> DataFrame:
    """Add each traded grade differential to its instrument's base price as of the trade date."""
    grade_trades = trades.filter(is_grade()).select(
        "ref_id", *CONTRACT, "price", F.to_date("trade_ts").alias("trade_date")
    )
    base = (
        select_base_prices(settlements)
        .dropna()
        .withColumnRenamed("settlement_date", "base_date")
    )
    return join_as_of(
        grade_trades, base, ["instrument"], "trade_date", "base_date"
    ).select(
        "ref_id",
        "market",
        round_price("price").alias("differential"),
        "base_date",
        "wti_cma",
        outright_price("wti_cma", "price").alias("outright_price"),
    )


def mark_to_market(trades: DataFrame, settlements: DataFrame, as_of: date) -> DataFrame:
    """Compute the buyer's dollar P&L at each contract's latest settlement up to ``as_of``."""
    marks = (
        settlements.filter(F.col("settlement_value").isNotNull())
        .filter(F.col("settlement_date") <= as_of)
        .groupBy(*CONTRACT)
        .agg(
            F.max("settlement_date").alias("mark_date"),
            F.max_by("settlement_value", "settlement_date").alias("mark_value"),
        )
    )
    positions = trades.filter(
        has_valid_quantity() & all_not_null(*CONTRACT, "price")
    ).select("ref_id", *CONTRACT, barrels().alias("barrels"), "price")
    gain = (F.col("mark_value") - F.col("price")) * F.col("barrels")
    return (
        join_lookup(positions, marks, CONTRACT)
        .drop(*CONTRACT)
        .withColumn("buyer_gain", gain)
    )
