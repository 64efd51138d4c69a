"""Reconcile the exchange's published averages with the underlying trades and settlements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions import parsing
from barrelbook.functions.dates import day_bucket, span
from barrelbook.functions.quantities import barrels_per_day
from barrelbook.operators.joins import join_as_of
from barrelbook.operators.keys import all_not_null, last_row_per_key
from barrelbook.prices.traded import filter_priced_trades
from barrelbook.schemas import CONTRACT, SETTLEMENT_KEY


def reconcile_settlements_with_trades(
    settlements: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compare each contract's settlement with its rate-weighted average trade price that day."""
    rate = barrels_per_day()
    trade_averages = (
        filter_priced_trades(trades)
        .groupBy(F.col("trade_date").alias("settlement_date"), *CONTRACT)
        .agg(
            F.count("*").alias("trades"),
            (F.sum(rate * F.col("price")) / F.sum(rate)).alias("traded_average"),
        )
    )
    settled = settlements.select(
        *SETTLEMENT_KEY, "settlement_value", F.lit(True).alias("settled")
    )
    status = (
        F.when(F.col("settled").isNull(), "trades_only")
        .when(F.col("trades").isNull(), "settlement_only")
        .otherwise("both")
    )
    return trade_averages.join(settled, list(SETTLEMENT_KEY), "full").select(
        *SETTLEMENT_KEY,
        F.coalesce("trades", F.lit(0)).alias("trade_count"),
        "traded_average",
        "settlement_value",
        status.alias("status"),
    )


def reconcile_index_with_spot(index_prices: DataFrame, spot: DataFrame) -> DataFrame:
    """Compare each bid window's final index with the mean prompt settlement up to its as-of date.

    Spot prices are pre-aggregated by market and day. The range join is bucketed by day, so each
    window is compared with at most a bucket's worth of days outside its range.
    """
    window_key = ["market", "window_start", "window_end"]
    published = index_prices.select(
        *window_key, "as_of_date", F.col("avg_price").alias("index_price")
    )
    final_index = last_row_per_key(
        published.dropna(), window_key, ["as_of_date", "index_price"]
    )
    last_day = F.least("window_end", "as_of_date")
    buckets = span(day_bucket("window_start"), day_bucket(last_day))

    daily_spot = (
        spot.filter(F.col("settlement_value").isNotNull())
        .groupBy(F.col("market").alias("spot_market"), "settlement_date")
        .agg(F.count("*").alias("rows"), F.sum("settlement_value").alias("total"))
    )
    join_condition = (
        (F.col("market") == F.col("spot_market"))
        & (F.col("bucket") == day_bucket("settlement_date"))
        & F.col("settlement_date").between(F.col("window_start"), last_day)
    )
    return (
        final_index.withColumn("bucket", F.explode_outer(buckets))
        .join(daily_spot, join_condition, "left")
        .groupBy(final_index.columns)
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("spot_rows"),
            (F.sum("total").cast("double") / F.sum("rows")).alias("spot_average"),
        )
    )


def reconcile_index_with_trades(
    index_prices: DataFrame, traded_index: DataFrame
) -> DataFrame:
    """Compare each day's published running index with the index from stored trades as of that day.

    ``traded_index`` is the result of :func:`barrelbook.prices.traded.compute_bid_window_index`. If
    a day's index was restated, the highest price is used. Fewer stored than published trades
    suggest a gap in the exports; equal counts with a price difference suggest a mistyped price.
    """
    window_key = ["market", "delivery_month"]
    published = index_prices.select(
        "market",
        parsing.parse_month_year("bid_window").alias("delivery_month"),
        "as_of_date",
        F.col("trade_count").alias("index_trades"),
        F.col("avg_price").alias("index_price"),
    ).filter(all_not_null(*window_key, "as_of_date", "index_price"))
    daily_index = last_row_per_key(
        published, [*window_key, "as_of_date"], ["index_price", "index_trades"]
    )
    computed_index = traded_index.select(
        *window_key,
        F.col("as_of_date").alias("last_traded_on"),
        F.col("trade_count").alias("stored_trades"),
        F.col("avg_price").alias("traded_price"),
    )
    return (
        join_as_of(
            daily_index, computed_index, window_key, "as_of_date", "last_traded_on"
        )
        .fillna({"stored_trades": 0})
        .withColumn("price_gap", F.col("index_price") - F.col("traded_price"))
    )
