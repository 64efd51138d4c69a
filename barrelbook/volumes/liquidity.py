"""Market liquidity metrics: traded volume, trade frequency and trade size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import month_number, month_start
from barrelbook.functions.quantities import barrels, exact_barrels, has_valid_quantity
from barrelbook.operators.keys import all_not_null
from barrelbook.operators.ordering import with_row_number
from barrelbook.schemas import CONTRACT
from barrelbook.storage.scratch import materialize

_SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a size quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_liquidity_by_tenor(trades: DataFrame) -> DataFrame:
    """Sum each market's barrels by the number of months between trade and first delivery."""
    months_ahead = month_number("start_date") - month_number("trade_ts")
    market_total = F.sum("barrels").over(Window.partitionBy("market"))
    return (
        trades.filter(has_valid_quantity() & all_not_null("market", "trade_ts"))
        .groupBy("market", months_ahead.alias("months_ahead"))
        .agg(F.count("*").alias("trade_count"), F.sum(barrels()).alias("barrels"))
        .withColumn("market_share", F.col("barrels") / market_total)
    )


def rank_top_markets(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` markets by barrels, with their share and prior-month rank."""
    monthly_volumes = materialize(
        trades.filter(has_valid_quantity() & all_not_null("market", "trade_ts"))
        .groupBy(month_number("trade_ts").alias("month"), "market")
        .agg(F.sum(exact_barrels()).alias("barrels"))
        .withColumn("largest_first", -F.col("barrels"))
    )
    ranked_markets = with_row_number(
        monthly_volumes, ["month"], ["largest_first", "market"], "rank"
    )
    previous_ranks = ranked_markets.select(
        (F.col("month") + 1).alias("month"),
        "market",
        F.col("rank").alias("previous_rank"),
    )
    totals = monthly_volumes.groupBy("month").agg(
        F.sum("barrels").cast("double").alias("month_barrels")
    )
    return (
        ranked_markets.filter(F.col("rank") <= top_n)
        .join(totals, "month")
        .join(previous_ranks, ["month", "market"], "left")
        .select(
            month_start("month").alias("trade_month"),
            F.col("rank").cast("int").alias("market_rank"),
            "market",
            F.col("barrels").cast("double"),
            (F.col("barrels") / F.col("month_barrels")).alias("month_share"),
            F.col("previous_rank").cast("int"),
        )
    )


def estimate_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate each market's trade size quantiles in barrels using mergeable sketches."""
    quantiles = F.percentile_approx(
        barrels(), list(_SIZE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        trades.filter(has_valid_quantity() & all_not_null("market"))
        .groupBy("market")
        .agg(
            F.count("*").alias("trade_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_SIZE_QUANTILES)
            ),
        )
    )


def estimate_active_contracts(trades: DataFrame, window_days: int = 90) -> DataFrame:
    """Estimate the distinct contracts traded per day and over the trailing ``window_days`` days.

    The scan is reduced to one fixed-size HyperLogLog sketch per day, and the trailing count comes
    from their union. Dates are partitioned into blocks, each including the previous block as a
    lookback, so that the windows are computed in parallel.
    """
    sketches = (
        trades.filter(all_not_null(*CONTRACT, "trade_ts"))
        .groupBy(F.to_date("trade_ts").alias("trade_date"))
        .agg(
            F.count("*").alias("trade_count"),
            F.hll_sketch_agg(F.xxhash64(*CONTRACT), _SKETCH_BITS).alias("sketch"),
        )
    )
    epoch_day = F.unix_date("trade_date")
    block_id = F.floor(epoch_day / window_days)
    trailing_window = (
        Window.partitionBy("block")
        .orderBy(epoch_day)
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    return (
        sketches.withColumn("block", F.explode(F.array(block_id, block_id + 1)))
        .withColumn("trailing", F.hll_union_agg("sketch").over(trailing_window))
        .filter(F.col("block") == block_id)
        .select(
            "trade_date",
            "trade_count",
            F.hll_sketch_estimate("sketch").alias("contracts_day"),
            F.hll_sketch_estimate("trailing").alias(f"contracts_{window_days}_days"),
        )
    )


def find_heavily_traded_contracts(
    trades: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the contracts that account for at least ``min_share`` of all trades.

    The counts are exact: there are far fewer contracts than trades, and counts are partially
    aggregated before the shuffle.
    """
    valid_trades = trades.filter(all_not_null(*CONTRACT))
    counts = valid_trades.groupBy(*CONTRACT).agg(F.count("*").alias("estimated_trades"))
    total_trade_count = counts.agg(F.sum("estimated_trades")).scalar()
    return counts.filter(F.col("estimated_trades") / total_trade_count >= min_share)
