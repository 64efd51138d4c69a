"""Estimate each trade's fair price using only data from earlier days."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null
from barrelbook.schemas import CONTRACT
from barrelbook.storage.scratch import materialize

_CONTRACT_DAY_KEYS = [*CONTRACT, "day"]
_REFERENCE_PRICES = ("settled", "contract_traded", "market_traded")
# In dollars. A larger gap between two prices of one contract is treated as a data entry error.
_MAX_PLAUSIBLE_GAP = 5.0
# Half-life of the exponential decay applied to a reference price's weight.
_HALF_LIFE_DAYS = 14


def estimate_fair_prices(
    trades: DataFrame, settlements: DataFrame, cutoff: date
) -> DataFrame:
    """Predict an ``expected_price`` for each trade from ``cutoff`` on, training on earlier days.

    The model uses three lagged reference prices: the contract's last settlement, and the median
    price on the last traded day of the contract and of its market. Their median is the anchor,
    which is robust to a single mistyped price. Weights on each reference price's deviation from the
    anchor are fitted by least squares. The prediction for an unseen market is zero. Everything is
    computed per contract and day rather than per trade.
    """
    dated_trades = trades.filter(all_not_null("market", "trade_ts")).select(
        "ref_id",
        "market",
        F.coalesce("instrument", F.lit("")).alias("instrument"),
        F.to_date("trade_ts").alias("day"),
        "price",
    )
    features = materialize(
        _with_decayed_deviations(_with_reference_prices(dated_trades, settlements))
    )
    weights = _fit_weights(features.filter(F.col("day") < cutoff))
    expected_price = F.col("anchor") + sum(
        F.col(name) * w for name, w in zip(_REFERENCE_PRICES, weights)
    )
    in_scoring_period = F.col("day") >= cutoff
    forecasts = features.filter(in_scoring_period).select(
        *_CONTRACT_DAY_KEYS, expected_price.alias("expected_price")
    )
    scored = join_lookup(
        dated_trades.filter(in_scoring_period), forecasts, _CONTRACT_DAY_KEYS, "inner"
    )
    return scored.select("ref_id", "market", "price", "expected_price")


def _with_reference_prices(
    dated_trades: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return the median price and lagged reference prices for each traded contract and day.

    Each reference price is a (day, price) struct from an earlier day.
    """

    def get_previous_quote(price_col: str, *partition_cols: str) -> Column:
        quote = F.when(
            F.col(price_col).isNotNull(),
            F.struct("day", F.col(price_col).alias("price")),
        )
        window = Window.partitionBy(*partition_cols).orderBy("day")
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(quote, ignorenulls=True).over(preceding_rows)

    median = F.percentile_approx(F.col("price").cast("double"), 0.5).alias("median")
    market_prices = (
        dated_trades.groupBy("market", "day")
        .agg(median)
        .select(
            "market",
            "day",
            get_previous_quote("median", "market").alias("market_traded"),
        )
    )
    settlement_prices = settlements.select(
        *CONTRACT,
        F.col("settlement_date").alias("day"),
        F.col("settlement_value").cast("double")
    )
    return (
        dated_trades.groupBy(_CONTRACT_DAY_KEYS)
        .agg(median, F.count("price").alias("trades"))
        .join(settlement_prices, _CONTRACT_DAY_KEYS, "full")
        .withColumns(
            {
                "settled": get_previous_quote("settlement_value", *CONTRACT),
                "contract_traded": get_previous_quote("median", *CONTRACT),
            }
        )
        .filter(F.col("trades").isNotNull())
        .join(market_prices, ["market", "day"])
    )


def _with_decayed_deviations(contract_days: DataFrame) -> DataFrame:
    """Replace each reference price with its time-decayed deviation from the ``anchor``."""
    prices = [F.col(name)["price"] for name in _REFERENCE_PRICES]
    fallback_price = F.coalesce(*reversed(prices), F.lit(0.0))
    anchor = F.sort_array(
        F.array(*(F.coalesce(price, fallback_price) for price in prices))
    )[1]

    def compute_decayed_deviation(reference: Column) -> Column:
        deviation = reference["price"] - F.col("anchor")
        decay = F.pow(0.5, F.datediff("day", reference["day"]) / _HALF_LIFE_DAYS)
        return F.when(
            F.abs(deviation) <= _MAX_PLAUSIBLE_GAP, deviation * decay
        ).otherwise(0.0)

    with_anchor = contract_days.withColumn("anchor", anchor)
    return with_anchor.withColumns(
        {name: compute_decayed_deviation(F.col(name)) for name in _REFERENCE_PRICES}
    )


def _fit_weights(train_df: DataFrame) -> list[float]:
    residual = F.col("median") - F.col("anchor")
    cross_products = (
        F.coalesce(F.sum(F.col("trades") * F.col(name) * other), F.lit(0.0))
        for name in _REFERENCE_PRICES
        for other in (*map(F.col, _REFERENCE_PRICES), residual)
    )
    sums = (
        train_df.filter(F.abs(residual) <= _MAX_PLAUSIBLE_GAP)
        .agg(*cross_products)
        .first()
    )
    normal_equations = np.reshape(list(sums), (len(_REFERENCE_PRICES), -1))
    # A ridge penalty equivalent to one trade keeps the weights small when training data is sparse.
    return np.linalg.solve(
        normal_equations[:, :-1] + np.eye(len(_REFERENCE_PRICES)),
        normal_equations[:, -1],
    ).tolist()
