"""Outright prices implied by a differential and the base price of the same day and instrument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markets import is_base, is_differential
from barrelbook.functions.prices import outright_price, round_price
from barrelbook.operators.joins import join_lookup
from barrelbook.schemas import SETTLEMENT_KEY

BASE_KEY = ("settlement_date", "instrument")


def select_differentials(prices: DataFrame) -> DataFrame:
    """Return rows for markets quoted against the base, with their published ``differential``."""
    differentials = prices.filter(is_differential()).withColumnRenamed(
        "settlement_value", "differential"
    )
    return differentials.withColumn("differential", round_price("differential"))


def select_base_prices(settlements: DataFrame) -> DataFrame:
    """Return the unrounded base price ``wti_cma`` for each date and instrument."""
    base = settlements.filter(is_base())
    return base.select(*BASE_KEY, F.col("settlement_value").alias("wti_cma"))


def with_implied_price(prices: DataFrame, base: DataFrame) -> DataFrame:
    """Inner join the differentials in ``prices`` to ``base`` and add ``implied_price``.

    All markets share the same daily base price, so the join key is inherently skewed. However,
    ``base`` holds only one market, and ``prices`` is not shuffled as long as ``base`` is small
    enough to broadcast.
    """
    joined = join_lookup(select_differentials(prices), base, BASE_KEY, "inner")
    return joined.withColumn("implied_price", outright_price("wti_cma", "differential"))


def implied_prices(spot: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute the outright prompt-month price of every grade and spread.

    Base prices are read from ``settlements``, so they need not be present in ``spot``.
    """
    return with_implied_price(spot, select_base_prices(settlements)).select(
        *SETTLEMENT_KEY,
        "differential",
        "implied_price",
        "wti_cma",
        "instrument_start_date",
        "instrument_end_date",
        "first_trade_date",
        "last_trade_date",
        "notice_date",
    )
