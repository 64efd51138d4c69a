"""Counterparty analysis: net positions and traded volume net of resales.

A company that buys and sells the same grade for the same month is reselling. Any volume it sells
in excess of its purchases must originate outside the exchange. Summing net sales over all net
sellers therefore gives the volume traded at least once, regardless of lot sizes, sales that precede
purchases, or circular trades. Quantities are in barrels per day.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.exposure.production import grade_production
from barrelbook.functions.markets import PHYSICAL, is_grade
from barrelbook.functions.prices import STEEP_DISCOUNT
from barrelbook.functions.quantities import (
    barrels_per_day,
    delivery_months,
    has_valid_quantity,
)
from barrelbook.functions.statistics import sum_where
from barrelbook.operators.keys import all_not_null
from barrelbook.storage.scratch import materialize
from barrelbook.volumes.monthly import allocate_to_months

_GRADE_MONTH_KEYS = ["delivery_month", "market"]


def physical_flows(
    trades: DataFrame, parties: DataFrame, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Aggregate physical trade ``volume`` by seller, buyer, grade and month.

    ``steep`` is the volume traded at or below ``threshold``. Unknown parties are null.
    """
    sales = trades.filter(
        has_valid_quantity() & is_grade() & (F.col("trade_type") == PHYSICAL)
    ).select(
        "ref_id",
        "market",
        barrels_per_day().alias("rate"),
        (F.col("price") <= threshold).alias("is_steep"),
        *delivery_months(),
    )
    return materialize(
        allocate_to_months(sales.join(parties, "ref_id", "left"))
        .groupBy(*_GRADE_MONTH_KEYS, "seller_id", "buyer_id")
        .agg(
            F.sum("rate").alias("volume"),
            sum_where(F.col("is_steep"), "rate").alias("steep"),
        )
    )


def net_positions(flows: DataFrame) -> DataFrame:
    """Compute each company's ``sold``, ``bought`` and ``net_sold`` volume per grade and month.

    Self-trades and flows with an unknown party are excluded.
    """
    zero = F.lit(0.0)
    valid_flows = flows.filter(F.col("seller_id") != F.col("buyer_id"))
    sales = valid_flows.select(*_GRADE_MONTH_KEYS, "seller_id", "volume", "steep", zero)
    purchases = valid_flows.select(*_GRADE_MONTH_KEYS, "buyer_id", zero, zero, "volume")
    volume_cols = ["sold", "sold_steeply", "bought"]
    return (
        sales.union(purchases)
        .toDF(*_GRADE_MONTH_KEYS, "company_id", *volume_cols)
        .groupBy(*_GRADE_MONTH_KEYS, "company_id")
        .agg(*(F.sum(name).alias(name) for name in volume_cols))
        .withColumn("net_sold", F.col("sold") - F.col("bought"))
    )


def concentration(positions: DataFrame) -> DataFrame:
    """Compute market concentration per grade, month and ``side``.

    ``concentration`` is the Herfindahl-Hirschman index (HHI), the sum of squared company shares.
    It is 1 when a single company accounts for all volume.
    """
    side_volumes = positions.withColumnsRenamed(
        {"sold": "sell", "bought": "buy"}
    ).unpivot(_GRADE_MONTH_KEYS, ["sell", "buy"], "side", "volume")
    volume = F.col("volume")
    return (
        side_volumes.filter(volume > 0)
        .groupBy(*_GRADE_MONTH_KEYS, "side")
        .agg(
            F.count("*").alias("companies"),
            F.sum(volume).alias("volume"),
            (F.max(volume) / F.sum(volume)).alias("largest_share"),
            (F.sum(volume**2) / F.sum(volume) ** 2).alias("concentration"),
        )
    )


def bookouts(flows: DataFrame) -> DataFrame:
    """Find pairs of companies with offsetting flows for the same grade and month.

    The smaller of the two volumes can be ``booked_out``: cash-settled without physical delivery.
    ``company_id`` is the lower of the two IDs; ``sold`` and ``bought`` are from its perspective.
    """
    seller = F.col("seller_id")
    buyer = F.col("buyer_id")
    return (
        flows.filter(seller != buyer)
        .groupBy(
            *_GRADE_MONTH_KEYS,
            F.least(seller, buyer).alias("company_id"),
            F.greatest(seller, buyer).alias("counterparty_id"),
        )
        .agg(
            sum_where(seller < buyer, "volume").alias("sold"),
            sum_where(seller > buyer, "volume").alias("bought"),
        )
        .withColumn("booked_out", F.least("sold", "bought"))
        .filter(F.col("booked_out") > 0)
    )


def trace_resales(flows: DataFrame, production: DataFrame) -> DataFrame:
    """Split ``traded`` volume per grade and month into first sales, resales and ``untraced``.

    ``first_sold`` counts each barrel once. ``exposed`` is the portion of it sold at a steep
    discount, based on each net seller's own prices. Trades missing either party are ``untraced``.
    ``exchange_share`` is the ratio of first sales to ``produced``, where production is reported.
    """
    first_sold = F.greatest("net_sold", F.lit(0.0))
    first_sales = (
        net_positions(flows)
        .groupBy(_GRADE_MONTH_KEYS)
        .agg(
            F.sum(first_sold).alias("first_sold"),
            F.sum(first_sold * F.try_divide("sold_steeply", "sold")).alias("exposed"),
        )
    )
    totals = flows.groupBy(_GRADE_MONTH_KEYS).agg(
        F.sum("volume").alias("traded"),
        sum_where(~all_not_null("seller_id", "buyer_id"), F.col("volume")).alias(
            "untraced"
        ),
    )
    return (
        totals.join(first_sales, _GRADE_MONTH_KEYS, "left")
        .fillna(0.0, ["first_sold", "exposed"])
        .join(grade_production(production), _GRADE_MONTH_KEYS, "left")
        .select(
            *_GRADE_MONTH_KEYS,
            "traded",
            "first_sold",
            (F.col("traded") - F.col("untraced") - F.col("first_sold")).alias("resold"),
            "untraced",
            "exposed",
            "produced",
            F.try_divide("first_sold", "produced").alias("exchange_share"),
        )
    )
