"""Compare field production with exchange volumes and prices."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.exposure.traded import discount_exposure
from barrelbook.functions.markets import PHYSICAL, is_differential, is_grade
from barrelbook.functions.prices import STEEP_DISCOUNT
from barrelbook.functions.quantities import has_valid_quantity
from barrelbook.functions.statistics import mean
from barrelbook.operators.keys import all_not_null, first_row_per_key, nulls_last
from barrelbook.volumes.monthly import monthly_volume_total

_GRADE_MONTH_KEYS = ["delivery_month", "market"]


def get_latest_reports(production: DataFrame) -> DataFrame:
    """Return the latest valid report per field and month, breaking ties by highest production."""
    rate = F.col("bbl_per_day")
    # Spark orders NaN above infinity, so one comparison excludes both.
    is_valid = all_not_null("field_id", "delivery_month") & (F.abs(rate) < float("inf"))
    latest_first = [
        nulls_last(-F.unix_date("reported_on")),
        -rate,
        nulls_last("market"),
    ]
    return first_row_per_key(
        production.filter(is_valid), ["field_id", "delivery_month"], latest_first
    )


def grade_production(production: DataFrame) -> DataFrame:
    """Sum the barrels per day ``produced`` by delivery month and differential market."""
    grade_reports = get_latest_reports(production).filter(is_differential())
    return grade_reports.groupBy(_GRADE_MONTH_KEYS).agg(
        F.sum("bbl_per_day").alias("produced")
    )


def off_exchange_volume(production: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute monthly production minus exchange volume. Resales can make the result negative."""
    monthly_production = (
        get_latest_reports(production)
        .groupBy("delivery_month")
        .agg(F.sum("bbl_per_day").alias("produced"))
    )
    traded = F.coalesce("volume", F.lit(0.0))
    return monthly_production.join(
        monthly_volume_total(trades), "delivery_month", "left"
    ).select(
        "delivery_month",
        "produced",
        traded.alias("traded"),
        (F.col("produced") - traded).alias("off_exchange"),
    )


def production_exposure(
    production: DataFrame, spot_series: DataFrame, threshold: Decimal = STEEP_DISCOUNT
) -> DataFrame:
    """Compute the volume and dollar exposure of each grade's production at its prompt differential.

    Assumes production is sold evenly over the days on which its delivery month was prompt.
    """
    price_stats = spot_series.groupBy(_GRADE_MONTH_KEYS).agg(
        F.count("*").alias("price_days"),
        mean("price").alias("avg_differential"),
        (F.count_if(F.col("price") <= threshold) / F.count("*")).alias("steep_share"),
    )
    monthly_barrels = F.col("produced") * F.dayofmonth(F.last_day("delivery_month"))
    return (
        grade_production(production)
        .join(price_stats, _GRADE_MONTH_KEYS, "left")
        .select(
            *_GRADE_MONTH_KEYS,
            "produced",
            F.coalesce("price_days", F.lit(0)).alias("price_days"),
            "avg_differential",
            (F.col("produced") * F.col("steep_share")).alias("exposed"),
            (monthly_barrels * F.col("avg_differential")).alias("dollar_impact"),
        )
    )


def estimate_distinct_barrels(
    production: DataFrame,
    trades: DataFrame,
    settlements: DataFrame,
    threshold: Decimal = STEEP_DISCOUNT,
) -> DataFrame:
    """Estimate how much of each grade's production was priced on the exchange at least once.

    No counterparty data is needed; if available, :mod:`barrelbook.exposure.parties` gives a direct
    count. Each physical trade is modeled as a random sample of the month's production. With
    ``turnover`` traded barrels per produced barrel, the probability that a barrel is never traded
    on the exchange is ``exp(-turnover)``. ``exchange_priced_at_most`` is the upper bound, reached
    if nothing is resold until all production has been sold once. ``exposed`` is the portion of
    ``exchange_priced`` at a steep discount, based on the priced trades; it is null if barrels were
    traded but none had a settlement. All quantities are in barrels per day.
    """
    physical_trades = trades.filter(
        has_valid_quantity() & is_grade() & (F.col("trade_type") == PHYSICAL)
    )
    production_by_grade = grade_production(production).filter(F.col("produced") > 0)
    produced = F.col("produced")
    traded = F.coalesce("total_bbl_per_day", F.lit(0.0))
    exchange_priced = -produced * F.expm1(-traded / produced)
    steep_share = F.try_divide(
        "exposed_bbl_per_day", traded - F.col("unpriced_bbl_per_day")
    )
    steep_share = (
        F.when(traded == 0, 0.0).when(steep_share > 1, 1.0).otherwise(steep_share)
    )
    exposure = discount_exposure(physical_trades, settlements, threshold)
    return production_by_grade.join(exposure, _GRADE_MONTH_KEYS, "left").select(
        *_GRADE_MONTH_KEYS,
        produced,
        traded.alias("traded"),
        (traded / produced).alias("turnover"),
        exchange_priced.alias("exchange_priced"),
        F.least(produced, traded).alias("exchange_priced_at_most"),
        (produced - exchange_priced).alias("sold_directly"),
        (exchange_priced * steep_share).alias("exposed"),
    )
