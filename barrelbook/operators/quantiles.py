"""Exact quantiles of decimal prices, without collecting a whole group in one task.

Rows are aggregated by distinct price, then binned into one-cent bands. The cumulative weight of
the bands identifies which band contains a quantile, and only the prices in that band are ranked.
The work per group therefore depends on the price grid rather than the row count.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.storage.scratch import materialize

_BANDS_PER_DOLLAR = 100


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    price_col: str,
    weight: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``total_weight`` and one quantile column per entry of ``probabilities``.

    Each quantile is the lowest price at which the cumulative weight reaches that fraction of the
    total. Keys and prices must not be null, and weights and probabilities must be positive.
    """
    candidates_df = _select_candidate_prices(
        df, keys, price_col, weight, list(probabilities.values())
    )
    quantiles = (
        F.max(
            F.when(F.col("_below") < probability * F.col("_total"), F.col(price_col))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return candidates_df.groupBy(*keys).agg(
        F.max("_total").alias("total_weight"), *quantiles
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], price_col: str, output_col: str
) -> DataFrame:
    """Return each group's decimal median, averaging the two middle values for an even count."""
    candidates_df = _select_candidate_prices(df, keys, price_col, F.lit(1), [0.5])
    lower = F.max(F.when(2 * F.col("_below") < F.col("_total"), F.col(price_col)))
    upper = F.max(F.when(2 * F.col("_below") <= F.col("_total"), F.col(price_col)))
    return candidates_df.groupBy(*keys).agg(
        ((lower + upper) * Decimal("0.5")).alias(output_col)
    )


def _select_candidate_prices(
    df: DataFrame,
    keys: Sequence[str],
    price_col: str,
    weight: Column,
    probabilities: Sequence[float],
) -> DataFrame:
    """Return the prices in bands that contain a quantile, with ``_below`` and ``_total`` weights."""
    price_levels_df = materialize(
        df.groupBy(*keys, price_col)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_band", F.floor(F.col(price_col) * _BANDS_PER_DOLLAR))
    )
    group_window = Window.partitionBy(*keys)
    bands_df = (
        price_levels_df.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            "_band",
            _preceding_weight(keys, "_band").alias("_below_band"),
            F.sum("_weight").over(group_window.orderBy("_band")).alias("_through_band"),
        )
        .withColumn("_total", F.max("_through_band").over(group_window))
    )
    contains_quantile = (
        (probability * F.col("_total")).between(
            F.col("_below_band"), F.col("_through_band")
        )
        for probability in probabilities
    )
    candidates_df = price_levels_df.join(
        bands_df.filter(reduce(or_, contains_quantile)), [*keys, "_band"]
    )
    return candidates_df.withColumn(
        "_below", F.col("_below_band") + _preceding_weight([*keys, "_band"], price_col)
    )


def _preceding_weight(keys: Sequence[str], order_col: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_weight").over(preceding_window), F.lit(0))
