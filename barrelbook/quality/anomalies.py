"""Anomaly detection for well-formed rows: duplicate trades, price outliers and stale prices."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import interval
from barrelbook.operators.joins import join_lookup
from barrelbook.operators.keys import all_not_null
from barrelbook.operators.ordering import with_previous
from barrelbook.operators.quantiles import exact_median
from barrelbook.operators.series import with_run_number
from barrelbook.schemas import CONTRACT, TRADE_TERMS
from barrelbook.storage.scratch import materialize


def find_duplicate_trades(
    trades: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find trades that repeat an earlier trade's terms within ``max_gap`` under a new ``ref_id``.

    Only consecutive trades with the same terms are paired, so n copies produce n - 1 rows.
    """
    sort_columns = ("trade_ts", "ref_id")
    valid_trades = trades.select(*TRADE_TERMS, *sort_columns).filter(
        all_not_null(*TRADE_TERMS, "trade_ts")
    )
    gap = F.col("trade_ts") - F.col("previous_trade_ts")
    return (
        with_previous(valid_trades, TRADE_TERMS, sort_columns, sort_columns)
        .filter(gap <= interval(max_gap))
        .select(
            "ref_id", "previous_ref_id", "market", gap.cast("long").alias("gap_seconds")
        )
    )


def find_price_outliers(
    trades: DataFrame,
    min_trades: int = 5,
    min_distance: Decimal = Decimal(1),
    mad_multiplier: int = 6,
) -> DataFrame:
    """Find trades whose price is an outlier relative to their contract's daily median.

    An outlier is more than ``min_distance`` dollars and more than ``mad_multiplier`` median
    absolute deviations (MAD) from the median. A day whose price range is within ``min_distance``
    cannot contain one, so medians are computed only for the few remaining days.
    """
    group_key = ["trade_date", *CONTRACT]
    priced = trades.filter(all_not_null(*CONTRACT, "price", "trade_ts")).select(
        "ref_id", F.to_date("trade_ts").alias("trade_date"), *CONTRACT, "price"
    )
    has_wide_range = (F.count("*") >= min_trades) & (
        F.max("price") - F.min("price") > min_distance
    )
    candidate_days = (
        priced.groupBy(group_key).agg(has_wide_range.alias("is_wide")).filter("is_wide")
    )
    candidates = materialize(
        join_lookup(priced, candidate_days, group_key, "left_semi")
    )

    medians = exact_median(candidates, group_key, "price", "median_price")
    distance = F.abs(F.col("price") - F.col("median_price"))
    with_distance = join_lookup(candidates, medians, group_key).withColumn(
        "distance", distance
    )
    median_deviations = exact_median(
        with_distance, group_key, "distance", "median_deviation"
    )
    with_mad = join_lookup(with_distance, median_deviations, group_key)
    threshold = F.greatest(
        F.lit(min_distance), mad_multiplier * F.col("median_deviation")
    )
    return with_mad.filter(F.col("distance") > threshold).select(
        *priced.columns,
        F.col("median_price").cast("double"),
        F.col("median_deviation").cast("double"),
    )


def find_stale_runs(settlements: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of at least ``min_quotes`` consecutive identical settlement values per contract.

    A contract has one settlement per day, so the number of days bounds each window partition.
    """
    priced = settlements.filter(F.col("settlement_value").isNotNull())
    last_quote_date = F.max("last_date").over(Window.partitionBy(*CONTRACT))
    return (
        with_run_number(
            priced, CONTRACT, "settlement_date", ["settlement_value"], "run"
        )
        .groupBy(*CONTRACT, "run")
        .agg(
            F.min("settlement_date").alias("first_date"),
            F.max("settlement_date").alias("last_date"),
            F.count("*").alias("quote_count"),
            F.min("settlement_value").alias("settlement_value"),
        )
        .withColumn("still_open", F.col("last_date") == last_quote_date)
        .filter(F.col("quote_count") >= min_quotes)
        .drop("run")
    )
