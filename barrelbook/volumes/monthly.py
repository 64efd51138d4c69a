"""Traded barrels per day by delivery month.

Trades are pre-aggregated by delivery period before being exploded into months, so the explode
processes a few rows per market instead of every trade.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.dates import month_start
from barrelbook.functions.quantities import (
    barrels_per_day,
    delivery_days,
    delivery_months,
)
from barrelbook.functions.statistics import sum_where
from barrelbook.operators.keys import all_not_null
from barrelbook.schemas import CONTRACT

# Labels used in the exported report.
ALL_MARKETS = "All Markets"
REPORT_UNITS = "bbls per day"


def filter_reportable_trades(trades: DataFrame) -> DataFrame:
    """Filter to reportable trades: those with an instrument and at least one delivery day."""
    return trades.filter(
        F.col("instrument").isNotNull() & (F.col("end_date") > F.col("start_date"))
    )


def reported_rate(inclusive: bool = False) -> Column:
    """Return a trade's barrels per day for reporting, or zero if it cannot be computed."""
    return F.coalesce(barrels_per_day(inclusive), F.lit(0.0))


def allocate_to_months(periods: DataFrame, first_month_only: bool = False) -> DataFrame:
    """Explode each row into one row per ``delivery_month``, ``first_month`` to ``last_month``."""
    months = F.sequence(
        "first_month", "first_month" if first_month_only else "last_month"
    )
    allocated = periods.withColumn("delivery_month", F.explode(months))
    return allocated.withColumn("delivery_month", month_start("delivery_month"))


def sum_by_period(
    trades: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum per-trade ``measures`` by ``keys`` and delivery period, adding first and last months."""
    sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    return trades.groupBy(*keys, "start_date", "end_date").agg(
        *sum_exprs, *delivery_months()
    )


def sum_by_delivery_month(
    trades: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum per-trade ``measures`` by month and ``keys``; a trade counts in full in each month."""
    allocated = allocate_to_months(sum_by_period(trades, keys, **measures))
    return allocated.groupBy("delivery_month", *keys).agg(
        *(F.sum(m).alias(m) for m in measures)
    )


def monthly_volume_by_market(trades: DataFrame) -> DataFrame:
    """Return ``trade_count`` and ``volume`` per delivery month and non-null market."""
    market_trades = filter_reportable_trades(trades).filter(F.col("market").isNotNull())
    return sum_by_delivery_month(
        market_trades, ["market"], trade_count=F.lit(1), volume=reported_rate()
    )


def monthly_volume_total(trades: DataFrame) -> DataFrame:
    """Return total ``trade_count`` and ``volume`` per delivery month, including spreads."""
    totals = sum_by_delivery_month(
        filter_reportable_trades(trades),
        [],
        trade_count=F.lit(1),
        volume=reported_rate(),
    )
    return totals.withColumn("market", F.lit(ALL_MARKETS))


def monthly_volumes(
    trades: DataFrame, inclusive: bool = False, first_month_only: bool = False
) -> DataFrame:
    """Compute per-market and total volumes in a single pass, flagging totals with ``is_total``.

    ``inclusive`` includes a period's start date in its day count. ``first_month_only`` counts a
    trade only in its first delivery month instead of in every delivery month.
    """
    periods = sum_by_period(
        filter_reportable_trades(trades), ["market"], volume=reported_rate(inclusive)
    )
    group_cols = ["delivery_month", "market"]
    return (
        allocate_to_months(periods, first_month_only)
        .groupingSets([group_cols, ["delivery_month"]], *group_cols)
        .agg(
            (F.grouping("market") == 1).alias("is_total"),
            F.sum("volume").alias("volume"),
        )
        .withColumn(
            "market", F.when(F.col("is_total"), ALL_MARKETS).otherwise(F.col("market"))
        )
        .filter(F.col("market").isNotNull())
    )


def format_volume_report(volumes: DataFrame) -> DataFrame:
    """Project monthly volumes to the schema of the exported report."""
    month = F.month("delivery_month")
    year = F.year("delivery_month")
    return volumes.select(
        F.format_string("(%d, %d)", month, year).alias("contract_period"),
        month.alias("month"),
        year.alias("year"),
        "market",
        F.lit(REPORT_UNITS).alias("units"),
        "volume",
    )


def order_volume_report(report: DataFrame) -> DataFrame:
    """Sort the report by month first, so rows for the same month in different years are adjacent."""
    return report.orderBy("month", "year", "market")


def compare_conventions(trades: DataFrame) -> DataFrame:
    """Compare per-market volume as reported, with inclusive day counts, and first-month-only."""
    periods = sum_by_period(
        filter_reportable_trades(trades).filter(F.col("market").isNotNull()),
        ["market"],
        rate=reported_rate(),
        inclusive_rate=reported_rate(inclusive=True),
    )
    is_first_month = F.col("delivery_month") == month_start("first_month")
    return (
        allocate_to_months(periods)
        .groupBy("delivery_month", "market")
        .agg(
            F.sum("rate").alias("all_months"),
            F.sum("inclusive_rate").alias("inclusive_days"),
            sum_where(is_first_month, "rate").alias("first_month_only"),
        )
    )


def compute_daily_rates(trades: DataFrame, strict: bool = False) -> DataFrame:
    """Compute each trade's barrels per day and delivery month range.

    ``strict`` fails the job on an unknown unit or a division by a zero day count.
    """
    rates = trades.select(
        "ref_id",
        delivery_days().alias("day_count"),
        barrels_per_day(strict=strict).alias("bbl_per_day"),
        *delivery_months(),
    )
    return rates.withColumns(
        {
            "first_month": month_start("first_month"),
            "last_month": month_start("last_month"),
            "month_count": F.coalesce(
                F.col("last_month") - F.col("first_month") + 1, F.lit(0)
            ),
        }
    )


def compute_monthly_contract_volumes(trades: DataFrame) -> DataFrame:
    """Sum barrels per day by contract and delivery month."""
    market_trades = filter_reportable_trades(trades).filter(F.col("market").isNotNull())
    return sum_by_delivery_month(market_trades, CONTRACT, bbl_per_day=reported_rate())


def compute_contract_volumes(trades: DataFrame) -> DataFrame:
    """Aggregate trade counts and barrels per day by contract and delivery period."""
    group_cols = (*CONTRACT, "start_date", "end_date")
    return (
        trades.filter(all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(barrels_per_day().isNull()).alias("unrated_count"),
            F.sum(reported_rate()).alias("bbl_per_day"),
        )
    )
