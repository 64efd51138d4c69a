"""Traded volumes by delivery route and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import span
from barrelbook.functions.markets import PHYSICAL, first_leg, is_combination
from barrelbook.functions.quantities import (
    barrels,
    barrels_per_day,
    first_delivery_day,
    has_valid_quantity,
)
from barrelbook.operators.keys import all_not_null
from barrelbook.schemas import CONTRACT
from barrelbook.volumes.monthly import sum_by_delivery_month

_ROUTE_COLUMNS = ("trade_type", "carrier", "delivery_point")


def rollup_by_route(trades: DataFrame) -> DataFrame:
    """Roll up barrels by trade type, carrier and delivery point, with subtotals at each ``depth``.

    ``depth`` distinguishes nulls in the data from the nulls in subtotal rows.
    """
    by_market = (
        trades.filter(has_valid_quantity())
        .groupBy(*_ROUTE_COLUMNS, "market")
        .agg(F.count("*").alias("trades"), F.sum(barrels()).alias("barrels"))
    )
    totals = by_market.rollup(*_ROUTE_COLUMNS).agg(
        (len(_ROUTE_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("trades").alias("trade_count"),
        F.count_distinct("market").alias("market_count"),
        F.sum("barrels").alias("barrels"),
    )
    return totals.select(
        "depth", *_ROUTE_COLUMNS, "trade_count", "market_count", "barrels"
    )


def compute_daily_flows(trades: DataFrame) -> DataFrame:
    """Return the physical barrels per day committed to each carrier on days with active trades.

    Each delivery period emits a positive rate delta at its start and a negative one after its end.
    A running sum of the deltas gives the flow, which avoids exploding each trade into days. Rates
    are summed as decimals so that the deltas cancel exactly.
    """
    periods = (
        trades.filter(
            has_valid_quantity()
            & (F.col("trade_type") == PHYSICAL)
            & all_not_null("carrier")
        )
        .groupBy("carrier", "start_date", "end_date")
        .agg(
            F.count("*").alias("trades"),
            F.sum(barrels_per_day()).cast("decimal(38,14)").alias("rate"),
        )
    )

    def build_delta(day: Column, trade_count: Column, rate: Column) -> Column:
        return F.struct(
            day.alias("day"), trade_count.alias("trades"), rate.alias("rate")
        )

    start_delta = build_delta(first_delivery_day(), F.col("trades"), F.col("rate"))
    end_delta = build_delta(F.date_add("end_date", 1), -F.col("trades"), -F.col("rate"))
    deltas = (
        periods.select("carrier", F.inline(F.array(start_delta, end_delta)))
        .groupBy("carrier", "day")
        .agg(F.sum("trades").alias("trades"), F.sum("rate").alias("rate"))
    )
    carrier_window = Window.partitionBy("carrier").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "until": F.date_sub(F.lead("day").over(carrier_window), 1),
            "active_trades": F.sum("trades").over(carrier_window),
            "bbl_per_day": F.sum("rate").over(carrier_window).cast("double"),
        }
    )
    delivery_date = F.explode(span("day", "until")).alias("delivery_date")
    active_intervals = running_totals.filter(F.col("active_trades") > 0)
    return active_intervals.select(
        "carrier", delivery_date, "active_trades", "bbl_per_day"
    )


def sum_volume_by_trade_date(trades: DataFrame) -> DataFrame:
    """Sum the barrels per day ``added`` by market, delivery month and ``trade_date``."""
    valid_trades = trades.filter(
        has_valid_quantity() & all_not_null("market", "trade_ts")
    )
    valid_trades = valid_trades.withColumn("trade_date", F.to_date("trade_ts"))
    return sum_by_delivery_month(
        valid_trades, ["market", "trade_date"], added=barrels_per_day()
    )


def compute_cumulative_volume(trades: DataFrame) -> DataFrame:
    """Return the cumulative volume by trade date for each market and delivery month."""
    running_window = Window.partitionBy("market", "delivery_month").orderBy(
        "trade_date"
    )
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum("added").over(running_window)
    return sum_volume_by_trade_date(trades).select(
        "market",
        "delivery_month",
        "trade_date",
        "added",
        cumulative.alias("cumulative"),
        (cumulative / F.sum("added").over(total_window)).alias("share_of_final"),
    )


def compute_volume_net_of_spread_legs(trades: DataFrame) -> DataFrame:
    """Return total monthly volume, gross and net of spreads rebooked in their first leg.

    A spread and its rebooking have the same first leg, timestamp and size, so they fall in the
    same group. Counting each kind per group avoids a self-join.
    """
    match_columns = (
        "trade_ts",
        "instrument",
        "start_date",
        "end_date",
        "volume",
        "trade_uom",
    )
    trade_groups = (
        trades.filter(has_valid_quantity() & all_not_null(*CONTRACT))
        .groupBy(first_leg().alias("leg"), *match_columns)
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_combination()).alias("spread_trades"),
        )
    )
    is_rebooked = F.col("trade_ts").isNotNull() & (
        F.col("trades") > F.col("spread_trades")
    )
    duplicate_count = F.when(is_rebooked, F.col("spread_trades")).otherwise(0)
    rate = barrels_per_day()
    return sum_by_delivery_month(
        trade_groups,
        [],
        gross=rate * F.col("trades"),
        spreads=rate * F.col("spread_trades"),
        doubled=rate * duplicate_count,
        net=rate * (F.col("trades") - duplicate_count),
    )
