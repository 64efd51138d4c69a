"""Daily discount index across all grades, adjusted for changes in which grades are quoted.

Prices are fitted with a two-way fixed effects model: a market level plus a day effect. The market
levels, of which there may be millions, are eliminated, leaving a linear system with one unknown per
day. It is solved with the conjugate gradient method, where each iteration scans a table with one
row per market. The driver only holds vectors with one entry per quoted day.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions.markets import is_grade
from barrelbook.operators.graphs import connected_components
from barrelbook.storage.scratch import materialize

# The fit has converged when no day's mean residual exceeds this fraction of the price level.
_TOLERANCE = 1e-11


def common_discount_index(series: DataFrame) -> DataFrame:
    """Compute the daily raw mean of the quoted grades and the fitted mean of all connected grades.

    Grades and days form a bipartite graph with quotes as edges. Each connected component has its
    own index level.
    """
    quotes = materialize(
        series.filter(is_grade())
        .select("market", "settlement_date", F.col("price").cast("double"))
        .withColumn(
            "excess", F.col("price") - F.avg("price").over(Window.partitionBy("market"))
        )
    )
    daily_stats = (
        quotes.groupBy("settlement_date")
        .agg(
            F.count("*").alias("market_count"),
            F.avg("price").alias("raw_mean"),
            F.sum("excess").alias("excess"),
            F.max(F.abs("price")).alias("largest"),
        )
        .toArrow()
    )
    days = series.sparkSession.createDataFrame(
        daily_stats.append_column("day", pa.array(range(len(daily_stats)), pa.int32()))
    )
    # ``days`` has one fixed-width row per calendar day, which bounds both broadcasts below.
    markets = materialize(
        quotes.join(
            F.broadcast(days.select("settlement_date", "day")), "settlement_date"
        )
        .groupBy("market")
        .agg(F.collect_list("day").alias("days"), F.avg("price").alias("mean_price"))
    )
    day_effects = _to_array_literal(_solve_day_effects(markets, daily_stats))

    representative_day = F.array_min("days")
    components = connected_components(
        markets.select(representative_day, F.explode("days"))
    ).toDF("day", "group")
    days = days.join(components, "day", "left").withColumn(
        "group", F.coalesce("group", "day")
    )
    market_level = F.col("mean_price") - _mean_over_days(day_effects)
    component_levels = (
        markets.select(representative_day.alias("day"), market_level.alias("level"))
        .join(F.broadcast(days.select("day", "group")), "day")
        .groupBy("group")
        .agg(F.avg("level").alias("level"))
    )
    index_value = F.col("level") + F.get(day_effects, "day")
    return days.join(component_levels, "group").select(
        "settlement_date", "market_count", "raw_mean", index_value.alias("index_value")
    )


def _solve_day_effects(markets: DataFrame, daily_stats: pa.Table) -> np.ndarray:
    market_counts, demeaned_sums, max_abs_prices = (
        daily_stats[name].to_numpy() for name in ("market_count", "excess", "largest")
    )

    def apply_normal_matrix(day_effects: np.ndarray) -> np.ndarray:
        absorbed_effects = (
            markets.select(
                "days", _mean_over_days(_to_array_literal(day_effects)).alias("mean")
            )
            .select(F.explode("days").alias("day"), "mean")
            .groupBy("day")
            .agg(F.sum("mean").alias("total"))
        )
        return (
            market_counts * day_effects
            - absorbed_effects.toArrow().sort_by("day")["total"].to_numpy()
        )

    tolerance = _TOLERANCE * max_abs_prices.max(initial=1.0)
    return _conjugate_gradients(
        apply_normal_matrix, demeaned_sums, market_counts, tolerance
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / preconditioner
    sq_norm = residual @ direction
    for _ in range(10 * len(rhs) + 1):
        if np.abs(residual / preconditioner).max(initial=0.0) <= tolerance:
            return solution
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, previous_sq_norm = residual @ (residual / preconditioner), sq_norm
        direction = residual / preconditioner + sq_norm / previous_sq_norm * direction
    raise ArithmeticError("the day effects did not converge")


def _to_array_literal(vector: np.ndarray) -> Column:
    """Build an array column from a single JSON literal to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(vector.tolist())), "array<double>")


def _mean_over_days(day_effects: Column) -> Column:
    total = F.aggregate(
        "days", F.lit(0.0), lambda acc, day: acc + F.get(day_effects, day)
    )
    return total / F.array_size("days")
