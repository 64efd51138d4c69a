"""Fit a smooth monthly curve to each day's monthly, quarterly, half-year and annual quotes."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.dates import month_start
from barrelbook.functions.statistics import mean
from barrelbook.prices.curves import CURVE_KEY, whole_month_quotes

_MAX_BATCH_CELLS = 2_000_000

# Serialise this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_monthly_curves(settlements: DataFrame, smoothing: float = 0.01) -> DataFrame:
    """Fit a price to every month spanned by each day and market that has a multi-month quote.

    The fit minimises the squared residuals between each quote and the day-weighted mean of its
    months, plus ``smoothing`` times the squared differences between adjacent months. Quotes for the
    same period are averaged first, so the problem size for a curve depends only on its periods.
    """
    if smoothing <= 0:
        raise ValueError(
            "smoothing must be positive, or months without a quote have no price"
        )

    @F.arrow_udf("array<struct<fitted_price: double, quote_count: int>>")
    def solve(periods: pa.Array) -> pa.Array:
        return _solve_curves(periods, smoothing)

    period = F.struct("first_month", "last_month", "quotes", "value")
    curves = (
        whole_month_quotes(settlements)
        .groupBy(*CURVE_KEY, "first_month", "last_month")
        .agg(F.count("*").alias("quotes"), mean("settlement_value").alias("value"))
        .groupBy(*CURVE_KEY)
        .agg(
            F.min("first_month").alias("origin"),
            F.bool_or(F.col("last_month") > F.col("first_month")).alias("has_strip"),
            F.collect_list(period).alias("periods"),
        )
        .filter("has_strip")
    )
    exploded_fit = F.posexplode(solve("periods")).alias("step", "fit")
    monthly_fits = curves.select(*CURVE_KEY, "origin", exploded_fit)
    delivery_month = month_start(F.col("origin") + F.col("step"))
    return monthly_fits.select(
        *CURVE_KEY, delivery_month.alias("delivery_month"), "fit.*"
    )


def _solve_curves(periods: pa.ListArray, smoothing: float) -> pa.ListArray:
    """Solve a batch of curves, vectorising over those with the same period and month counts."""
    first_month, last_month, quote_counts, mean_prices = (
        field.to_numpy() for field in periods.flatten().flatten()
    )
    period_counts = periods.value_lengths().to_numpy()
    period_offsets = period_counts.cumsum() - period_counts
    start_months = np.minimum.reduceat(first_month, period_offsets)
    month_counts = np.maximum.reduceat(last_month, period_offsets) - start_months + 1
    month_offsets = np.concatenate([[0], month_counts.cumsum()])
    prices = np.empty(month_offsets[-1])
    counts = np.empty(month_offsets[-1], np.int32)

    for num_periods, num_months in np.unique(
        np.column_stack([period_counts, month_counts]), axis=0
    ).tolist():
        curve_indices = np.flatnonzero(
            (period_counts == num_periods) & (month_counts == num_months)
        )
        batch_size = max(
            1, _MAX_BATCH_CELLS // (num_periods * max(num_periods, num_months))
        )
        for batch in np.split(
            curve_indices, range(batch_size, len(curve_indices), batch_size)
        ):
            rows = period_offsets[batch, None] + np.arange(num_periods)
            months = (start_months[batch, None] + np.arange(num_months))[:, None, :]
            in_period = (first_month[rows, None] <= months) & (
                months <= last_month[rows, None]
            )
            output_indices = month_offsets[batch, None] + np.arange(num_months)
            prices[output_indices] = _solve_penalized_least_squares(
                in_period * _days_in_months(months),
                quote_counts[rows],
                mean_prices[rows],
                smoothing,
            )
            counts[output_indices] = (in_period * quote_counts[rows, None]).sum(axis=1)

    fits = pa.StructArray.from_arrays([prices, counts], ["fitted_price", "quote_count"])
    return pa.ListArray.from_arrays(month_offsets.astype(np.int32), fits)


def _solve_penalized_least_squares(
    day_counts: np.ndarray,
    quote_counts: np.ndarray,
    mean_prices: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    """Return fitted prices with shape (curve, month).

    ``day_counts`` has shape (curve, period, month) and holds the days each period covers.
    Parameterised as an unpenalised first price plus penalised monthly differences, the fit is a
    ridge regression. Its dual has one unknown per period, so it stays cheap even if a mistyped date
    makes a period span centuries.
    """
    num_curves, num_periods, _ = day_counts.shape
    # Design matrix: the fraction of each period's days that fall after each month boundary.
    design = 1 - day_counts.cumsum(axis=2)[:, :, :-1] / day_counts.sum(
        axis=2, keepdims=True
    )
    system = np.ones((num_curves, num_periods + 1, num_periods + 1))
    system[:, :num_periods, :num_periods] = (
        design @ design.mT
        + np.eye(num_periods) * (smoothing / quote_counts)[:, None, :]
    )
    system[:, num_periods, num_periods] = 0
    solution = np.linalg.solve(
        system, np.pad(mean_prices, ((0, 0), (0, 1)))[:, :, None]
    )
    first_price = solution[:, num_periods:]
    price_diffs = design.mT @ solution[:, :num_periods]
    return np.concatenate([first_price, price_diffs], axis=1)[:, :, 0].cumsum(axis=1)


def _days_in_months(months: np.ndarray) -> np.ndarray:
    start = months.astype("datetime64[M]")
    return ((start + 1).astype("datetime64[D]") - start.astype("datetime64[D]")).astype(
        np.int64
    )
