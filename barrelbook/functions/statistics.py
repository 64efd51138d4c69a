"""Aggregate expressions."""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column


def mean(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the mean as a double, per group or over ``window``.

    Decimals are summed exactly before dividing. Spark's built-in mean would round the result to
    ten decimal places.
    """
    total = _apply_window(F.sum(value), window)
    count = _apply_window(F.count(value), window)
    return F.try_divide(total.cast("double"), count)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum a double column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, as_column(value)).otherwise(0.0))


class LinearFit(NamedTuple):
    """Least-squares regression of y on x. All fields but ``points`` are null when x is constant."""

    points: Column
    slope: Column
    intercept: Column
    correlation: Column


def linear_fit(
    x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
) -> LinearFit:
    """Build linear regression aggregates over non-null (x, y) pairs, per group or over ``window``.

    Constant columns are detected by comparing their min and max, because the floating-point
    variance of equal values may be nonzero. The correlation is also null when y is constant.
    """

    def variance(column: Column) -> Column:
        is_non_constant = _apply_window(F.min(column), window) < _apply_window(
            F.max(column), window
        )
        return F.when(is_non_constant, _apply_window(F.var_pop(column), window))

    both_not_null = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = F.when(both_not_null, as_column(x))
    y = F.when(both_not_null, as_column(y))
    covariance = _apply_window(F.covar_pop(x, y), window)
    slope = F.try_divide(covariance, variance(x))
    return LinearFit(
        points=_apply_window(F.count(x), window),
        slope=slope,
        intercept=mean(y, window) - slope * mean(x, window),
        correlation=F.try_divide(covariance, F.sqrt(variance(x) * variance(y))),
    )


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
