"""Operators for time series bounded in length by the calendar, e.g. one row per market and day."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName
from barrelbook.operators.skew import estimate_sort_partitions

_MAX_SCALE = 1e100


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, which starts at 1 and increments whenever ``values`` change.

    The comparison with the previous row is null-safe. A large input is repartitioned by ``keys`` to
    bound the task size, which also bounds any later aggregation or window within ``keys``.
    """
    if num_partitions := estimate_sort_partitions(df):
        df = df.repartition(num_partitions, *keys)
    series_window = Window.partitionBy(*keys).orderBy(order_col)
    state = F.struct(*values)
    is_run_start = ~state.eqNullSafe(F.lag(state).over(series_window))
    flagged_df = df.withColumn(output_col, is_run_start.cast("int"))
    return flagged_df.withColumn(
        output_col, F.sum(output_col).over(series_window).cast("int")
    )


def with_exponential_mean(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exponentially weighted moving average (EWMA) of ``value``.

    The average starts at the first value, then follows ``decay * previous + (1 - decay) * value``.
    This recurrence is computed as a running sum of values scaled by powers of ``decay``. Those
    powers would overflow on a long series, so the sum restarts in blocks and each block carries
    over the final mean of the preceding ones. The history is never truncated.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(1, int(math.log(_MAX_SCALE) / -math.log(decay)))
    series_window = Window.partitionBy(*keys).orderBy(order_col)
    position = F.col("_position")
    block_offset = position % block_size
    block_window = Window.partitionBy(*keys, F.floor(position / block_size)).orderBy(
        order_col
    )

    scale = F.pow(F.lit(decay), block_offset)
    weighted = F.when(position == 0, value).otherwise((1 - decay) * value)
    block_ends = F.collect_list(
        F.when(block_offset == block_size - 1, F.col("_in_block"))
    ).over(series_window.rowsBetween(Window.unboundedPreceding, -1))
    carryover = F.aggregate(
        "_ends", F.lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    return (
        df.withColumn("_position", F.row_number().over(series_window) - 1)
        .withColumn("_in_block", scale * F.sum(weighted / scale).over(block_window))
        .withColumn("_ends", block_ends)
        .select(
            *df.columns,
            (F.col("_in_block") + decay * scale * carryover).alias(output_col),
        )
    )
