"""Skew-tolerant window operations: lag, row number and running total.

A plain window processes a whole group in one task. These operators range-partition skewed groups
into consecutive slices, process each slice separately and then correct for the slice boundaries.
``order`` lists ascending sort columns that must have no ties within a group, and ``keys`` must not
be null. The input is read more than once, so pass a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.operators.keys import last_row_per_key
from barrelbook.operators.skew import find_hot_buckets, key_bucket
from barrelbook.storage.scratch import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, the lag of each column; null for the first row of a group."""
    sliced_df = _split_skewed_groups(df, keys, order)
    # Copy each slice's last row into the group's next slice, where it sorts first and seeds lag().
    boundary_df = (
        last_row_per_key(
            sliced_df.filter(F.col(_SLICE_COLUMN) != _UNSLICED_ID),
            [*keys, _SLICE_COLUMN],
            order,
        )
        .withColumn(
            _SLICE_COLUMN,
            F.lead(_SLICE_COLUMN).over(
                Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
            ),
        )
        .filter(F.col(_SLICE_COLUMN).isNotNull())
        .withColumn("_lent", F.lit(True))
    )
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    return (
        sliced_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumns(
            {f"previous_{name}": F.lag(name).over(slice_window) for name in columns}
        )
        .filter(F.col("_lent").isNull())
        .drop(_SLICE_COLUMN, "_lent")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number per group, or overall if ``keys`` is empty."""
    sliced_df = _split_skewed_groups(df, keys, order)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.filter(F.col(_SLICE_COLUMN) != _UNSLICED_ID)
        .groupBy(*keys, _SLICE_COLUMN)
        .count()
        .select(
            *keys, _SLICE_COLUMN, F.sum("count").over(offset_window).alias("_offset")
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    )
    return sliced_df.join(offsets_df, [*keys, _SLICE_COLUMN], "left").select(
        *df.columns,
        (F.coalesce("_offset", F.lit(0)) + slice_row_number).alias(output_col),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` per group, including the current row.

    All rows are range-partitioned and sorted, so this works best for a few large groups. If
    ``keys`` is empty, all rows form one group.
    """
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group carries over into each slice and needs an offset, so the broadcast is small.
    offsets_df = (
        sliced_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *keys, _SLICE_COLUMN, F.sum("_total").over(offset_window).alias("_offset")
        )
        .filter(F.col("_offset").isNotNull())
    )
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order)
    running_sum = F.sum(value_col).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced_df.join(
        F.broadcast(offsets_df), [*keys, _SLICE_COLUMN], "left"
    ).select(
        *df.columns, (F.coalesce("_offset", F.lit(0)) + running_sum).alias(output_col)
    )


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    hot_buckets = find_hot_buckets(df, keys)
    unsliced_df = df.withColumn(_SLICE_COLUMN, F.lit(_UNSLICED_ID))
    if not hot_buckets:
        return unsliced_df
    is_hot = key_bucket(keys).isin(list(hot_buckets))
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced_df = materialize(
        df.filter(is_hot)
        .repartitionByRange(sum(hot_buckets.values()), *keys, *order)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    return unsliced_df.filter(~is_hot).unionByName(sliced_df)
