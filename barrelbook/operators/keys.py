"""Primary key enforcement without a database: deduplicating by key and finding new keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barrelbook.functions import ColumnOrName, as_column
from barrelbook.operators.skew import (
    find_hot_buckets,
    key_bucket,
    estimate_sort_partitions,
)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts by outcome for a load into a keyed table."""

    offered: int
    added: int
    rejected: int

    @property
    def already_present(self) -> int:
        return self.offered - self.added - self.rejected

    def __str__(self) -> str:
        return f"{self.added} added, {self.already_present} already present, {self.rejected} rejected"


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true if none of the columns is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def nulls_last(column: ColumnOrName) -> Column:
    """Return a sort key that orders nulls after all other values."""
    return F.struct(
        as_column(column).isNull().alias("absent"), as_column(column).alias("value")
    )


def first_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    joined_to: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order``.

    Selecting whole rows requires a sort, so a large input is first repartitioned by key to bound
    the task size. Hot keys and small inputs are instead pre-aggregated to one row per key in each
    input partition before the shuffle. ``joined_to`` is a table that the result will be joined to
    by key; its size is taken into account when choosing the partition count.
    """
    return _deduplicate_by_key(
        rows, key, F.min_by(_non_key_struct(rows, key), F.struct(*order)), joined_to
    )


def last_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row by ``order``."""
    return _deduplicate_by_key(
        rows, key, F.max_by(_non_key_struct(rows, key), F.struct(*order))
    )


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    return rows.join(existing_df.select(*key), list(key), "left_anti").select(
        rows.columns
    )


def select_rows_to_insert(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the rows a first-write-wins load inserts: the first row for each new, non-null key.

    Pass an empty ``order`` to skip deduplication if the incoming keys are already unique.
    """
    valid_df = incoming_df.filter(all_not_null(*key))
    deduped_df = (
        first_row_per_key(valid_df, key, order, joined_to=existing_df)
        if order
        else valid_df
    )
    # The existing keys grow with the table, so never broadcast them based on a size estimate.
    # A sort-merge join also reuses the shuffle from the deduplication.
    return filter_new_keys(deduped_df, existing_df.hint("merge"), key)


def load_count_aggregates(key: Sequence[str]) -> list[Column]:
    """Return aggregates counting all rows (``offered``) and rows with a null key (``rejected``)."""
    return [
        F.count("*").alias("offered"),
        F.count_if(~all_not_null(*key)).alias("rejected"),
    ]


def key_bound_aggregates(key: Sequence[str]) -> list[Column]:
    """Return aggregates for the ``lowest`` and ``highest`` values of the first key column.

    The bounds are cast to strings because dates and timestamps do not round-trip between Spark and
    Python in every time zone and century.
    """
    lower_bound = F.min(key[0]).cast("string")
    upper_bound = F.max(key[0]).cast("string")
    return [lower_bound.alias("lowest"), upper_bound.alias("highest")]


def filter_by_key_bounds(rows: DataFrame, key: Sequence[str], bounds: Row) -> DataFrame:
    """Filter to a batch's bounds from :func:`key_bound_aggregates`, with predicate pushdown."""
    dtype = rows.schema[key[0]].dataType
    lower_bound = F.lit(bounds.lowest).cast(dtype)
    upper_bound = F.lit(bounds.highest).cast(dtype)
    return rows.filter(F.col(key[0]).between(lower_bound, upper_bound))


def load_counts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    arrival: str,
) -> DataFrame:
    """Count the rows a load would add, skip as already present and reject, per ``arrival``."""
    totals_df = incoming_df.groupBy(arrival).agg(*load_count_aggregates(key))
    recent_df = existing_df.filter(
        F.col(key[0]) >= incoming_df.agg(F.min(key[0])).scalar()
    )
    insert_counts_df = (
        select_rows_to_insert(incoming_df, recent_df, key, order)
        .groupBy(arrival)
        .count()
    )
    added = F.coalesce("count", F.lit(0))
    return totals_df.join(insert_counts_df, arrival, "left").select(
        F.col(arrival).alias("arrived_at"),
        "offered",
        added.alias("added"),
        (F.col("offered") - added - F.col("rejected")).alias("already_present"),
        "rejected",
    )


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return F.struct(*(name for name in rows.columns if name not in key))


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_expr: Column,
    joined_to: DataFrame | None = None,
) -> DataFrame:
    def deduplicate(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*key).agg(agg_expr.alias("_chosen"))
        return aggregated_df.select(*key, "_chosen.*").select(rows.columns)

    num_partitions = estimate_sort_partitions(rows, joined_to)
    if not num_partitions:
        return deduplicate(rows)
    hot_buckets = find_hot_buckets(rows, key)
    if not hot_buckets:
        return deduplicate(rows.repartition(num_partitions, *key))
    is_hot = key_bucket(key).isin(list(hot_buckets))
    return deduplicate(rows.filter(~is_hot).repartition(num_partitions, *key)).union(
        deduplicate(rows.filter(is_hot))
    )
