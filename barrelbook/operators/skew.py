"""Helpers that bound task size by detecting skewed keys and sizing partitions for large sorts."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_SETTING = "spark.barrelbook.minHotRows"
_DEFAULT_HOT_ROWS = 100_000
SORT_ROWS_SETTING = "spark.barrelbook.maxSortRows"
_DEFAULT_SORT_ROWS = 1_000_000
_STORED_ROW_BYTES = 8
_NUM_BUCKETS = 65_536


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows one task may process before they must be split."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into a fixed number of buckets. With no keys, all rows share one bucket."""
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_NUM_BUCKETS)).cast("int")


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed :func:`key_bucket` value to the number of splits it needs.

    Counting buckets rather than keys reads only the key columns, shuffles very little data and
    bounds the result size regardless of key cardinality. A bucket is hot when it exceeds both
    :func:`get_max_task_rows` and half the average row count of a shuffle partition.
    """
    conf = df.sparkSession.conf
    min_hot_rows = get_max_task_rows(df.sparkSession)
    bucket_counts_df = df.groupBy(key_bucket(keys).alias("bucket")).count()
    large_bucket_expr = F.when(
        F.col("count") > min_hot_rows, F.struct("bucket", "count")
    )
    total_rows, large_buckets = bucket_counts_df.agg(
        F.sum("count"), F.collect_list(large_bucket_expr)
    ).first()
    target_splits = min(
        2 * int(conf.get("spark.sql.shuffle.partitions")), _NUM_BUCKETS // 2
    )
    split_size = max((total_rows or 0) / target_splits, min_hot_rows)
    return {
        bucket: math.ceil(size / split_size)
        for bucket, size in large_buckets
        if size > split_size
    }


def estimate_sort_partitions(
    df: DataFrame, joined_to: DataFrame | None = None
) -> int | None:
    """Return the number of partitions needed to sort ``df``, or ``None`` if it fits in one task.

    Spark sizes tasks by compressed bytes, but a sort holds uncompressed rows, which are many times
    larger. The estimate therefore uses a row count, skipped if the sources are small enough.
    ``joined_to`` is a table that will be joined in the same stage and may increase the estimate.
    """
    conf = df.sparkSession.conf
    max_rows = int(conf.get(SORT_ROWS_SETTING, str(_DEFAULT_SORT_ROWS)))
    if df.isStreaming or _estimate_source_bytes(df) <= max_rows * _STORED_ROW_BYTES:
        return None
    row_count = df.count()
    if row_count <= max_rows:
        return None
    joined_row_count = (
        0
        if joined_to is None
        else _estimate_source_bytes(joined_to) // _STORED_ROW_BYTES
    )
    # Target a quarter of the row limit per task, up to the shuffle partitions, to keep cores busy.
    target_partitions = math.ceil(4 * (row_count + joined_row_count) / max_rows)
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(row_count / max_rows), min(target_partitions, shuffle_partitions)
    )


def _estimate_source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
